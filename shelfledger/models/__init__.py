"""Models trained on the shop tables: ratings, cancellations, segments and recommendations."""
