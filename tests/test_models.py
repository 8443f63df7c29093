"""Check that the models are accurate on held-out data and free of target leakage."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from shelfledger import open_tables
from shelfledger.models.cancellations import order_cancellation_risk
from shelfledger.models.ratings import predict_listing_ratings
from shelfledger.models.recommendations import PRIOR_PURCHASES, product_recommendations
from shelfledger.models.segments import customer_segments
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_same_rows, query_rows, collect_rows
from tests.tables import customer, order, write_tables


@pytest.fixture(params=["sample", "large"])
def realistic(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["awkward", "empty"])
def unusual(request):
    return request.getfixturevalue(request.param)


def test_rating_predictions_beat_mean_baseline(spark, realistic):
    scored_pdf = predict_listing_ratings(spark, realistic).toPandas()
    rated_pdf = scored_pdf[scored_pdf["rating"].between(1, 5)]
    rmse = np.sqrt(np.mean((rated_pdf["rating"] - rated_pdf["predicted_rating"]) ** 2))
    assert rmse <= 0.9 * rated_pdf["rating"].std()


def test_rating_predictions_do_not_leak_same_product_ratings(spark, sample):
    listings_df = open_tables(spark, sample)["listings"]
    rated_row = listings_df.where("rating BETWEEN 2 AND 5").dropna().first()
    is_target = col("product_id") == rated_row.product_id
    modified_df = listings_df.withColumn(
        "rating", when(is_target, 1.0).otherwise(col("rating"))
    )
    before_df, after_df = (
        predict_listing_ratings(spark, {"listings": df})
        .where(is_target)
        .select("predicted_rating")
        for df in (listings_df, modified_df)
    )
    assert_same_rows(after_df, before_df)


def test_every_listing_gets_a_rating_prediction(spark, tmp_path):
    tables = generate_edge_case_tables(seed=3, infinities=True)
    listings_df = open_tables(spark, write_tables(tmp_path, **tables))["listings"]
    for df in (listings_df, listings_df.where("rating IS NULL"), listings_df.limit(0)):
        scored_df = predict_listing_ratings(spark, {"listings": df})
        assert scored_df.where("predicted_rating BETWEEN 1 AND 5").count() == df.count()


def test_cancellation_risk_meets_auc_and_calibration_thresholds(spark, realistic):
    scored_pdf = order_cancellation_risk(spark, realistic).toPandas()
    cancelled = scored_pdf["cancelled"]
    rank_sum = scored_pdf["risk"].rank()[cancelled].sum()
    positives = cancelled.sum()
    auc = (rank_sum - positives * (positives + 1) / 2) / positives / (~cancelled).sum()
    assert auc >= 0.7
    assert abs(scored_pdf["risk"].mean() - cancelled.mean()) <= 0.03


def test_cancellation_risk_does_not_leak_scored_order_statuses(spark, unusual):
    tables = open_tables(spark, unusual)
    orders_df = tables["shop_orders"]
    customers_df = tables["shop_customers"]
    masked_df = orders_df.withColumn(
        "status", expr("IF(year(order_date) < 2025, status, 'Cancelled')")
    )
    before_df, after_df = (
        order_cancellation_risk(
            spark, {"shop_orders": df, "shop_customers": customers_df}
        )
        for df in (orders_df, masked_df)
    )
    assert_same_rows(after_df.drop("cancelled"), before_df.drop("cancelled"))
    new_orders_df = orders_df.where("year(order_date) > 2024")
    assert before_df.where("risk BETWEEN 0 AND 1").count() == new_orders_df.count()


@pytest.mark.parametrize(
    "past", [[], ["Delivered"], ["Cancelled"], ["Delivered", "Cancelled"]]
)
def test_cancellation_risk_handles_minimal_training_data(spark, tmp_path, past):
    orders = [order(key, status=status) for key, status in enumerate(past)]
    new_order = order(9, day=date(2025, 1, 1))
    source = write_tables(
        tmp_path, shop_customers=[customer(1)], shop_orders=[*orders, new_order]
    )
    [(_, _, risk)] = collect_rows(order_cancellation_risk(spark, source))
    assert 0 <= risk <= 1


CUSTOMER_METRICS_SQL = """
SELECT customer_id, (SELECT max(order_date) FROM shop_orders) - max(order_date), count(*),
       sum(total_amount)
FROM shop_orders WHERE status <> 'Cancelled' GROUP BY customer_id"""


def test_segments_are_compact(spark, realistic):
    customers_pdf = customer_segments(spark, realistic).toPandas()
    features = np.column_stack(
        [
            customers_pdf["recency_days"],
            np.log(customers_pdf["order_count"]),
            np.log1p(customers_pdf["revenue"].astype(float)),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = customers_pdf["segment"].to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.9
    assert ((features - centroids[segments]) ** 2).sum() <= 0.33 * (features**2).sum()


def test_every_buyer_gets_exact_rfm_metrics_and_a_segment(spark, unusual):
    customers_df = customer_segments(spark, unusual).where("segment BETWEEN 0 AND 4")
    assert_same_rows(
        customers_df.drop("segment"), query_rows(unusual, CUSTOMER_METRICS_SQL)
    )


@pytest.mark.parametrize("totals", [["5"], ["5", "5"], ["5", "5", "900"]])
def test_customers_with_identical_features_share_a_segment(spark, tmp_path, totals):
    orders = [
        order(key, customer_id=key, total=total) for key, total in enumerate(totals)
    ]
    customers_df = customer_segments(spark, write_tables(tmp_path, shop_orders=orders))
    assert customers_df.select("segment").distinct().count() == len(set(totals))


def purchases(source, date_operator) -> dict[int, set]:
    products_by_customer = defaultdict(set)
    for customer_id, product_id in query_rows(
        source,
        f"""SELECT customer_id, product_id FROM shop_order_items JOIN shop_orders USING (order_id)
            WHERE status <> 'Cancelled' AND order_date {date_operator} DATE '2025-01-01'""",
    ):
        products_by_customer[customer_id].add(product_id)
    return products_by_customer


def verify_recommendations(spark, source, limit=10) -> dict[int, set]:
    """Assert each buyer has a full list of unpurchased products, and return them by customer."""
    history = purchases(source, "<")
    rankings = defaultdict(dict)
    sold = set().union(*history.values())
    recommendations_df = product_recommendations(spark, source, limit=limit)
    for customer_id, rank, product_id in collect_rows(recommendations_df):
        assert rankings[customer_id].setdefault(product_id, rank) == rank
    assert rankings.keys() <= history.keys()
    for customer_id, purchased in history.items():
        ranks = rankings[customer_id]
        assert sorted(ranks.values()) == list(
            range(1, min(limit, len(sold) - len(purchased)) + 1)
        )
        assert ranks.keys() <= sold and purchased.isdisjoint(ranks)
    return {customer_id: set(ranks) for customer_id, ranks in rankings.items()}


def test_recommendations_beat_popularity_baseline(spark, realistic):
    history = purchases(realistic, "<")
    holdout = purchases(realistic, ">=")
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    best_sellers = {
        key: set(
            islice((product for product in ranking if product not in purchased), 10)
        )
        for key, purchased in history.items()
    }

    def count_hits(recommendations):
        return sum(
            len(recommended & holdout[key])
            for key, recommended in recommendations.items()
        )

    assert count_hits(verify_recommendations(spark, realistic)) > count_hits(
        best_sellers
    )


def test_recommendations_reach_limit_unless_candidates_are_exhausted(spark, unusual):
    verify_recommendations(spark, unusual, limit=22)


def test_recommendations_match_brute_force_scoring(spark, data_root):
    source = str(data_root / "sf0.001")
    history = purchases(source, "<")
    categories = dict(
        query_rows(source, "SELECT product_id, category FROM shop_products")
    )
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    category_totals = Counter(
        categories[product] for product in buyer_counts.elements()
    )
    for customer_id, recommended in verify_recommendations(spark, source).items():
        counts = Counter(categories[product] for product in history[customer_id])
        affinity = {
            name: counts[name] * buyer_counts.total() / n
            for name, n in category_totals.items()
        }
        scores = {
            product: buyer_counts[product]
            * (PRIOR_PURCHASES + affinity[categories[product]])
            for product in buyer_counts.keys() - history[customer_id]
        }
        assert sorted(map(scores.get, recommended)) == pytest.approx(
            sorted(scores.values())[-10:]
        )
