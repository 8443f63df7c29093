"""DuckDB reference SQL for the listing stream's expected final result over the full input."""

from shelfledger.plans.listing_files_sql import PARSING_STAGES

STREAM_CLEAN_LISTINGS = f"{PARSING_STAGES} SELECT * FROM cleaned"
