"""DuckDB SQL equivalents of the listing reports, using their default parameters."""

from shelfledger.schema import LISTING_TYPES

FILLED_COLUMNS = """
    * REPLACE (coalesce(discount, 0) AS discount,
               coalesce(what_customers_said, 'Not Available') AS what_customers_said,
               coalesce(seller_name, 'Not Available') AS seller_name,
               coalesce(videos, 'Not Available') AS videos,
               coalesce(seller_information, 'Not Available') AS seller_information)"""

STATISTICS = """
    avg(x) AS mean, stddev_samp(x) AS std_dev, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
    quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value"""

_STAGES = f"""
WITH raw AS (
    SELECT * REPLACE (if(isnan(initial_price), NULL, initial_price) AS initial_price,
                      if(isnan(discount), NULL, discount) AS discount,
                      if(isnan(rating), NULL, rating) AS rating)
    FROM listings),
filled AS (SELECT {FILLED_COLUMNS} FROM raw),
cleaned AS (SELECT DISTINCT * FROM filled)
"""

_CORE_COLUMNS = "product_id, title, category, initial_price, discount, rating"

LISTING_SHAPE = "SELECT count(*) AS row_count, 10 AS column_count FROM listings"

LISTING_COLUMN_INFO = _STAGES + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
               count(*) AS row_count, count({name}) AS non_null_count,
               count(*) FILTER ({name} IS NULL) AS missing_count FROM raw"""
    for position, (name, data_type) in enumerate(LISTING_TYPES.items(), start=1)
)

LISTING_MISSING_COUNTS = _STAGES + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_no, count(*) AS row_count,
               count(*) FILTER ({name} IS NULL) AS missing_before,
               (SELECT count(*) FROM filled WHERE {name} IS NULL) AS missing_after FROM raw"""
    for position, name in enumerate(LISTING_TYPES, start=1)
)

LISTING_DESCRIBE = _STAGES + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(x) AS value_count, {STATISTICS}
        FROM (SELECT CAST({name} AS DOUBLE) AS x FROM raw)"""
    for name, data_type in LISTING_TYPES.items()
    if data_type != "string"
)

LISTING_DUPLICATE_COUNT = f"""{_STAGES}
SELECT count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS raw_duplicates,
       count(*) - (SELECT count(*) FROM cleaned) AS filled_duplicates
FROM raw"""

FILL_LISTING_GAPS = f"{_STAGES} SELECT * FROM filled"

LISTING_CORE_COLUMNS = f"{_STAGES} SELECT {_CORE_COLUMNS} FROM filled"

DROP_DUPLICATE_LISTINGS = f"{_STAGES} SELECT DISTINCT * FROM raw"

HIGH_RATED_LISTINGS = f"{_STAGES} SELECT * FROM filled WHERE rating >= 4"

DEEP_DISCOUNT_LISTINGS = f"{_STAGES} SELECT * FROM filled WHERE discount > 50"

AVERAGE_LISTING_RATING = f"""{_STAGES}
SELECT count(rating) AS rated_listings, avg(rating) AS average_rating FROM cleaned"""

TOP_LISTING_CATEGORIES = f"""{_STAGES}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INT) AS place, category,
       count(*) AS listing_count
FROM cleaned WHERE category IS NOT NULL GROUP BY category QUALIFY place <= 10"""

MOST_EXPENSIVE_LISTINGS = f"""{_STAGES}
SELECT CAST(row_number() OVER (ORDER BY initial_price DESC NULLS LAST, title NULLS LAST) AS INT)
           AS place,
       title, initial_price
FROM cleaned QUALIFY place <= 10"""

LISTINGS_SORTED_BY_PRICE = f"""{_STAGES}
SELECT {_CORE_COLUMNS}, rank() OVER (ORDER BY initial_price DESC NULLS LAST) AS price_rank
FROM cleaned"""

SELLER_SCORECARD = f"""{_STAGES}
SELECT seller_name, count(*) AS listing_count, count(*) FILTER (rating >= 4) AS high_rated,
       count(*) FILTER (discount > 50) AS deep_discount, avg(rating) AS average_rating,
       median(initial_price) AS median_price
FROM cleaned GROUP BY ALL"""
