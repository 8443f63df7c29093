"""DuckDB SQL equivalents of the CSV jobs, over the ``listing_csv`` and ``listings`` tables."""

from shelfledger.functions.csv_fields import MISSING_TOKENS
from shelfledger.plans.listing_reports_sql import FILLED_COLUMNS, STATISTICS
from shelfledger.schema import LISTING_TYPES

_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|)'
_RECORD = f"^{_FIELD}" + f"(?:,{_FIELD})?" * (len(LISTING_TYPES) - 1) + "$"

_CAST_TEMPLATES = {
    "string": "{0}",
    "bigint": "if(regexp_full_match({0}, ' *[+-]?[0-9]+ *'), try_cast({0} AS BIGINT), NULL)",
    "double": r"""
        if(regexp_full_match({0}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
           try_cast({0} AS DOUBLE), NULL)""",
}

_UNQUOTED = ", ".join(
    f"""if(f.{name} LIKE '"%', replace(f.{name}[2:-2], '""', '"'), f.{name}) AS {name}"""
    for name in LISTING_TYPES
)
_MISSING_AS_NULL = ", ".join(
    f"if({name} IN {MISSING_TOKENS}, NULL, {name}) AS {name}" for name in LISTING_TYPES
)
_CAST_EXPRS = {
    name: _CAST_TEMPLATES[data_type].format(f"texts.{name}")
    for name, data_type in LISTING_TYPES.items()
}
_TYPED = ", ".join(f"{expr} AS {name}" for name, expr in _CAST_EXPRS.items())
_ALL_CASTS_VALID = " AND ".join(
    f"(texts.{name} IS NULL OR {expr} IS NOT NULL)"
    for name, expr in _CAST_EXPRS.items()
)

PARSING_STAGES = f"""
WITH split AS (
    SELECT record_no, regexp_extract(csv_text, '{_RECORD}', {list(LISTING_TYPES)}) AS f
    FROM listing_csv
    WHERE regexp_matches(csv_text, '{_RECORD}') AND NOT regexp_full_match(csv_text, ' *')),
texts AS (SELECT record_no, {_MISSING_AS_NULL} FROM (SELECT record_no, {_UNQUOTED} FROM split)),
numbered AS (SELECT record_no, {_TYPED} FROM texts WHERE {_ALL_CASTS_VALID}),
loaded AS (SELECT * EXCLUDE (record_no) FROM numbered),
filled AS (SELECT {FILLED_COLUMNS} FROM loaded),
cleaned AS (SELECT DISTINCT * FROM filled)
"""

READ_LISTINGS_CSV = f"{PARSING_STAGES} SELECT * FROM loaded"

_VALUE_TYPE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_no,
               count(*) FILTER (kind = 'missing') AS missing_count,
               count(*) FILTER (kind = 'whole') AS whole_count,
               count(*) FILTER (kind = 'fraction') AS fraction_count,
               count(*) FILTER (kind = 'text') AS text_count
        FROM (SELECT CASE WHEN {name} IS NULL THEN 'missing'
                          WHEN {_CAST_TEMPLATES["bigint"].format(name)} IS NOT NULL THEN 'whole'
                          WHEN {_CAST_TEMPLATES["double"].format(name)} IS NOT NULL THEN 'fraction'
                          ELSE 'text' END AS kind FROM texts)"""
    for position, name in enumerate(LISTING_TYPES, start=1)
)

INFER_LISTING_CSV_TYPES = f"""{PARSING_STAGES}
SELECT *, CASE WHEN text_count = 0 AND fraction_count > 0 THEN 'double'
               WHEN text_count = 0 AND whole_count > 0 THEN 'bigint'
               ELSE 'string' END AS inferred_type
FROM ({_VALUE_TYPE_COUNTS})"""

LISTING_HEAD_TAIL = f"""{PARSING_STAGES},
indexed AS (
    SELECT row_number() OVER (ORDER BY record_no) - 1 AS row_index, * EXCLUDE (record_no)
    FROM numbered)
(SELECT 'head' AS side, * FROM indexed ORDER BY row_index LIMIT 5)
UNION ALL
(SELECT 'tail' AS side, * FROM indexed ORDER BY row_index DESC LIMIT 5)"""

EXPLORE_LISTINGS_CSV = PARSING_STAGES + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
               count(*) AS row_count, count({name}) AS non_null_count,
               count(*) - count({name}) AS missing_count, {STATISTICS}
        FROM (SELECT {name}, CAST({"NULL" if data_type == "string" else name} AS DOUBLE) AS x
              FROM loaded)"""
    for position, (name, data_type) in enumerate(LISTING_TYPES.items(), start=1)
)

_NULL_CELL_COUNT = " + ".join(f"count(*) - count({name})" for name in LISTING_TYPES)

LISTING_CLEANING_REPORT = f"""{PARSING_STAGES},
sizes AS (
    SELECT (SELECT count(*) FROM listing_csv) AS records,
           (SELECT count(*) FROM listing_csv WHERE regexp_full_match(csv_text, ' *')) AS blank,
           (SELECT count(*) FROM loaded) AS good, (SELECT count(*) FROM cleaned) AS kept)
SELECT blank AS blank_records, records - blank - good AS bad_records, good AS rows_loaded,
       (SELECT {_NULL_CELL_COUNT} FROM loaded) AS missing_before,
       (SELECT {_NULL_CELL_COUNT} FROM filled) AS missing_after,
       (SELECT count(*) FROM filled WHERE rating >= 4) AS high_rated,
       (SELECT count(*) FROM filled WHERE discount > 50) AS deep_discount,
       good - kept AS duplicate_rows, kept AS rows_kept,
       (SELECT avg(rating) FROM cleaned) AS average_rating
FROM sizes"""

_EXPORT_TEMPLATES = {
    "bigint": "{0}",
    "double": "if(isnan({0}), NULL, {0}) AS {0}",
    "string": f"if({{0}} IN {MISSING_TOKENS}, NULL, {{0}}) AS {{0}}",
}

EXPORT_LISTINGS_CSV = f"""
SELECT {", ".join(_EXPORT_TEMPLATES[data_type].format(name) for name, data_type in LISTING_TYPES.items())}
FROM listings"""
