"""DuckDB equivalents of the corpus jobs that are fully expressible in SQL. Small tables only."""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS.format(_ASCII_LOWER)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
overlap AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM overlap JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n + y.n - common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n"""

ARCHIVE_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY html) AS original,
           payload_bytes >= 1000 AND page_id < original AS revisits
    FROM pages)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, original, NULL) AS refers_to
FROM payloads"""

DOCUMENT_QUALITY = rf"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, {_WORDS.format("body")} AS words,
           string_split(body, chr(10)) AS lines,
           [line FOR line IN lines IF len({_WORDS.format("line")}) > 0] AS worded
    FROM documents),
windows AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 2)) AS first_word,
           unnest([words[i:i + 2] FOR i IN generate_series(1, len(words) - 2)]) AS three
    FROM texts),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, unnest(generate_series(first_word, first_word + 2)) AS place
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1))
    GROUP BY ALL),
each_line AS (
    SELECT *, regexp_replace(lower(line), '\PL+', '', 'g') AS letters
    FROM (SELECT doc_id, source, md5(body) AS version, unnest(lines) AS line FROM texts)),
losses AS (
    SELECT doc_id, count(*) AS removed, sum(length(line)) AS removed_chars
    FROM (FROM each_line
          QUALIFY letters <> ''
              AND count(DISTINCT version) OVER (PARTITION BY source, letters) > 5)
    GROUP BY ALL),
judged AS (
    SELECT doc_id, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(worded) - len(list_distinct(worded)) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           coalesce(removed, 0) AS n_removed_lines,
           (2 * removed_chars > length(array_to_string(worded, ''))) IS TRUE AS depleted
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN losses USING (doc_id))
SELECT * EXCLUDE (n_removed_lines, depleted), NOT (base_failed OR depleted) AS kept,
       n_removed_lines, depleted
FROM judged"""
