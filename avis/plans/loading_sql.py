r"""SQL statements (DuckDB dialect) stating what the loading jobs compute.

Used by the tests as an independent statement of each job's result.
"""

from __future__ import annotations

from avis.plans.opinion_sql import (FRENCH_GATE, LEXICON_CTE, NEWEST_COMMENTS_CTE,
                                    SCORES_CTE_TEMPLATE)

SCAN_COMMENTS_SQL = "SELECT * FROM comment_cells WHERE family = 'Comment'"

LATEST_CELLS_SQL = """
SELECT row_key,
       arg_max(value, version) FILTER (WHERE qualifier = 'Date') AS date_value,
       arg_max(value, version) FILTER (WHERE qualifier = 'Text') AS text_value,
       arg_max(value, version) FILTER (WHERE qualifier = 'Lang') AS lang_value
FROM comment_cells WHERE family = 'Comment' GROUP BY row_key"""

# A text date trimmed of white space, as a signed 64-bit number or NULL.
EXPORT_DATE = ("CASE WHEN regexp_full_match(regexp_replace(date_ms, '^\\s+|\\s+$', '', 'g'), '-?[0-9]+') "
               "THEN TRY_CAST(regexp_replace(date_ms, '^\\s+|\\s+$', '', 'g') AS BIGINT) END")

READ_COMMENT_EXPORT_SQL = f"""
SELECT row_key, {EXPORT_DATE} AS date_ms, text, lang FROM comment_export"""

EXPORT_CHECKED_CTE = f"""
distinct_rows AS (SELECT DISTINCT row_key, date_ms, text, lang, source FROM comment_export),
checked AS (
  SELECT row_key, {EXPORT_DATE} AS date_ms, text, lang, source,
    CASE
      WHEN row_key IS NULL OR regexp_replace(row_key, '^\\s+|\\s+$', '', 'g') = '' THEN 'missing key'
      WHEN coalesce(regexp_replace(date_ms, '^\\s+|\\s+$', '', 'g') <> '', false)
           AND {EXPORT_DATE} IS NULL THEN 'bad date'
      WHEN count(*) OVER (PARTITION BY row_key) > 1 THEN 'duplicate key'
    END AS reason
  FROM distinct_rows
)"""

LOAD_COMMENTS_FROM_EXPORT_SQL = "WITH " + EXPORT_CHECKED_CTE + "\nSELECT * FROM checked"

_SELECTED_REPORT = r"""
selected AS (
  SELECT * FROM comments
  WHERE date_ms IS NOT NULL AND date_ms BETWEEN 1491696000000 AND 1492991999000
    AND text IS NOT NULL AND regexp_matches(text, 'RUE')
),"""

OPINION_REPORT_FROM_EXPORT_SQL = (
    "WITH " + EXPORT_CHECKED_CTE + ",\ncomments AS (SELECT * FROM checked WHERE reason IS NULL),"
    + _SELECTED_REPORT + LEXICON_CTE + ",\nfrench AS (SELECT row_key, text FROM selected WHERE "
    + FRENCH_GATE + ")," + SCORES_CTE_TEMPLATE.format(src="french") + r"""
SELECT CASE WHEN coalesce(s.score, 0) > 0 THEN 'positive'
            WHEN coalesce(s.score, 0) < 0 THEN 'negative' ELSE 'neutral' END AS orientation,
       CAST(count(*) AS BIGINT) AS n
FROM selected c LEFT JOIN scores s USING (row_key) GROUP BY 1""")

UPSERT_COMMENTS_SQL = "WITH " + NEWEST_COMMENTS_CTE + "\nSELECT * FROM comments"

WRITE_SCORED_COMMENTS_SQL = (
    "WITH " + NEWEST_COMMENTS_CTE + "," + LEXICON_CTE + ",\nfrench AS (SELECT row_key, text FROM comments WHERE "
    + FRENCH_GATE + ")," + SCORES_CTE_TEMPLATE.format(src="french") + r"""
SELECT c.row_key, c.date_ms, c.text, c.lang, coalesce(s.score, 0) AS score,
       CASE WHEN coalesce(s.score, 0) > 0 THEN 'positive'
            WHEN coalesce(s.score, 0) < 0 THEN 'negative' ELSE 'neutral' END AS orientation,
       CAST(epoch_ms(c.date_ms) AS DATE) AS day
FROM comments c LEFT JOIN scores s USING (row_key)""")
