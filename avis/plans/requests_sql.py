r"""SQL statements (DuckDB dialect) stating what the request jobs compute.

DuckDB resolves a local time repeated by a clock change to the later
offset, the jobs to the earlier one; the stored requests have no bound in
such an hour.
"""

from __future__ import annotations

from avis.plans.opinion_sql import FRENCH_GATE, LEXICON_CTE, NEWEST_COMMENTS_CTE, SCORES_CTE_TEMPLATE

_LOCAL = "epoch_ms(timezone(tz, try_strptime({c}, '%Y/%m/%d %H:%M:%S')))"

WITH_EPOCH_MILLIS_SQL = f"""
SELECT report_id, {_LOCAL.format(c='start_text')} AS start_ms, {_LOCAL.format(c='end_text')} AS end_ms
FROM report_requests"""

BATCH_OPINION_REPORTS_SQL = ("WITH " + NEWEST_COMMENTS_CTE + "," + LEXICON_CTE + f""",
accepted AS (
  SELECT report_id, keyword, {_LOCAL.format(c='start_text')} AS lo, {_LOCAL.format(c='end_text')} AS hi
  FROM report_requests
),
hits AS (
  SELECT a.report_id, c.row_key
  FROM comments c JOIN accepted a
    ON a.keyword IS NOT NULL AND a.lo IS NOT NULL AND a.hi IS NOT NULL
   AND c.date_ms BETWEEN a.lo AND a.hi AND regexp_matches(c.text, a.keyword)
),
selected AS (SELECT * FROM comments WHERE row_key IN (SELECT row_key FROM hits)),
french AS (SELECT row_key, text FROM selected WHERE {FRENCH_GATE}),""" + SCORES_CTE_TEMPLATE.format(src="french") + r"""
SELECT h.report_id,
       CASE WHEN coalesce(s.score, 0) > 0 THEN 'positive'
            WHEN coalesce(s.score, 0) < 0 THEN 'negative' ELSE 'neutral' END AS orientation,
       CAST(count(*) AS BIGINT) AS n
FROM hits h LEFT JOIN scores s USING (row_key) GROUP BY 1, 2""")
