r"""SQL statements (DuckDB dialect) stating what the rating jobs compute."""

from __future__ import annotations

from avis.plans.opinion_sql import LABELLED_COMMENTS_CTE

VOTES_CTE = r"""
clean AS (
  SELECT row_key, rater, rated_at, lower(regexp_replace(orientation, '^\s+|\s+$', '', 'g')) AS label
  FROM rated_comments
),
votes AS (
  SELECT row_key, rater, arg_max(label, rated_at) AS label
  FROM clean WHERE label IN ('positive', 'negative', 'neutral') GROUP BY row_key, rater
),
tally AS (SELECT row_key, label, count(*) AS n FROM votes GROUP BY row_key, label),
majority AS (
  SELECT row_key, CAST(sum(n) AS INTEGER) AS votes, CAST(max(n) AS INTEGER) AS top_votes,
         CASE WHEN count(*) FILTER (WHERE n = (SELECT max(n) FROM tally t2 WHERE t2.row_key = tally.row_key)) = 1
              THEN arg_max(label, n) END AS label
  FROM tally GROUP BY row_key
)"""

MAJORITY_LABEL_SQL = "WITH " + VOTES_CTE + "\nSELECT row_key, label, votes, top_votes FROM majority"

RATER_AGREEMENT_SQL = "WITH " + VOTES_CTE + r"""
SELECT v.rater, CAST(count(*) AS BIGINT) AS rated,
       CAST(count(*) FILTER (WHERE v.label = m.label) AS BIGINT) AS agreed,
       CASE WHEN count(m.label) > 0
            THEN count(*) FILTER (WHERE v.label = m.label) / count(m.label) END AS agreement
FROM votes v JOIN majority m USING (row_key) GROUP BY v.rater"""

EVALUATE_SCORER_SQL = "WITH " + VOTES_CTE + "," + LABELLED_COMMENTS_CTE + r"""
SELECT m.label, l.orientation AS predicted, CAST(count(*) AS BIGINT) AS n
FROM majority m JOIN labelled l USING (row_key) WHERE m.label IS NOT NULL GROUP BY 1, 2"""

LEARN_WORD_POLARITY_SQL = "WITH " + VOTES_CTE + r""",
newest AS (
  SELECT row_key, text FROM blog_comments
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY version DESC) = 1
),
examples AS (
  SELECT m.row_key, m.label, n.text FROM majority m JOIN newest n USING (row_key) WHERE m.label IS NOT NULL
),
words AS (
  SELECT DISTINCT row_key, label,
         unnest(regexp_extract_all(lower(text), '\p{L}+')) AS token
  FROM examples
)
SELECT token, CAST(count(*) AS BIGINT) AS docs,
       CAST(count(*) FILTER (WHERE label = 'positive') AS BIGINT) AS pos_docs,
       CAST(count(*) FILTER (WHERE label = 'negative') AS BIGINT) AS neg_docs,
       ln((count(*) FILTER (WHERE label = 'positive') + 1) / (count(*) FILTER (WHERE label = 'negative') + 1)) AS log_odds
FROM words GROUP BY token HAVING count(*) >= 20"""

RATING_VERSIONS_SQL = """
WITH ratings AS (SELECT DISTINCT row_key, rater, rated_at, orientation FROM rated_comments),
versions AS (SELECT DISTINCT row_key, version, text FROM blog_comments),
seen AS (
  SELECT r.*, max(version) AS seen_version FROM ratings r
  LEFT JOIN versions v ON v.row_key = r.row_key AND v.version * 1000 <= epoch_us(rated_at)
  GROUP BY ALL),
newest AS (SELECT row_key, arg_max(struct_pack(text := text), version) AS n FROM versions GROUP BY row_key)
SELECT s.row_key, rater, rated_at, orientation, seen_version, v.text,
       CASE WHEN seen_version IS NOT NULL THEN v.text IS DISTINCT FROM n.text END AS outdated
FROM seen s LEFT JOIN versions v ON v.row_key = s.row_key AND v.version = seen_version
LEFT JOIN newest ON newest.row_key = s.row_key
"""
