"""SQL statements (DuckDB dialect) stating what the opinion reports compute."""

from __future__ import annotations

import re

from avis.plans.opinion_sql import (FRENCH_GATE, LABELLED_COMMENTS_CTE, LEXICON_CTE,
                                    NEWEST_COMMENTS_CTE, SCORES_CTE_TEMPLATE,
                                    SELECTED_LABELLED_CTE)

# UTC calendar day of an epoch-millisecond column.
_DAY = "(DATE '1970-01-01' + CAST(floor(date_ms / 86400000) AS INTEGER))"

OPINION_BY_DAY_SQL = "WITH " + LABELLED_COMMENTS_CTE + f"""
SELECT {_DAY} AS day, orientation, CAST(count(*) AS BIGINT) AS n
FROM labelled WHERE date_ms IS NOT NULL GROUP BY ALL"""

OPINION_BY_HOUR_SQL = "WITH " + LABELLED_COMMENTS_CTE + """
SELECT make_timestamp(CAST((date_ms - (date_ms % 3600000 + 3600000) % 3600000) * 1000 AS BIGINT)) AS hour,
       orientation, CAST(count(*) AS BIGINT) AS n
FROM labelled WHERE date_ms IS NOT NULL AND thread_id = 7 GROUP BY ALL"""

OPINION_BY_SOURCE_SQL = "WITH " + LABELLED_COMMENTS_CTE + """
SELECT lower(source) AS source, orientation, CAST(count(*) AS BIGINT) AS n FROM labelled GROUP BY ALL"""

_PER_THREAD = """
SELECT thread_id,
       CAST(count(*) FILTER (WHERE orientation = 'positive') AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE orientation = 'negative') AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE orientation = 'neutral') AS BIGINT) AS neutral,
       CAST(count(*) AS BIGINT) AS total
FROM labelled GROUP BY thread_id"""

OPINION_BY_THREAD_SQL = "WITH " + LABELLED_COMMENTS_CTE + ", per_thread AS (" + _PER_THREAD + """)
SELECT thread_id, positive, negative, neutral, total, positive - negative AS net FROM per_thread"""

TOP_NEGATIVE_THREADS_SQL = "WITH " + LABELLED_COMMENTS_CTE + ", per_thread AS (" + _PER_THREAD + """)
SELECT CAST(row_number() OVER (ORDER BY negative DESC, thread_id) AS INTEGER) AS rank,
       thread_id, negative, total
FROM per_thread WHERE negative > 0 ORDER BY negative DESC, thread_id LIMIT 10"""

KEYWORD_DAILY_OPINION_SQL = "WITH " + LABELLED_COMMENTS_CTE + f""",
kw AS (SELECT unnest(['débat', 'impôt', 'école', 'retraite', 'transport', 'santé', 'emploi', 'logement']) AS keyword)
SELECT keyword, {_DAY} AS day,
       CAST(count(*) FILTER (WHERE orientation = 'positive') AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE orientation = 'negative') AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE orientation = 'neutral') AS BIGINT) AS neutral,
       CAST(count(*) FILTER (WHERE orientation = 'positive') - count(*) FILTER (WHERE orientation = 'negative')
            AS BIGINT) AS net
FROM labelled JOIN kw ON contains(labelled.text, kw.keyword)
WHERE date_ms IS NOT NULL GROUP BY ALL"""

KEYWORD_OPINION_MATRIX_SQL = "WITH " + LABELLED_COMMENTS_CTE + """,
kw AS (SELECT unnest(['débat', 'impôt', 'école', 'retraite', 'transport', 'santé', 'emploi', 'logement']) AS keyword)
SELECT keyword, orientation, CAST(count(*) AS BIGINT) AS n
FROM labelled JOIN kw ON contains(labelled.text, kw.keyword) GROUP BY ALL"""

ROLLING_NET_OPINION_SQL = "WITH " + LABELLED_COMMENTS_CTE + f""",
daily AS (
  SELECT {_DAY} AS day,
         count(*) FILTER (WHERE orientation = 'positive') AS positive,
         count(*) FILTER (WHERE orientation = 'negative') AS negative
  FROM labelled WHERE date_ms IS NOT NULL GROUP BY 1
),
calendar AS (SELECT CAST(unnest(generate_series(DATE '2017-03-01', DATE '2017-05-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT c.day, CAST(coalesce(sum(d.positive), 0) AS BIGINT) AS positive,
       CAST(coalesce(sum(d.negative), 0) AS BIGINT) AS negative,
       CAST(coalesce(sum(d.positive), 0) - coalesce(sum(d.negative), 0) AS BIGINT) AS net
FROM calendar c LEFT JOIN daily d ON d.day BETWEEN c.day - 6 AND c.day
GROUP BY c.day"""

AUTHOR_OPINION_PROFILE_SQL = "WITH " + LABELLED_COMMENTS_CTE + f"""
SELECT author, CAST(count(*) AS BIGINT) AS comments,
       CAST(count(*) FILTER (WHERE {FRENCH_GATE}) AS BIGINT) AS french,
       CAST(count(*) FILTER (WHERE orientation = 'positive') AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE orientation = 'negative') AS BIGINT) AS negative,
       avg(score) FILTER (WHERE {FRENCH_GATE}) AS mean_score
FROM labelled WHERE author IS NOT NULL GROUP BY author"""

TOP_OPINION_TERMS_SQL = ("WITH " + NEWEST_COMMENTS_CTE + "," + LEXICON_CTE
                         + f",\nfrench AS (SELECT row_key, text FROM comments WHERE {FRENCH_GATE}),"
                         + SCORES_CTE_TEMPLATE.format(src="french") + """,
per_term AS (
  SELECT token AS term, max(polarity) AS polarity, CAST(count(*) AS BIGINT) AS occurrences,
         CAST(count(*) FILTER (WHERE negated) AS BIGINT) AS negated
  FROM word_ctx WHERE polarity IS NOT NULL GROUP BY token
)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, term COLLATE "binary") AS INTEGER) AS rank,
       term, polarity, occurrences, negated
FROM per_term ORDER BY occurrences DESC, term LIMIT 20""")

EMOTICON_USAGE_SQL = "WITH " + NEWEST_COMMENTS_CTE + "," + LEXICON_CTE + r""",
pieces AS (SELECT row_key, unnest(string_split_regex(text, '[ \t\r\n]+')) AS piece FROM comments)
SELECT l.term, l.polarity, CAST(count(p.piece) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT p.row_key) AS BIGINT) AS comments
FROM lexicon l LEFT JOIN pieces p ON p.piece = l.term
WHERE l.kind = 'emoticon' GROUP BY l.term, l.polarity"""

SCORE_DISTRIBUTION_SQL = "WITH " + LABELLED_COMMENTS_CTE + f"""
SELECT score, CAST(count(*) AS BIGINT) AS n FROM labelled WHERE {FRENCH_GATE} GROUP BY score"""

COMPARE_PERIODS_SQL = "WITH " + SELECTED_LABELLED_CTE + """
SELECT orientation,
       CAST(count(*) FILTER (WHERE date_ms <= 1492387199000) AS BIGINT) AS n_before,
       CAST(count(*) FILTER (WHERE date_ms >= 1492387200000) AS BIGINT) AS n_after,
       CAST(count(*) FILTER (WHERE date_ms >= 1492387200000) - count(*) FILTER (WHERE date_ms <= 1492387199000) AS BIGINT) AS change
FROM labelled GROUP BY orientation"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH per_key AS (
  SELECT row_key, arg_max({{'d': date_ms}}, version).d AS date_ms, min(version) AS arrival
  FROM blog_comments GROUP BY row_key
)
SELECT {_DAY} AS day, CAST(count(*) AS BIGINT) AS comments,
       CAST(count(*) FILTER (WHERE arrival - date_ms > 86400000) AS BIGINT) AS late,
       max(arrival - date_ms) AS max_delay_ms
FROM per_key WHERE date_ms IS NOT NULL GROUP BY 1"""

# Both ends of every edited key, scored separately.
_EDIT_ENDS = """
ends AS (
  SELECT row_key, arg_min({'text': text, 'lang': lang}, version) AS first_row,
         arg_max({'text': text, 'lang': lang}, version) AS last_row
  FROM blog_comments GROUP BY row_key HAVING min(version) < max(version)
),
firsts AS (SELECT row_key, first_row.text AS text, first_row.lang AS lang FROM ends),
lasts AS (SELECT row_key, last_row.text AS text, last_row.lang AS lang FROM ends)"""

def _scored_cte(prefix: str, src: str) -> str:
    """The scoring CTEs with every name prefixed, so two can share a statement."""
    names = ["clause_lists", "clauses", "tokens", "roles", "tagged", "ctx1", "ctx2", "word_ctx",
             "word_scores", "pieces", "emo_scores", "scores"]
    sql = SCORES_CTE_TEMPLATE.format(src=src)
    for n in names:
        sql = re.sub(rf"\b{n}\b", f"{prefix}{n}", sql)
    return sql


EDIT_OPINION_DRIFT_SQL = ("WITH " + LEXICON_CTE + "," + _EDIT_ENDS
                          + f",\nfirst_fr AS (SELECT row_key, text FROM firsts WHERE {FRENCH_GATE}),"
                          + f"\nlast_fr AS (SELECT row_key, text FROM lasts WHERE {FRENCH_GATE}),"
                          + _scored_cte("f_", "first_fr") + "," + _scored_cte("l_", "last_fr") + """
SELECT CASE WHEN coalesce(f.score, 0) > 0 THEN 'positive' WHEN coalesce(f.score, 0) < 0 THEN 'negative'
            ELSE 'neutral' END AS first_orientation,
       CASE WHEN coalesce(l.score, 0) > 0 THEN 'positive' WHEN coalesce(l.score, 0) < 0 THEN 'negative'
            ELSE 'neutral' END AS last_orientation,
       CAST(count(*) AS BIGINT) AS n
FROM ends e LEFT JOIN f_scores f USING (row_key) LEFT JOIN l_scores l USING (row_key)
GROUP BY ALL""")

# Exact distinct authors per day: the estimate must lie within 5% of these.
EXACT_DISTINCT_AUTHORS_SQL = "WITH " + NEWEST_COMMENTS_CTE + f"""
SELECT {_DAY} AS day, CAST(count(DISTINCT author) AS DOUBLE) AS authors
FROM comments WHERE date_ms IS NOT NULL GROUP BY 1"""

TRENDING_WORDS_SQL = "WITH " + NEWEST_COMMENTS_CTE + f""",
french AS (
  SELECT row_key, text, CAST(date_trunc('week', {_DAY}) AS DATE) AS week
  FROM comments WHERE {FRENCH_GATE} AND date_ms IS NOT NULL),
words AS (SELECT DISTINCT row_key, week, unnest(regexp_extract_all(lower(text), '\\p{{L}}+')) AS word FROM french),
counts AS (SELECT week, word, count(*) AS docs FROM words GROUP BY ALL),
rises AS (
  SELECT now.week, now.word, now.docs, coalesce(before.docs, 0) AS prev_docs,
         (now.docs + 1) / (coalesce(before.docs, 0) + 1) AS rise
  FROM counts now LEFT JOIN counts before ON before.word = now.word AND before.week = now.week - 7
  WHERE now.week - 7 IN (SELECT week FROM french) AND now.docs > coalesce(before.docs, 0))
SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY rise DESC, docs DESC, word) AS INTEGER) AS rank,
       word, docs, prev_docs, rise
FROM rises QUALIFY rank <= 20"""

SOURCE_DAILY_SHARE_SQL = "WITH " + LABELLED_COMMENTS_CTE + f""",
per_site AS (
  SELECT {_DAY} AS day, lower(source) AS source, count(*) AS comments,
         count(*) FILTER (WHERE orientation = 'negative') AS negative
  FROM labelled WHERE date_ms IS NOT NULL GROUP BY ALL)
SELECT day, source, comments, negative, comments / sum(comments) OVER (PARTITION BY day) AS comment_share,
       negative / nullif(sum(negative) OVER (PARTITION BY day), 0) AS negative_share
FROM per_site"""

OPINION_CONFIDENCE_SQL = "WITH " + SELECTED_LABELLED_CTE + """,
grouped AS (
  SELECT l.orientation, coalesce('author ' || c.author, 'comment ' || l.row_key) AS one
  FROM labelled l JOIN comments c USING (row_key)),
groups AS (SELECT one, count(*) AS b FROM grouped GROUP BY one),
shares AS (SELECT orientation, count(*) AS n, count(*) / (SELECT count(*) FROM grouped) AS share FROM grouped GROUP BY ALL),
spread AS (
  SELECT s.orientation, sum((coalesce(a.a, 0) - s.share * g.b) ** 2) AS total, count(*) AS g
  FROM shares s CROSS JOIN groups g LEFT JOIN
       (SELECT one, orientation, count(*) AS a FROM grouped GROUP BY ALL) a ON a.one = g.one AND a.orientation = s.orientation
  GROUP BY s.orientation)
SELECT orientation, n, share,
       CASE WHEN g > 1 THEN 1.96 * sqrt(total * g / (g - 1)) / (SELECT count(*) FROM grouped) END AS margin
FROM shares JOIN spread USING (orientation)"""

REPLY_NETWORK_OPINION_SQL = "WITH " + LABELLED_COMMENTS_CTE + """
SELECT r.author, a.author AS replied_to, count(*) AS replies,
       count(*) FILTER (WHERE r.orientation = 'positive') AS positive,
       count(*) FILTER (WHERE r.orientation = 'negative') AS negative,
       count(*) FILTER (WHERE r.orientation = 'neutral') AS neutral
FROM labelled r JOIN comments a ON r.reply_to = a.row_key
WHERE r.author <> a.author GROUP BY ALL"""

AUTHOR_SESSIONS_SQL = """
WITH comments AS (
  SELECT DISTINCT ON (row_key) row_key, author, date_ms, thread_id FROM blog_comments ORDER BY row_key, version DESC),
starts AS (
  SELECT *, coalesce(date_ms - lag(date_ms) OVER (PARTITION BY author ORDER BY date_ms, row_key) > 1800000, true) AS first
  FROM comments WHERE author IS NOT NULL AND date_ms IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (first) OVER (PARTITION BY author ORDER BY date_ms, row_key) AS session FROM starts)
SELECT author, min(date_ms) AS start_ms, max(date_ms) AS end_ms, count(*) AS comments,
       count(DISTINCT thread_id) AS threads
FROM numbered GROUP BY author, session
"""

REPLY_LATENCY_SQL = """
WITH prompt AS (
  SELECT DISTINCT row_key, date_ms, reply_to FROM blog_comments WHERE version - date_ms BETWEEN 0 AND 86400000)
SELECT DISTINCT r.row_key, r.date_ms, r.reply_to, r.date_ms - p.date_ms AS latency_ms
FROM prompt r JOIN prompt p ON r.reply_to = p.row_key
WHERE r.row_key <> p.row_key AND r.date_ms - p.date_ms BETWEEN 0 AND 86400000
"""
