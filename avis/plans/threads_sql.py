r"""SQL statements (DuckDB dialect) stating what the reply-tree jobs compute.

Recursion starts at the roots and walks down the reply links, so comments
in or below a cycle are never reached.
"""

from __future__ import annotations

from avis.plans.opinion_sql import LABELLED_COMMENTS_CTE, NEWEST_COMMENTS_CTE

# Depth and root of every comment of {src} reachable from a root.
_WALK_TEMPLATE = r"""
walk(row_key, depth, root_key) AS (
  SELECT row_key, 0, row_key FROM {src}
  WHERE reply_to IS NULL OR reply_to NOT IN (SELECT row_key FROM {src})
  UNION ALL
  SELECT c.row_key, w.depth + 1, w.root_key FROM {src} c JOIN walk w ON c.reply_to = w.row_key
)"""

THREAD_DEPTH_SQL = ("WITH RECURSIVE " + NEWEST_COMMENTS_CTE + "," + _WALK_TEMPLATE.format(src="comments") + """
SELECT c.row_key, CAST(w.depth AS INTEGER) AS depth, w.root_key
FROM comments c LEFT JOIN walk w USING (row_key)""")

THREAD_SUBTREE_OPINION_SQL = ("WITH RECURSIVE " + LABELLED_COMMENTS_CTE + ","
                              + _WALK_TEMPLATE.format(src="labelled") + r""",
up(row_key, anc) AS (
  SELECT row_key, row_key FROM walk
  UNION ALL
  SELECT u.row_key, c.reply_to FROM up u JOIN labelled c ON c.row_key = u.anc
  WHERE c.reply_to IN (SELECT row_key FROM walk)
)
SELECT u.anc AS row_key, CAST(count(*) AS BIGINT) AS size,
       CAST(count(*) FILTER (WHERE l.orientation = 'positive') AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE l.orientation = 'negative') AS BIGINT) AS negative
FROM up u JOIN labelled l ON l.row_key = u.row_key GROUP BY u.anc""")
