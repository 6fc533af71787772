r"""SQL statements (DuckDB dialect) stating what the opinion jobs compute.

They read the stored tables as views named after them and spell every rule
out on whole token streams (``lag``/``lead`` over all tokens), a different
formulation from the jobs' range frames over matched tokens only; tests
compare the two. The pieces are common table expressions composed into one
statement per job.
"""

from __future__ import annotations

# Each comment's newest stored version.
NEWEST_COMMENTS_CTE = r"""
comments AS (
  SELECT * FROM blog_comments
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY version DESC) = 1
)"""

# The dictionary lines parsed into lexicon entries (or reasons for none).
LEXICON_CTE = r"""
lex_body AS (
  SELECT file, line_no, line, regexp_replace(line, '\r$', '') AS body
  FROM lexicon_lines
),
lex_fields AS (
  SELECT *, regexp_replace(body, '^\s+|\s+$', '', 'g') AS stripped,
         string_split_regex(regexp_replace(body, '^\s+|\s+$', '', 'g'), '\s+') AS parts,
         lower(regexp_replace(regexp_extract(body, '^([^;:]*)[;:]', 1), '^\s+|\s+$', '', 'g')) AS neg_term,
         regexp_replace(regexp_extract(body, '^[^;:]*[;:](.*)$', 1), '^\s+|\s+$', '', 'g') AS neg_tag,
         lower(regexp_replace(regexp_extract(body, '^([^;]*);', 1), '^\s+|\s+$', '', 'g')) AS pol_term,
         regexp_replace(regexp_extract(body, '^[^;]*;(.*)$', 1), '^\s+|\s+$', '', 'g') AS pol_text
  FROM lex_body
),
lex_parsed AS (
  SELECT file, line_no, line,
    CASE WHEN file IN ('emoticons-positive.txt', 'emoticons-negative.txt') THEN NULL ELSE 'fr' END AS lang,
    CASE
      WHEN file IN ('emoticons-positive.txt', 'emoticons-negative.txt') THEN body
      WHEN file IN ('intensifiers-fr.csv', 'diminishers-fr.csv') AND len(parts) = 2 THEN lower(parts[1])
      WHEN file = 'negation-fr.csv' AND regexp_matches(body, '[;:]') THEN neg_term
      WHEN file = 'polarity-fr.csv' AND contains(body, ';') THEN pol_term
    END AS term,
    CASE
      WHEN file IN ('emoticons-positive.txt', 'emoticons-negative.txt') THEN 'emoticon'
      WHEN file IN ('intensifiers-fr.csv', 'diminishers-fr.csv') AND len(parts) = 2 THEN
        CASE parts[2] WHEN 'incr' THEN 'intensifier' WHEN 'decre' THEN 'diminisher' END
      WHEN file = 'negation-fr.csv' AND regexp_matches(body, '[;:]') THEN
        CASE neg_tag WHEN 'negationAV' THEN 'neg_av' WHEN 'negationAP' THEN 'neg_ap' END
      WHEN file = 'polarity-fr.csv' THEN 'word'
    END AS kind,
    CASE
      WHEN file = 'emoticons-positive.txt' THEN 1
      WHEN file = 'emoticons-negative.txt' THEN -1
      WHEN file = 'polarity-fr.csv' AND regexp_full_match(pol_text, '[+-]?[0-9]+') THEN TRY_CAST(pol_text AS INTEGER)
    END AS polarity,
    stripped, file IN ('emoticons-positive.txt', 'emoticons-negative.txt', 'intensifiers-fr.csv',
                       'diminishers-fr.csv', 'negation-fr.csv', 'polarity-fr.csv') AS known
  FROM lex_fields
),
lex_reasoned AS (
  SELECT *,
    CASE
      WHEN file IN ('negation-fr.csv', 'polarity-fr.csv') AND line_no = 1 THEN 'header'
      WHEN stripped IS NULL OR stripped = '' THEN 'blank'
      WHEN file = 'polarity-fr.csv' AND starts_with(stripped, '#') THEN 'comment'
      WHEN NOT known OR term IS NULL OR term = '' OR kind IS NULL THEN 'malformed'
      WHEN file = 'polarity-fr.csv' AND polarity IS NULL THEN 'bad polarity'
    END AS early_reason
  FROM lex_parsed
),
lex_checked AS (
  SELECT file, line_no, line, lang, term, kind, polarity,
    CASE
      WHEN early_reason IS NOT NULL THEN early_reason
      WHEN count(DISTINCT polarity) FILTER (WHERE early_reason IS NULL)
           OVER (PARTITION BY lang, term, kind) > 1 THEN 'conflict'
      WHEN row_number() OVER (PARTITION BY file, lang, term, kind, polarity, early_reason IS NULL
                              ORDER BY line_no) > 1 THEN 'duplicate'
    END AS reason
  FROM lex_reasoned
),
lexicon AS (
  SELECT DISTINCT lang, term, kind, polarity FROM lex_checked WHERE reason IS NULL
)"""

# Score of every comment in {src} (columns row_key, text): words with their
# modifiers and negation, plus emoticons.
SCORES_CTE_TEMPLATE = r"""
clause_lists AS (
  SELECT row_key,
         list_filter(list_transform(string_split_regex(lower(text), '[.,;:!?\n]+'),
                                    lambda c: regexp_extract_all(c, '\p{{L}}+')),
                     lambda a: len(a) > 0) AS cl
  FROM {src}
),
clauses AS (
  SELECT row_key, unnest(cl) AS toks, unnest(range(0, len(cl))) AS clause FROM clause_lists
),
tokens AS (
  SELECT row_key, clause, unnest(toks) AS token, unnest(range(0, len(toks))) AS pos FROM clauses
),
roles AS (
  SELECT term,
         max(CASE WHEN kind = 'word' THEN polarity END) AS polarity,
         bool_or(kind = 'intensifier') AS intens, bool_or(kind = 'diminisher') AS dimin,
         bool_or(kind = 'neg_av') AS neg_av, bool_or(kind = 'neg_ap') AS neg_ap
  FROM lexicon WHERE lang = 'fr' AND kind <> 'emoticon' GROUP BY term
),
tagged AS (
  SELECT t.row_key, t.clause, t.pos, t.token, r.polarity,
         coalesce(r.intens, false) AS intens, coalesce(r.dimin, false) AS dimin,
         coalesce(r.neg_av, false) AS neg_av, coalesce(r.neg_ap, false) AS neg_ap,
         t.token IN ('plus', 'personne') AS weak
  FROM tokens t LEFT JOIN roles r ON t.token = r.term
),
ctx1 AS (
  SELECT *,
    coalesce(bool_or(neg_av) OVER (PARTITION BY row_key, clause ORDER BY pos
                                   ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), false) AS av_before,
    coalesce(lag(intens) OVER w, false) OR coalesce(lead(token) OVER w = 'énormément', false) AS intensified,
    coalesce(lag(dimin) OVER w, false) AS diminished
  FROM tagged WINDOW w AS (PARTITION BY row_key, clause ORDER BY pos)
),
ctx2 AS (
  SELECT *, neg_ap AND (NOT weak OR av_before) AS active_ap FROM ctx1
),
word_ctx AS (
  SELECT *,
    av_before
    OR coalesce(bool_or(active_ap) OVER (PARTITION BY row_key, clause ORDER BY pos
                                         ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING), false)
    OR coalesce(lead(active_ap) OVER (PARTITION BY row_key, clause ORDER BY pos), false) AS negated,
    CASE WHEN diminished THEN 1 WHEN intensified THEN 4 ELSE 2 END AS weight
  FROM ctx2
),
word_scores AS (
  SELECT row_key, sum(polarity * weight * CASE WHEN negated THEN -1 ELSE 1 END) AS s
  FROM word_ctx WHERE polarity IS NOT NULL GROUP BY row_key
),
pieces AS (
  SELECT row_key, unnest(string_split_regex(text, '[ \t\r\n]+')) AS piece FROM {src}
),
emo_scores AS (
  SELECT p.row_key, sum(2 * l.polarity) AS s
  FROM pieces p JOIN lexicon l ON l.kind = 'emoticon' AND p.piece = l.term
  GROUP BY p.row_key
),
scores AS (
  SELECT c.row_key, CAST(coalesce(w.s, 0) + coalesce(e.s, 0) AS INTEGER) AS score
  FROM {src} c LEFT JOIN word_scores w USING (row_key) LEFT JOIN emo_scores e USING (row_key)
)"""

# Characters U+0000 to U+0020, the set a language code is trimmed of.
CONTROL_SET = " || ".join(f"chr({i})" for i in range(0x21))
# The language code trimmed of that set at both ends.
TRIMMED_LANG = f"trim(lang, {CONTROL_SET})"
# The French gate: the trimmed code equals 'fr'.
FRENCH_GATE = f"coalesce({TRIMMED_LANG} = 'fr', false)"

ORIENTATION_OF_SCORE = ("CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' "
                        "ELSE 'neutral' END")

# Every comment with its gated score and orientation.
LABELLED_COMMENTS_CTE = (
    NEWEST_COMMENTS_CTE + "," + LEXICON_CTE + ",\nfrench AS (SELECT row_key, text FROM comments WHERE "
    + FRENCH_GATE + ")," + SCORES_CTE_TEMPLATE.format(src="french") + r""",
labelled AS (
  SELECT c.*, coalesce(s.score, 0) AS score,
         CASE WHEN coalesce(s.score, 0) > 0 THEN 'positive'
              WHEN coalesce(s.score, 0) < 0 THEN 'negative' ELSE 'neutral' END AS orientation
  FROM comments c LEFT JOIN scores s USING (row_key)
)""")

# Selected comments of the standard report (window and keyword), labelled.
SELECTED_LABELLED_CTE = (
    NEWEST_COMMENTS_CTE + r""",
selected AS (
  SELECT * FROM comments
  WHERE date_ms IS NOT NULL AND date_ms BETWEEN 1491696000000 AND 1492991999000
    AND text IS NOT NULL AND regexp_matches(text, 'RUE')
),""" + LEXICON_CTE + ",\nfrench AS (SELECT row_key, text FROM selected WHERE " + FRENCH_GATE + "),"
    + SCORES_CTE_TEMPLATE.format(src="french") + r""",
labelled AS (
  SELECT c.*, coalesce(s.score, 0) AS score,
         CASE WHEN coalesce(s.score, 0) > 0 THEN 'positive'
              WHEN coalesce(s.score, 0) < 0 THEN 'negative' ELSE 'neutral' END AS orientation
  FROM selected c LEFT JOIN scores s USING (row_key)
)""")

OPINION_REPORT_SQL = "WITH " + SELECTED_LABELLED_CTE + """
SELECT orientation, CAST(count(*) AS BIGINT) AS n FROM labelled GROUP BY orientation"""

LOAD_LEXICON_SQL = "WITH " + LEXICON_CTE + "\nSELECT lang, term, kind, polarity FROM lexicon"

VALIDATE_LEXICON_SQL = ("WITH " + LEXICON_CTE
                        + "\nSELECT file, line_no, line, reason FROM lex_checked WHERE reason IS NOT NULL")

ALL_SCORES_SQL = ("WITH " + NEWEST_COMMENTS_CTE + "," + LEXICON_CTE + ","
                  + SCORES_CTE_TEMPLATE.format(src="comments")
                  + "\nSELECT row_key, score FROM scores")

GATED_SCORES_SQL = "WITH " + LABELLED_COMMENTS_CTE + "\nSELECT row_key, score FROM labelled"

LABELLED_SQL = "WITH " + LABELLED_COMMENTS_CTE + "\nSELECT row_key, score, orientation FROM labelled"

COUNT_ORIENTATIONS_SQL = ("WITH " + LABELLED_COMMENTS_CTE
                          + "\nSELECT orientation, CAST(count(*) AS BIGINT) AS n FROM labelled GROUP BY orientation")

TOKENS_SQL = ("WITH " + NEWEST_COMMENTS_CTE + "," + LEXICON_CTE + ","
              + SCORES_CTE_TEMPLATE.format(src="comments")
              + "\nSELECT row_key, CAST(clause AS INTEGER) AS clause, CAST(pos AS INTEGER) AS pos, token FROM tokens")

_WORD_CTX_SQL = ("WITH " + NEWEST_COMMENTS_CTE + "," + LEXICON_CTE + ","
                 + SCORES_CTE_TEMPLATE.format(src="comments") + "\n")

MATCH_POLARITY_SQL = _WORD_CTX_SQL + """SELECT row_key, CAST(clause AS INTEGER) AS clause,
  CAST(pos AS INTEGER) AS pos, token, polarity FROM word_ctx WHERE polarity IS NOT NULL"""

WEIGHT_INTENSIFIERS_SQL = _WORD_CTX_SQL + """SELECT row_key, CAST(clause AS INTEGER) AS clause,
  CAST(pos AS INTEGER) AS pos, intensified FROM word_ctx WHERE polarity IS NOT NULL"""

WEIGHT_DIMINISHERS_SQL = _WORD_CTX_SQL + """SELECT row_key, CAST(clause AS INTEGER) AS clause,
  CAST(pos AS INTEGER) AS pos, diminished, weight FROM word_ctx WHERE polarity IS NOT NULL"""

MARK_NEGATION_SQL = _WORD_CTX_SQL + """SELECT row_key, CAST(clause AS INTEGER) AS clause,
  CAST(pos AS INTEGER) AS pos, negated FROM word_ctx WHERE polarity IS NOT NULL"""

EMOTICON_COUNTS_SQL = ("WITH " + NEWEST_COMMENTS_CTE + "," + LEXICON_CTE + r""",
pieces AS (
  SELECT row_key, unnest(string_split_regex(text, '[ \t\r\n]+')) AS piece FROM comments
),
hits AS (
  SELECT p.row_key, l.polarity FROM pieces p JOIN lexicon l ON l.kind = 'emoticon' AND p.piece = l.term
)
SELECT c.row_key,
       CAST(count(h.polarity) FILTER (WHERE h.polarity > 0) AS INTEGER) AS positive,
       CAST(count(h.polarity) FILTER (WHERE h.polarity < 0) AS INTEGER) AS negative,
       CAST(2 * (count(h.polarity) FILTER (WHERE h.polarity > 0)
                 - count(h.polarity) FILTER (WHERE h.polarity < 0)) AS INTEGER) AS emoticon_score
FROM comments c LEFT JOIN hits h USING (row_key) GROUP BY c.row_key""")

SELECTED_COMMENTS_SQL = ("WITH " + NEWEST_COMMENTS_CTE + """
SELECT row_key, date_ms, text, lang FROM comments
WHERE date_ms BETWEEN 1491696000000 AND 1492991999000 AND regexp_matches(text, 'RUE')""")

PRESENT_COMMENTS_SQL = ("WITH " + NEWEST_COMMENTS_CTE + """
SELECT row_key, version, date_ms, text, lang FROM comments WHERE date_ms IS NOT NULL AND text IS NOT NULL""")

DATE_RANGE_SQL = ("WITH " + NEWEST_COMMENTS_CTE + """
SELECT row_key, date_ms FROM comments WHERE date_ms BETWEEN 1491696000000 AND 1492991999000""")

KEYWORD_SQL = ("WITH " + NEWEST_COMMENTS_CTE + """
SELECT row_key, text FROM comments WHERE regexp_matches(text, 'RUE')""")

TRIM_LANG_SQL = ("WITH " + NEWEST_COMMENTS_CTE + """
SELECT row_key, """ + TRIMMED_LANG + """ AS lang FROM comments""")

PLUS_MINUS_SCORES_SQL = ("WITH " + NEWEST_COMMENTS_CTE + """
SELECT row_key, CAST(coalesce(length(text) - length(replace(text, '+', '')), 0)
                   - coalesce(length(text) - length(replace(text, '-', '')), 0) AS INTEGER) AS score
FROM comments""")

LANG_AUDIT_SQL = ("WITH " + NEWEST_COMMENTS_CTE + """
SELECT lang, """ + TRIMMED_LANG + """ AS lang_trimmed,
       """ + FRENCH_GATE + """ AS gated, CAST(count(*) AS BIGINT) AS n
FROM comments GROUP BY lang""")

SORTED_COUNTS_SQL = COUNT_ORIENTATIONS_SQL + "\nORDER BY orientation"

COUNT_LINES_SQL = ("WITH " + LABELLED_COMMENTS_CTE + """
SELECT orientation || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM labelled GROUP BY orientation""")
