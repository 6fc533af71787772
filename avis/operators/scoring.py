"""The lexicon scorer, built as table operators.

A comment's score is the sum, over its opinion words, of
``polarity * weight * sign`` plus twice the balance of its emoticons:

* text is lower-cased and cut into clauses at runs of ``. , ; : ! ?`` and
  line feeds; tokens are maximal runs of Unicode letters, numbered within
  their clause; no rule crosses a clause boundary;
* an opinion word is a token equal to a ``word`` entry of the lexicon;
* weight is 1 after a diminisher, else 4 after an intensifier or before the
  trailing intensifier, else 2 (only the adjacent token counts);
* a word is negated (sign -1, once) if a ``neg_av`` token is among the three
  previous tokens, or an active ``neg_ap`` token is among the two previous
  tokens or is the next one. A ``neg_ap`` token is active unless it is a weak
  negator, which is active only with a ``neg_av`` among its own three
  previous tokens;
* emoticons are whitespace-separated pieces of the original text equal to an
  emoticon entry; each adds or subtracts 2.

Tokens are exploded in place (a narrow operation) and matched against the
small lexicon with a broadcast hash join. A job stores its lexicon and
counts it once (:func:`prepare_lexicon`); every
table derived from it (emoticons, words, term roles) is a filter or a
grouping of it, so that one count bounds them all. The
context windows are partitioned by ``(row_key, clause)`` and see only the
tokens that are lexicon terms, so at most those few tokens are shuffled
(none when the comments arrive hash-partitioned by ``row_key``, as the
newest-version step leaves them); the full token stream never moves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from avis.functions.columns import is_french, orientation
from avis.session import shared_dir
from avis.sources.lexicon import DICTIONARY_LANG

# A clause ends at any run of these characters.
CLAUSE_BREAKS = "[.,;:!?\n]+"
# A token is a maximal run of Unicode letters.
WORD = r"\p{L}+"
# Emoticons are pieces of the text between runs of space, tab, CR and LF.
PIECE_BREAKS = "[ \t\r\n]+"
# An intensifier that strengthens the word before it rather than after it.
TRAILING_INTENSIFIER = "énormément"
# Negators after the verb that negate only when a negator before the verb
# appears among their own three previous tokens.
WEAK_NEGATORS = ("plus", "personne")
# The most lexicon rows that are broadcast to every task; a larger lexicon
# is joined by a shuffle instead.
MAX_BROADCAST_TERMS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_TERMS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds few rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


class Lexicon:
    """A lexicon stored once for a job, with its size checked once.

    ``small`` tells whether it (and so every filter or grouping of it) is
    few enough rows to be broadcast to every task.
    """

    def __init__(self, table: DataFrame, small: bool):
        self.table = table
        self.small = small

    def side(self, df: DataFrame) -> DataFrame:
        """``df`` (derived from this lexicon) as a join side: broadcast when the lexicon is small."""
        return F.broadcast(df) if self.small else df


def prepare_lexicon(lexicon: DataFrame | Lexicon, max_rows: int = MAX_BROADCAST_TERMS) -> Lexicon:
    """Store the lexicon and check its size, once per job.

    It is checkpointed rather than cached: a cache would outlive the job and
    hide later changes of the dictionary files from the next one.
    """
    if isinstance(lexicon, Lexicon):
        return lexicon
    shared_dir(lexicon.sparkSession)
    table = lexicon.checkpoint()
    return Lexicon(table, table.count() <= max_rows)


def lexicon_table(lexicon: DataFrame | Lexicon) -> DataFrame:
    return lexicon.table if isinstance(lexicon, Lexicon) else lexicon


def clause_tokens(text: Column) -> Column:
    """``array<array<string>>``: the tokens of each clause holding any."""
    clauses = F.split(F.lower(text), CLAUSE_BREAKS)
    tokens = F.transform(clauses, lambda c: F.regexp_extract_all(c, F.lit(WORD), 0))
    return F.filter(tokens, lambda t: F.size(t) > 0)


def tokenize(comments: DataFrame) -> DataFrame:
    """``row_key, clause, pos, token``: one row per token, positions from 0."""
    by_clause = comments.select(
        "row_key", F.posexplode(clause_tokens(F.col("text"))).alias("clause", "tokens"))
    return by_clause.select("row_key", "clause",
                            F.posexplode("tokens").alias("pos", "token"))


def emoticon_entries(lexicon: DataFrame | Lexicon) -> DataFrame:
    return lexicon_table(lexicon).where(F.col("kind") == "emoticon").select("term", "polarity")


def emoticon_hits(comments: DataFrame, lexicon: DataFrame | Lexicon) -> DataFrame:
    """``row_key, term, polarity``: one row per piece equal to an emoticon."""
    pieces = comments.select("row_key",
                             F.explode(F.split(F.col("text"), PIECE_BREAKS)).alias("piece"))
    lex = prepare_lexicon(lexicon)
    emo = lex.side(emoticon_entries(lex))
    return pieces.join(emo, pieces["piece"] == emo["term"]).select("row_key", "term", "polarity")


def score_emoticons(comments: DataFrame, lexicon: DataFrame | Lexicon) -> DataFrame:
    """``row_key, positive, negative, emoticon_score`` for every comment."""
    lexicon = prepare_lexicon(lexicon)
    per_comment = (emoticon_hits(comments, lexicon).groupBy("row_key")
                   .agg(F.count_if(F.col("polarity") > 0).alias("positive"),
                        F.count_if(F.col("polarity") < 0).alias("negative")))
    counts = (comments.select("row_key").join(per_comment, "row_key", "left")
              .select("row_key",
                      F.coalesce("positive", F.lit(0)).cast("int").alias("positive"),
                      F.coalesce("negative", F.lit(0)).cast("int").alias("negative")))
    return counts.withColumn("emoticon_score",
                             (F.lit(2) * (F.col("positive") - F.col("negative"))).cast("int"))


def term_roles(lexicon: DataFrame | Lexicon, lang: str = DICTIONARY_LANG,
               trailing: str = TRAILING_INTENSIFIER,
               weak: tuple[str, ...] = WEAK_NEGATORS) -> DataFrame:
    """One row per word-level term with its polarity and modifier/negator flags."""
    lexicon = lexicon_table(lexicon)
    spark = lexicon.sparkSession
    words = lexicon.where((F.col("lang") == lang) & (F.col("kind") != "emoticon"))
    trailing_row = spark.createDataFrame([(lang, trailing, "trailing", None)],
                                         "lang string, term string, kind string, polarity int")
    kind = F.col("kind")
    return (words.unionByName(trailing_row).groupBy("term")
            .agg(F.max(F.when(kind == "word", F.col("polarity"))).alias("polarity"),
                 F.max(kind == "intensifier").alias("intensifier"),
                 F.max(kind == "diminisher").alias("diminisher"),
                 F.max(kind == "neg_av").alias("neg_av"),
                 F.max(kind == "neg_ap").alias("neg_ap"),
                 F.max(kind == "trailing").alias("trailing"))
            .withColumn("weak", F.col("term").isin(*weak)))


def word_entries(lexicon: DataFrame | Lexicon, lang: str = DICTIONARY_LANG) -> DataFrame:
    return (lexicon_table(lexicon).where((F.col("lang") == lang) & (F.col("kind") == "word"))
            .select("term", "polarity"))


def match_polarity(comments: DataFrame, lexicon: DataFrame | Lexicon,
                   lang: str = DICTIONARY_LANG) -> DataFrame:
    """``row_key, clause, pos, token, polarity``: every opinion-word occurrence."""
    toks = tokenize(comments)
    lex = prepare_lexicon(lexicon)
    words = lex.side(word_entries(lex, lang))
    return (toks.join(words, toks["token"] == words["term"])
            .select("row_key", "clause", "pos", "token", "polarity"))


def opinion_contexts(comments: DataFrame, lexicon: DataFrame | Lexicon,
                     lang: str = DICTIONARY_LANG,
                     trailing: str = TRAILING_INTENSIFIER,
                     weak: tuple[str, ...] = WEAK_NEGATORS) -> DataFrame:
    """Every opinion-word occurrence with its modifiers and negation.

    Columns ``row_key, clause, pos, token, polarity, intensified, diminished,
    weight, negated``. Only tokens that are lexicon terms are kept after the
    join; their distances still come from the full token numbering, so the
    context windows are range frames over ``pos``.
    """
    toks = tokenize(comments)
    lex = prepare_lexicon(lexicon)
    roles = lex.side(term_roles(lex, lang, trailing, weak))
    special = toks.join(roles, toks["token"] == roles["term"]).drop("term")
    return (in_context(special).where(F.col("polarity").isNotNull())
            .select("row_key", "clause", "pos", "token", "polarity", "intensified",
                    "diminished", "weight", "negated"))


def in_context(special: DataFrame) -> DataFrame:
    """Add ``intensified, diminished, weight, negated`` to tokens that have their :func:`term_roles`."""
    w = Window.partitionBy("row_key", "clause").orderBy("pos")

    def near(flag: str, lo: int, hi: int) -> Column:
        return F.coalesce(F.max(F.col(flag)).over(w.rangeBetween(lo, hi)), F.lit(False))

    first = (special
             .withColumn("neg_av_before", near("neg_av", -3, -1))
             .withColumn("intensified", near("intensifier", -1, -1) | near("trailing", 1, 1))
             .withColumn("diminished", near("diminisher", -1, -1))
             .withColumn("active_ap", F.col("neg_ap") & (~F.col("weak") | F.col("neg_av_before"))))
    negated = (F.col("neg_av_before") | near("active_ap", -2, -1) | near("active_ap", 1, 1))
    weight = (F.when(F.col("diminished"), F.lit(1))
              .when(F.col("intensified"), F.lit(4)).otherwise(F.lit(2)))
    return first.withColumn("negated", negated).withColumn("weight", weight)


def weight_intensifiers(comments: DataFrame, lexicon: DataFrame | Lexicon) -> DataFrame:
    return opinion_contexts(comments, lexicon).select("row_key", "clause", "pos", "intensified")


def weight_diminishers(comments: DataFrame, lexicon: DataFrame | Lexicon) -> DataFrame:
    return opinion_contexts(comments, lexicon).select("row_key", "clause", "pos",
                                                      "diminished", "weight")


def mark_negation(comments: DataFrame, lexicon: DataFrame | Lexicon) -> DataFrame:
    return opinion_contexts(comments, lexicon).select("row_key", "clause", "pos", "negated")


def score_parts(comments: DataFrame, lexicon: DataFrame | Lexicon) -> DataFrame:
    """``row_key, score`` for comments with at least one word or emoticon hit."""
    lexicon = prepare_lexicon(lexicon)
    ctx = opinion_contexts(comments, lexicon)
    words = ctx.select("row_key", (F.col("polarity") * F.col("weight")
                                   * F.when(F.col("negated"), F.lit(-1)).otherwise(F.lit(1))
                                   ).alias("v"))
    emos = emoticon_hits(comments, lexicon).select("row_key", (F.lit(2) * F.col("polarity")).alias("v"))
    return (words.unionByName(emos).groupBy("row_key")
            .agg(F.sum("v").cast("int").alias("score")))


def score_comments(comments: DataFrame, lexicon: DataFrame | Lexicon) -> DataFrame:
    """``row_key, score``: the lexicon score of every comment (0 without hits)."""
    parts = score_parts(comments, lexicon)
    return (comments.select("row_key").join(parts, "row_key", "left")
            .select("row_key", F.coalesce("score", F.lit(0)).cast("int").alias("score")))


def score_in_one_pass(comments: DataFrame, lexicon: DataFrame | Lexicon, code: str = DICTIONARY_LANG) -> DataFrame:
    """Add ``score`` as :func:`score_by_language` does with the lexicon scorer, reading ``comments`` once.

    ``row_key`` must be unique. Each comment becomes one row that carries its
    columns, a row per word and a row per piece that may be an emoticon; one
    join with the lexicon leaves the first and the matches, and one grouping by
    ``row_key`` puts them together again. Where ``comments`` are partitioned by
    ``row_key``, as newest versions are, none of this shuffles them.
    """
    lex = prepare_lexicon(lexicon)
    whole = F.struct(*(F.col(f"`{c}`") for c in comments.columns))
    absent = F.lit(None).cast(comments.select(whole).schema[0].dataType)

    def part(kind: str, clause: Column, tokens: Column, comment: Column = absent) -> Column:
        return F.struct(F.lit(kind).alias("kind"), clause.cast("int").alias("clause"), tokens.alias("tokens"),
                        comment.alias("comment"))

    # The key stands in for a token, so that a join by shuffle spreads these rows.
    own = F.array(part("comment", F.lit(-1), F.array("row_key"), whole))
    words = F.transform(clause_tokens(F.col("text")), lambda tokens, i: part("word", i, tokens))
    pieces = F.array(part("emoticon", F.lit(-2), F.split("text", PIECE_BREAKS)))
    scored = is_french("lang", code) & F.col("text").isNotNull()
    parts = comments.select("row_key", F.explode(
        F.when(scored, F.concat(own, words, pieces)).otherwise(own)).alias("part")).select("row_key", "part.*")
    # As columns of their own, so that those nobody reads later are dropped here.
    carried = {c: f"comment {c}" for c in comments.columns}
    tokens = parts.select("row_key", "kind", "clause", *(F.col("comment")[c].alias(name) for c, name in carried.items()),
                          F.posexplode("tokens").alias("pos", "token"))

    emoticons = emoticon_entries(lex).groupBy("term").agg(F.sum("polarity").cast("int").alias("polarity"))
    terms = lex.side(term_roles(lex).withColumn("of", F.lit("word")).unionByName(
        emoticons.withColumn("of", F.lit("emoticon")), allowMissingColumns=True))
    found = tokens.join(terms, (tokens["token"] == terms["term"]) & (tokens["kind"] == terms["of"]), "left").where(
        (F.col("kind") == "comment") | F.col("term").isNotNull())
    value = F.when(F.col("kind") == "emoticon", 2 * F.col("polarity")).otherwise(
        F.col("polarity") * F.col("weight") * F.when(F.col("negated"), -1).otherwise(1))
    return (in_context(found).groupBy("row_key")
            .agg(F.coalesce(F.sum(value), F.lit(0)).cast("int").alias("comment score"),
                 *(F.first(name, ignorenulls=True).alias(name) for name in carried.values()))
            .select(*(F.col(name).alias(c) for c, name in carried.items()), F.col("comment score").alias("score")))


# A scorer takes the comments to score (row_key, text, lang) and returns
# row_key, score for any subset of them; comments it leaves out score 0.
Scorer = Callable[[DataFrame], DataFrame]


def lexicon_scorer(lexicon: DataFrame | Lexicon) -> Scorer:
    lex = prepare_lexicon(lexicon)
    return lambda comments: score_parts(comments, lex)


def score_by_language(comments: DataFrame, scorer: Scorer, code: str = DICTIONARY_LANG) -> DataFrame:
    """Add ``score``: scored by ``scorer`` where the trimmed lang is ``code``, else 0.

    Every input row is kept; only gated rows are handed to the scorer, so a
    costly scorer never sees the others.
    """
    gated = comments.where(is_french("lang", code)).select("row_key", "text", "lang")
    scores = scorer(gated).select("row_key", F.col("score").alias("_score"))
    return (comments.join(scores, "row_key", "left")
            .withColumn("score", F.coalesce("_score", F.lit(0)).cast("int"))
            .drop("_score"))


def label_orientation(scored: DataFrame, score: str = "score") -> DataFrame:
    """Add ``orientation`` from the sign of the score."""
    return scored.withColumn("orientation", orientation(score))


def apply_scorer(comments: DataFrame, fn: Callable[[Column, Column], Column]) -> DataFrame:
    """Add ``score = fn(text, lang)`` to every row, text and lang as stored.

    ``fn`` may build a Column expression (kept in the JVM) or be a vectorized
    ``pandas_udf``; either way each row is scored exactly once.
    """
    return comments.withColumn("score", fn(F.col("text"), F.col("lang")).cast("int"))
