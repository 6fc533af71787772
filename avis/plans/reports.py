"""Opinion reports over the whole comment feed.

Each report labels comments once (newest version per key, French gate,
lexicon score, sign) and then aggregates. Groupings are on low-cardinality
keys (day, hour, source, label) or on keys whose partial aggregates are
combined map-side, so a hot thread, day or author never funnels all of its
rows into one task. Top-k reports use ``orderBy().limit()``, which keeps a
bounded top-k per partition before merging.
"""

from __future__ import annotations

import random

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from avis.functions.columns import ORIENTATIONS, dated, is_french, utc_day, utc_hour
from avis.operators import scoring
from avis.operators.counts import count_orientations
from avis.operators.filters import selection
from avis.plans.opinion import SCORING_COLUMNS, feed, labelled, labelled_comments
from avis.plans.params import CAMPAIGN_END, CAMPAIGN_START, REPORT_KEYWORD, epoch_millis, window_bounds
from avis.sources.lexicon import read_lexicon
from avis.sources.tables import newest_where, read_comments

# Topic keywords of the campaign, matched as case-sensitive literal substrings.
TOPIC_KEYWORDS = ("débat", "impôt", "école", "retraite", "transport", "santé", "emploi", "logement")
# The live debate thread.
DEBATE_THREAD = 7
MS_PER_DAY = 86_400_000


def _count_labels(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count_if(F.col("orientation") == "positive").alias("positive"),
        F.count_if(F.col("orientation") == "negative").alias("negative"),
        F.count_if(F.col("orientation") == "neutral").alias("neutral"),
        F.count(F.lit(1)).alias("total"))


def opinion_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``day, orientation, n``: daily counts over all dated comments."""
    lab = labelled_comments(spark, tables_dir).where(dated("date_ms"))
    return count_orientations(lab.withColumn("day", utc_day("date_ms")), "day")


def opinion_by_hour(spark: SparkSession, tables_dir: str,
                    thread_id: int = DEBATE_THREAD) -> DataFrame:
    """``hour, orientation, n`` within one thread (newest versions only)."""
    rows = feed(spark, tables_dir, (*SCORING_COLUMNS, "thread_id"))
    in_thread = newest_where(rows, (F.col("thread_id") == thread_id) & dated("date_ms"))
    lab = labelled(in_thread, read_lexicon(spark, tables_dir))
    return count_orientations(lab.withColumn("hour", utc_hour("date_ms")), "hour")


def opinion_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``source, orientation, n`` with host names compared case-insensitively."""
    lab = labelled_comments(spark, tables_dir, ("source",))
    return count_orientations(lab.withColumn("source", F.lower("source")), "source")


def opinion_by_thread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per thread: label counts, total and net opinion."""
    lab = labelled_comments(spark, tables_dir, ("thread_id",))
    return (_count_labels(lab, "thread_id")
            .withColumn("net", F.col("positive") - F.col("negative"))
            .select("thread_id", "positive", "negative", "neutral", "total", "net"))


def top_negative_threads(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` threads with the most negative comments (ties by thread id)."""
    per_thread = _count_labels(labelled_comments(spark, tables_dir, ("thread_id",)), "thread_id")
    top = (per_thread.where(F.col("negative") > 0)
           .orderBy(F.col("negative").desc(), F.col("thread_id").asc()).limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("negative").desc(), F.col("thread_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "thread_id", "negative", "total")


def keyword_opinion_matrix(spark: SparkSession, tables_dir: str,
                           keywords=TOPIC_KEYWORDS) -> DataFrame:
    """``keyword, orientation, n`` for several literal keywords in one pass."""
    lab = labelled_comments(spark, tables_dir)
    kws = F.array(*[F.lit(k) for k in keywords])
    hits = lab.select("orientation", F.explode(F.filter(kws, lambda k: F.col("text").contains(k)))
                      .alias("keyword"))
    return count_orientations(hits, "keyword")


def keyword_daily_opinion(spark: SparkSession, tables_dir: str,
                          keywords=TOPIC_KEYWORDS) -> DataFrame:
    """``keyword, day, positive, negative, neutral, net``: a daily opinion line per topic.

    Each dated comment counts once for every topic keyword its text contains
    (a case-sensitive literal substring), on its UTC posting day; the
    grouping key (keyword, day) is small and partial counts are combined
    map-side, so a busy day or topic never lands in one task.
    """
    lab = labelled_comments(spark, tables_dir).where(dated("date_ms"))
    kws = F.array(*[F.lit(k) for k in keywords])
    hits = lab.select(utc_day("date_ms").alias("day"), "orientation",
                      F.explode(F.filter(kws, lambda k: F.col("text").contains(k))).alias("keyword"))
    return (_count_labels(hits, "keyword", "day")
            .select("keyword", "day", "positive", "negative", "neutral",
                    (F.col("positive") - F.col("negative")).alias("net")))


def rolling_net_opinion(spark: SparkSession, tables_dir: str, days: int = 7,
                        start: date = CAMPAIGN_START, end: date = CAMPAIGN_END) -> DataFrame:
    """``day, positive, negative, net`` over a trailing window, for every calendar day.

    Daily counts are computed first (one row per day); each day's counts are
    then spread to the ``days`` calendar days whose window holds it, so the
    window becomes an equi-join on day rather than a range join.
    """
    lab = labelled_comments(spark, tables_dir).where(dated("date_ms"))
    daily = (lab.groupBy(utc_day("date_ms").alias("day"))
             .agg(F.count_if(F.col("orientation") == "positive").alias("positive"),
                  F.count_if(F.col("orientation") == "negative").alias("negative")))
    spread = (daily.select(F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("day"),
                           "positive", "negative"))
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    rolled = (calendar.join(spread, "day", "left").groupBy("day")
              .agg(F.coalesce(F.sum("positive"), F.lit(0)).cast("long").alias("positive"),
                   F.coalesce(F.sum("negative"), F.lit(0)).cast("long").alias("negative")))
    return rolled.withColumn("net", F.col("positive") - F.col("negative"))


def author_opinion_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per named author: activity, French share, label counts and mean gated score."""
    lab = (labelled_comments(spark, tables_dir, ("author",))
           .where(F.col("author").isNotNull())
           .withColumn("gated", is_french("lang")))
    return lab.groupBy("author").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if("gated").alias("french"),
        F.count_if(F.col("orientation") == "positive").alias("positive"),
        F.count_if(F.col("orientation") == "negative").alias("negative"),
        F.avg(F.when(F.col("gated"), F.col("score"))).alias("mean_score"))


def top_opinion_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` opinion words used most in French comments, with negated uses."""
    french = read_comments(spark, tables_dir, ("text", "lang")).where(is_french("lang"))
    ctx = scoring.opinion_contexts(french, read_lexicon(spark, tables_dir))
    per_term = ctx.groupBy(F.col("token").alias("term")).agg(
        F.max("polarity").alias("polarity"),
        F.count(F.lit(1)).alias("occurrences"),
        F.count_if("negated").alias("negated"))
    top = per_term.orderBy(F.col("occurrences").desc(), F.col("term").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("occurrences").desc(), F.col("term").asc()))
    return top.select(rank.cast("int").alias("rank"), "term", "polarity", "occurrences", "negated")


def emoticon_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lexicon emoticon (used or not): occurrences and comments using it."""
    lexicon = scoring.prepare_lexicon(read_lexicon(spark, tables_dir))
    texts = read_comments(spark, tables_dir, ("text",))
    per_comment = scoring.emoticon_hits(texts, lexicon).groupBy("row_key", "term").agg(
        F.count(F.lit(1)).alias("uses"))
    per_term = per_comment.groupBy("term").agg(F.sum("uses").alias("occurrences"),
                                               F.count(F.lit(1)).alias("comments"))
    return (scoring.emoticon_entries(lexicon).join(per_term, "term", "left")
            .select("term", "polarity",
                    F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"),
                    F.coalesce("comments", F.lit(0)).cast("long").alias("comments")))


def french_scores(spark: SparkSession, tables_dir: str, extra=()) -> DataFrame:
    """Comments passing the French gate with their lexicon score."""
    french = read_comments(spark, tables_dir, ("text", "lang", *extra)).where(is_french("lang"))
    return scoring.score_by_language(french, scoring.lexicon_scorer(read_lexicon(spark, tables_dir)))


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``score, n`` over French comments."""
    return french_scores(spark, tables_dir).groupBy("score").agg(F.count(F.lit(1)).alias("n"))


def compare_periods(spark: SparkSession, tables_dir: str,
                    first_end: str = "2017/04/16 23:59:59",
                    second_start: str = "2017/04/17 00:00:00") -> DataFrame:
    """Report counts in the two halves of the report window and their change.

    Both halves include their bounds; a comment between them is in neither.
    """
    lo, hi = window_bounds()
    before, after = epoch_millis(first_end), epoch_millis(second_start)
    lab = labelled(newest_where(feed(spark, tables_dir), selection(lo, hi, REPORT_KEYWORD)),
                   read_lexicon(spark, tables_dir))
    return (lab.where((F.col("date_ms") <= before) | (F.col("date_ms") >= after)).groupBy("orientation")
            .agg(F.count_if(F.col("date_ms") <= before).alias("n_before"),
                 F.count_if(F.col("date_ms") >= after).alias("n_after"))
            .withColumn("change", F.col("n_after") - F.col("n_before")))


def late_arrival_report(spark: SparkSession, tables_dir: str, late_ms: int = MS_PER_DAY) -> DataFrame:
    """Per posting day: comments, those stored more than a day late, worst delay."""
    rows = feed(spark, tables_dir, ("date_ms",))
    per_key = rows.groupBy("row_key").agg(F.max_by("date_ms", "version").alias("date_ms"),
                                          F.min("version").alias("arrival"))
    known = (per_key.where(dated("date_ms"))
             .withColumn("delay", F.col("arrival") - F.col("date_ms")))
    return known.groupBy(utc_day("date_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("delay") > late_ms).alias("late"),
        F.max("delay").alias("max_delay_ms"))


def edit_opinion_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``first_orientation, last_orientation, n`` over keys stored in several versions."""
    rows = feed(spark, tables_dir, ("text", "lang"))
    ends = (rows.groupBy("row_key")
            .agg(F.min_by(F.struct("text", "lang"), "version").alias("first"),
                 F.max_by(F.struct("text", "lang"), "version").alias("last"),
                 F.min("version").alias("v_first"), F.max("version").alias("v_last"))
            .where(F.col("v_first") < F.col("v_last")))
    # Both versions are scored together, each under a key of its own.
    both = (ends.select("row_key", F.explode(F.create_map(F.lit("first"), "first", F.lit("last"), "last")).alias("end", "row"))
            .select(F.col("row_key").alias("comment"), "end", F.concat("end", "row_key").alias("row_key"), "row.*"))
    return (labelled(both, read_lexicon(spark, tables_dir)).groupBy("comment")
            .agg(*[F.max(F.when(F.col("end") == end, F.col("orientation"))).alias(f"{end}_orientation")
                   for end in ("first", "last")])
            .groupBy("first_orientation", "last_orientation").agg(F.count(F.lit(1)).alias("n")))


def approx_distinct_authors(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """``day, authors``: HyperLogLog++ estimate of distinct named authors per day."""
    c = read_comments(spark, tables_dir, ("date_ms", "author")).where(dated("date_ms"))
    return c.groupBy(utc_day("date_ms").alias("day")).agg(
        F.approx_count_distinct("author", rsd).cast("double").alias("authors"))


def approx_score_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per source (lower-cased): count and approximate median and 90th percentile score."""
    s = french_scores(spark, tables_dir, ("source",)).withColumn("source", F.lower("source"))
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return (s.groupBy("source").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("source", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


def sampled_opinion_estimate(spark: SparkSession, tables_dir: str, fraction: float = 0.05,
                             seed: int | None = None) -> DataFrame:
    """The standard report's counts estimated from a Bernoulli sample of comments.

    Keys are sampled by a seeded hash while the feed is scanned, so all
    versions of a comment are in the sample or none, and only the sample is
    shuffled and tokenized; counts are scaled back by ``1 / fraction``.
    """
    lo, hi = window_bounds()
    salt = random.getrandbits(62) if seed is None else seed
    drawn = F.pmod(F.xxhash64(F.lit(salt), "row_key"), F.lit(1_000_000)) < int(fraction * 1_000_000)
    sample = newest_where(feed(spark, tables_dir).where(drawn), selection(lo, hi, REPORT_KEYWORD))
    counts = count_orientations(labelled(sample, read_lexicon(spark, tables_dir)))
    return counts.select("orientation", (F.col("n") / F.lit(fraction)).alias("n_est"))



def trending_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """``week, rank, word, docs, prev_docs, rise``: the words whose use rose most each week.

    ``docs`` counts the week's French comments with the word, ``prev_docs``
    those of the week before, and ``rise`` is their ratio with one added to
    both. Every count is also sent to the following week, so one grouping
    brings both weeks together; only each partition's best ``k`` words of a
    week are shuffled to be ranked. The first week with comments, and any
    after a week without, has nothing to compare with and gives no rows.
    """
    french = read_comments(spark, tables_dir, ("date_ms", "text", "lang")).where(is_french("lang") & dated("date_ms"))
    texts = french.select(F.trunc(utc_day("date_ms"), "week").alias("week"),
                          F.array_distinct(F.flatten(scoring.clause_tokens(F.col("text")))).alias("words"))
    # Null stands for the comments themselves, so weeks are counted along.
    seen = F.concat(F.array(F.lit(None).cast("string")), F.coalesce("words", F.array().cast("array<string>")))
    counts = texts.select("week", F.explode(seen).alias("word")).groupBy("week", "word").agg(F.count(F.lit(1)).alias("n"))
    both = counts.select(F.inline(F.array(
        F.struct("week", "word", F.col("n").alias("docs"), F.lit(0).cast("long").alias("prev_docs")),
        F.struct(F.date_add("week", 7).alias("week"), "word", F.lit(0).cast("long").alias("docs"),
                 F.col("n").alias("prev_docs"))))).groupBy("week", "word").agg(
        F.sum("docs").alias("docs"), F.sum("prev_docs").alias("prev_docs"))
    weeks = both.where(F.col("word").isNull() & (F.col("prev_docs") > 0)).select("week")
    risen = both.where(F.col("word").isNotNull() & (F.col("docs") > F.col("prev_docs"))).join(weeks, "week").withColumn(
        "rise", (F.col("docs") + 1) / (F.col("prev_docs") + 1))
    order = Window.partitionBy("week").orderBy(F.col("rise").desc(), F.col("docs").desc(), F.col("word").asc())
    return (risen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("week", "rank", "word", "docs", "prev_docs", "rise"))


def source_daily_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and site: its share of all comments and of all negative ones.

    A site that floods the feed shows as a jump of its share. Comments
    without a site are a group of their own.
    """
    lab = labelled_comments(spark, tables_dir, ("source",)).where(dated("date_ms"))
    per_site = lab.groupBy(utc_day("date_ms").alias("day"), F.lower("source").alias("source")).agg(
        F.count(F.lit(1)).alias("comments"), F.count_if(F.col("orientation") == "negative").alias("negative"))
    day = Window.partitionBy("day")
    negative = F.sum("negative").over(day)
    return per_site.select("day", "source", "comments", "negative",
                           (F.col("comments") / F.sum("comments").over(day)).alias("comment_share"),
                           F.when(negative > 0, F.col("negative") / negative).alias("negative_share"))


def opinion_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``orientation, n, share, margin``: the standard report's shares and how sure they are.

    A few authors write many comments, so comments are not independent draws.
    The margin is half the 95 % confidence interval of a share when whole
    authors are drawn; a comment without an author stands alone. It is null
    if there is only one author. Each author becomes one row of counts, from
    whose sums of squares all margins follow.
    """
    lo, hi = window_bounds()
    selected = newest_where(feed(spark, tables_dir, (*SCORING_COLUMNS, "author")), selection(lo, hi, REPORT_KEYWORD))
    lab = labelled(selected, read_lexicon(spark, tables_dir))
    alone = F.when(F.col("author").isNull(), F.col("row_key"))
    groups = _count_labels(lab, "author", alone.alias("alone"))
    labels = F.array(*[F.struct(F.lit(o).alias("orientation"), F.col(o).alias("a")) for o in ORIENTATIONS])
    sums = groups.select("total", F.inline(labels)).groupBy("orientation").agg(
        F.sum("a").alias("n"), F.sum("total").alias("all"), F.count(F.lit(1)).alias("groups"),
        F.sum(F.pow("a", F.lit(2))).alias("aa"), F.sum(F.col("a") * F.col("total")).alias("ab"),
        F.sum(F.pow("total", F.lit(2))).alias("bb")).where(F.col("n") > 0)
    share = F.col("n") / F.col("all")
    spread = F.greatest(F.col("aa") - 2 * share * F.col("ab") + share * share * F.col("bb"), F.lit(0.0))
    margin = 1.96 * F.sqrt(spread * F.col("groups") / (F.col("groups") - 1)) / F.col("all")
    return sums.select("orientation", "n", share.alias("share"), F.when(F.col("groups") > 1, margin).alias("margin"))
