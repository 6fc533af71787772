"""Authors: whom they answer, when they sit down to write and how many are active.

Replies are joined once to the comments they answer and then counted per
pair of authors, so later steps work on pairs, not on comments. A comment or
author that draws a large share of all replies is a skewed join key, which
adaptive execution splits, and a grouping key whose partial counts are
combined map-side.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from avis.functions.columns import MS_PER_DAY, dated, utc_day
from avis.plans.opinion import SCORING_COLUMNS, labelled
from avis.plans.params import CAMPAIGN_END, CAMPAIGN_START
from avis.session import run_dir, shared_dir
from avis.sources.lexicon import read_lexicon
from avis.sources.tables import read_comments

# Share of an author's influence that goes on to those the author answers.
PASSED_ON = 0.85
# The largest relative change of any author's value in the last round.
TOLERANCE = 1e-5
# The longest pause between two comments of one session.
SESSION_GAP_MS = 30 * 60_000
# A day's summary of its authors takes at most 2 to this power bytes; counts
# made from it are off by about 0.8%.
LOG2_SKETCH_SIZE = 14


def author_replies(comments: DataFrame) -> DataFrame:
    """Replies of one named author to another, with ``author`` and ``replied_to``."""
    answered = comments.where(F.col("author").isNotNull()).select(
        F.col("row_key").alias("_answered"), F.col("author").alias("replied_to"))
    replies = comments.where(F.col("author").isNotNull() & F.col("reply_to").isNotNull())
    return (replies.join(answered, F.col("reply_to") == F.col("_answered")).drop("_answered")
            .where(F.col("author") != F.col("replied_to")))


def influence(comments: DataFrame, passed_on: float = PASSED_ON, tolerance: float = TOLERANCE) -> DataFrame:
    """``author, influence`` of every named author of ``comments(row_key, author, reply_to)``.

    An author passes ``passed_on`` of their influence to those they answer,
    in proportion to the number of answers; the rest, and what authors who
    answer nobody hold, goes to all authors alike. That even part is the same
    for everybody, so values are first found with 1 in its place, round by
    round until none changes by more than ``tolerance`` of itself, and then
    divided by their sum.
    """
    shared_dir(comments.sparkSession)
    comments = comments.select("row_key", "author", "reply_to").checkpoint()
    pairs = author_replies(comments).groupBy("author", "replied_to").agg(F.count(F.lit(1)).alias("n"))
    totals = pairs.groupBy("author").agg(F.sum("n").alias("total"))
    edges = pairs.join(totals, "author").select(
        "author", "replied_to", (F.lit(passed_on) * F.col("n") / F.col("total")).alias("share")).checkpoint()
    # Only authors who are answered ever differ from 1.
    values = edges.select(F.col("replied_to").alias("author"), F.lit(1.0).alias("value")).distinct()
    change = 1.0
    while change > tolerance:
        passed = edges.join(values, "author", "left").select(
            F.col("replied_to").alias("author"), (F.col("share") * F.coalesce("value", F.lit(1.0))).alias("part"),
            F.lit(None).cast("double").alias("old"))
        old = values.select("author", F.lit(0.0).alias("part"), F.col("value").alias("old"))
        after = passed.unionByName(old).groupBy("author").agg(
            (1.0 + F.sum("part")).alias("value"), F.max("old").alias("old")).checkpoint()
        change = after.agg(F.max(F.abs(F.col("value") - F.col("old")) / F.col("value"))).first()[0] or 0.0
        values = after.select("author", "value")
    named = comments.where(F.col("author").isNotNull()).select("author").distinct()
    found = named.join(values, "author", "left").select("author", F.coalesce("value", F.lit(1.0)).alias("value"))
    total = found.agg(F.sum("value").alias("total"))
    # One row.
    return found.join(F.broadcast(total)).select("author", (F.col("value") / F.col("total")).alias("influence"))


def author_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The opinion leaders of the debate: authors answered by authors who are answered much."""
    return influence(read_comments(spark, tables_dir, ("author", "reply_to")))


def reply_network_opinion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ordered pair of authors: replies of one to the other and their orientations.

    Only those replies are scored.
    """
    comments = read_comments(spark, tables_dir, (*SCORING_COLUMNS, "author", "reply_to"))
    lab = labelled(author_replies(comments), read_lexicon(spark, tables_dir))
    return lab.groupBy("author", "replied_to").agg(
        F.count(F.lit(1)).alias("replies"),
        *[F.count_if(F.col("orientation") == o).alias(o) for o in ("positive", "negative", "neutral")])


def sessions(comments: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """``author, start_ms, end_ms, comments, threads``: each author's comments in sittings.

    ``comments`` has one row per comment; those without an author or a time
    are left out. Sittings are found within each author's days first and then
    joined over midnight, where a day has few of them however much the author
    writes.
    """
    shared_dir(comments.sparkSession)
    day = F.floor(F.col("date_ms") / MS_PER_DAY).alias("day")
    posts = comments.where(F.col("author").isNotNull() & F.col("date_ms").isNotNull()) \
        .select("author", "date_ms", "thread_id", day)

    def first_of_run(start: str, end: str, order: Window) -> F.Column:
        pause = F.col(start) - F.lag(end).over(order)
        return F.when(pause.isNull() | (pause > gap_ms), F.col(start))

    in_day, in_life = (Window.partitionBy(*keys).orderBy(by) for keys, by in ((("author", "day"), "date_ms"), (("author",), "part")))
    parts = (posts.withColumn("first", first_of_run("date_ms", "date_ms", in_day))
             .withColumn("part", F.max("first").over(in_day))
             .groupBy("author", "part", "thread_id").agg(F.max("date_ms").alias("end"), F.count(F.lit(1)).alias("n"))
             .checkpoint())
    starts = (parts.groupBy("author", "part").agg(F.max("end").alias("end"))
              .withColumn("first", first_of_run("part", "end", in_life))
              .select("author", "part", F.max("first").over(in_life).alias("start_ms")))
    return parts.join(starts, ["author", "part"]).groupBy("author", "start_ms").agg(
        F.max("end").alias("end_ms"), F.sum("n").alias("comments"), F.count_distinct("thread_id").alias("threads"))


def author_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sittings of every author, to spot accounts that flood the debate."""
    return sessions(read_comments(spark, tables_dir, ("author", "date_ms", "thread_id")))


def daily_authors(comments: DataFrame) -> DataFrame:
    """``day, authors``: a summary of each day's distinct authors, of limited size."""
    return (comments.where(dated("date_ms")).groupBy(utc_day("date_ms").alias("day"))
            .agg(F.hll_sketch_agg("author", F.lit(LOG2_SKETCH_SIZE)).alias("authors")))


def active_authors(summaries: DataFrame, first: date, last: date, lengths: tuple[int, ...] = (7, 30)) -> DataFrame:
    """``day, authors_<n>d``: distinct authors of the ``n`` days up to each day, from daily summaries.

    Each summary goes to the days it counts for, at most the longest length.
    """
    days = summaries.sparkSession.createDataFrame([(first, last)], "first date, last date") \
        .select(F.explode(F.sequence("first", "last")).alias("day"))
    reached = summaries.select(F.col("day").alias("posted"), "authors",
                               F.explode(F.sequence("day", F.date_add("day", max(lengths) - 1))).alias("day"))
    age = F.date_diff("day", "posted")
    counts = reached.where(F.col("day").between(first, last)).groupBy("day").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(age < n, F.col("authors")))).cast("double").alias(f"authors_{n}d")
        for n in lengths])
    return days.join(counts, "day", "left").fillna(0.0)


def author_sketches(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Weekly and monthly active authors of each campaign day, from summaries stored at ``out``."""
    path = out or f"{run_dir(spark, 'author_sketches')}/days"
    daily_authors(read_comments(spark, tables_dir, ("author", "date_ms"))).write.mode("overwrite").parquet(path)
    return active_authors(spark.read.parquet(path), CAMPAIGN_START, CAMPAIGN_END)
