"""How a report's counts change while late comments and edits reach the store.

A comment's state at the end of a day is its last version stored by then.
Every day on which a comment was stored therefore takes it out of the
orientation it had before and puts it into the one it has now; adding these
changes up gives the report of every day from one pass over the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from avis.functions.columns import utc_day
from avis.operators.filters import selection
from avis.operators.scoring import Lexicon
from avis.plans.opinion import feed, labelled
from avis.plans.params import REPORT_END, REPORT_KEYWORD, REPORT_START, REPORT_TZ, window_bounds
from avis.session import shared_dir
from avis.sources.lexicon import read_lexicon


def revisions(rows: DataFrame, lexicon: DataFrame | Lexicon, lo: int, hi: int, keyword: str) -> DataFrame:
    """``day, orientation, n, change`` of the report over stored versions ``rows``.

    One row per day and orientation whose count at the end of the UTC day of
    storage differs from the day before. However often a comment was stored
    on a day, only its last version of that day counts, so no comment brings
    more rows than there are days; texts travel only where they are selected.
    """
    shared_dir(rows.sparkSession)
    selected = F.when(selection(lo, hi, keyword), F.struct("text", "lang"))
    daily = (rows.select("row_key", "version", utc_day("version").alias("day"), selected.alias("selected"))
             .where(F.col("day").isNotNull())
             .groupBy("row_key", "day").agg(F.max_by("selected", "version").alias("selected"))).checkpoint()
    # The scorer tells comments apart by row_key, so each day's version gets its own.
    of_day = F.concat_ws(" ", F.col("day").cast("string"), F.col("row_key")).alias("row_key")
    labels = labelled(daily.where(F.col("selected").isNotNull()).select(of_day, "selected.*"), lexicon)
    states = (daily.select("row_key", "day", of_day.alias("of"))
              .join(labels.select(F.col("row_key").alias("of"), "orientation"), "of", "left"))
    before = F.lag("orientation").over(Window.partitionBy("row_key").orderBy("day"))
    changes = (states.select("day", "orientation", before.alias("before"))
               .select("day", F.inline(F.array(F.struct(F.col("orientation"), F.lit(1).alias("by")),
                                               F.struct(F.col("before").alias("orientation"), F.lit(-1).alias("by")))))
               .where(F.col("orientation").isNotNull())
               .groupBy("day", "orientation").agg(F.sum("by").alias("change")).where(F.col("change") != 0))
    total = F.sum("change").over(Window.partitionBy("orientation").orderBy("day"))
    return changes.select("day", "orientation", total.alias("n"), "change")


def report_revisions(spark: SparkSession, tables_dir: str, start: str = REPORT_START, end: str = REPORT_END,
                     tz: str = REPORT_TZ, keyword: str = REPORT_KEYWORD) -> DataFrame:
    """The opinion report's counts by the day the store had them, to see when a report is final."""
    lo, hi = window_bounds(start, end, tz)
    return revisions(feed(spark, tables_dir), read_lexicon(spark, tables_dir), lo, hi, keyword)
