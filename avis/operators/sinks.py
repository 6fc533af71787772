"""Writing results: the counts file and the scored-comments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COUNTS_SCHEMA = "orientation string, n bigint"


def count_lines(counts: DataFrame, *keys: str) -> DataFrame:
    """``label<TAB>n`` text lines of a counts result."""
    return counts.select(*keys, F.concat_ws("\t", "orientation", F.col("n").cast("string")).alias("line"))


def write_counts(counts: DataFrame, path: str) -> None:
    """Replace ``path`` with exactly one headerless file of ``label<TAB>n`` lines.

    Lines are in ascending code-point order of label, each ending in a line
    feed. Counts hold at most one row per label, so gathering them into one
    task costs nothing; empty counts leave one empty file.
    """
    (count_lines(counts).coalesce(1).sortWithinPartitions("orientation")
     .select("line").write.mode("overwrite").text(path))


def write_counts_per_key(counts: DataFrame, path: str, key: str) -> None:
    """One counts file per value of ``key``, in folders ``<key>=<value>``."""
    (count_lines(counts, key).repartition(key).sortWithinPartitions(key, "orientation")
     .write.mode("overwrite").partitionBy(key).text(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files under ``path``, without line feeds."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """``orientation, n`` read back from a counts file written by ``write_counts``."""
    parts = F.split(F.col("value"), "\t")
    return spark.read.text(path).select(F.get(parts, 0).alias("orientation"),
                                        F.get(parts, 1).cast("long").alias("n"))


def write_scored_comments(scored: DataFrame, path: str) -> None:
    """Replace ``path`` with the scored comments as a table partitioned by ``day``.

    Rows are rebalanced by day before writing so that each task writes few
    files; adaptive execution splits a day holding a large share of the
    comments over several tasks instead of one. Comments without a date land
    in the null-day partition. The overwrite replaces every partition of a
    previous run.
    """
    (scored.hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("day").parquet(path))
