"""Reading the input tables and reducing a versioned feed to its newest rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMMENT_COLUMNS = ("row_key", "version", "date_ms", "text", "lang", "source",
                   "thread_id", "author", "reply_to")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables named ``<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def newest_versions(rows: DataFrame, key: str = "row_key",
                    version: str = "version") -> DataFrame:
    """One row per key: the row with the largest version.

    Rows equal in key and version are copies, so the pick among them does
    not matter. ``max_by`` is combined map-side before the shuffle, so a
    key holding a large share of all rows (many copies or many versions)
    reaches the reducer as one row per input partition rather than as all
    of its rows. Select only the columns needed before calling this: they
    all travel through the shuffle.
    """
    others = [c for c in rows.columns if c != key]
    newest = F.max_by(F.struct(*others), F.col(version)).alias("_newest")
    return rows.groupBy(key).agg(newest).select(key, "_newest.*")


def newest_where(rows: DataFrame, predicate: Column, key: str = "row_key",
                 version: str = "version") -> DataFrame:
    """Rows that are their key's newest version and satisfy ``predicate``.

    Same result as ``newest_versions(rows).where(predicate)``: the newest
    version of every key is found over all rows first, and a row is kept
    only if it is that newest version and passes. The predicate, however,
    runs map-side on every version, so only matching rows (for instance the
    few comments mentioning a keyword) carry their wide columns through the
    shuffle; the full table contributes just ``(key, version)`` pairs.
    """
    latest = rows.groupBy(key).agg(F.max(version).alias("_latest"))
    # Rows equal in key and version are copies, so whole-row distinct removes
    # them; it is a hash aggregation on the row, combined map-side.
    hits = rows.where(predicate).distinct()
    # version >= latest holds only for the newest version of a key.
    joined = hits.join(latest, on=key, how="inner").where(F.col(version) >= F.col("_latest"))
    return joined.drop("_latest")


def read_comments(spark: SparkSession, tables_dir: str,
                  columns: Sequence[str] = COMMENT_COLUMNS) -> DataFrame:
    """The comment feed reduced to each row_key's newest version."""
    cols = list(dict.fromkeys(["row_key", "version", *columns]))
    return newest_versions(read_table(spark, tables_dir, "blog_comments").select(*cols))
