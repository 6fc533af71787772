"""Stored tables that get one new Parquet folder per version.

A table's folder holds ``<number>-<id>`` folders, each a whole version as
Spark wrote it. Spark marks a folder when all its files are there, and readers
take the marked folder with the highest number: a job that stops before that
leaves the version before it in place and can simply run again. One job at a
time writes a table; old versions stay until the table's owner deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def newest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Number and folder of the newest complete version, or None."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    folder = path(root)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return None
    names = [found.getPath().getName() for found in files.listStatus(folder)]
    for number, name in sorted(((int(n.rpartition("-")[0]), n) for n in names), reverse=True):
        if files.exists(path(folder, f"{name}/_SUCCESS")):
            return number, f"{root}/{name}"
    return None


def read_version(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest complete version, or an empty table of ``schema`` before the first."""
    newest = newest_version(spark, root)
    return spark.read.schema(schema).parquet(newest[1]) if newest else spark.createDataFrame([], schema)


def write_version(table: DataFrame, root: str, number: int | None = None) -> None:
    """Write ``table``, which may read the version before, as version ``number`` (by default the next)."""
    if number is None:
        newest = newest_version(table.sparkSession, root)
        number = newest[0] + 1 if newest else 0
    table.write.parquet(f"{root}/{number}-{uuid.uuid4().hex}")
