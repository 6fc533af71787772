"""Intermediate tables and row numbers that hold at any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from avis.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps neither recompute it nor depend on the executor that did.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: str, order: list[str], name: str, n_rows: int) -> DataFrame:
    """``df`` with ``name``: gapless numbers from 0 within each ``group``.

    A group may hold any share of all rows. Its rows are dealt by a hash of
    ``order`` into cells that one task can sort, each cell is numbered alone,
    and the cell's number of earlier rows is added. Rows alike in ``order``
    get their numbers in any order.
    """
    cells = max(256, n_rows // 100_000)
    cell = F.pmod(F.xxhash64(*order), F.lit(cells))
    before = (df.groupBy(F.col(group).alias("_group"), cell.alias("_of")).agg(F.count("*").alias("_n"))
              .select("_group", "_of", (F.sum("_n").over(Window.partitionBy("_group").orderBy("_of"))
                                        - F.col("_n")).alias("_before")))
    rows = df.withColumn("_cell", cell)
    joined = rows.join(before, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_of")))
    within = F.row_number().over(Window.partitionBy(group, "_cell").orderBy(*order))
    return joined.withColumn(name, within - 1 + F.col("_before")).drop("_group", "_of", "_before", "_cell")


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))
