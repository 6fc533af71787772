"""Orientation counts: counting, merging partial counts and ordering."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_orientations(labelled: DataFrame, *keys: str) -> DataFrame:
    """``*keys, orientation, n``: comments per label (labels that occur only).

    Partial counts are combined map-side, so even a key holding a large
    share of the comments costs one row per input partition in the shuffle.
    """
    return labelled.groupBy(*keys, "orientation").agg(F.count(F.lit(1)).alias("n"))


def merge_counts(*counts: DataFrame) -> DataFrame:
    """Sum partial ``orientation, n`` results of separate runs."""
    if not counts:
        raise ValueError("merge_counts needs at least one input")
    union = reduce(lambda a, b: a.unionByName(b), [c.select("orientation", "n") for c in counts])
    return union.groupBy("orientation").agg(F.sum("n").cast("long").alias("n"))


def sort_counts(counts: DataFrame) -> DataFrame:
    """Counts in ascending code-point order of label (a single sorted task)."""
    return counts.coalesce(1).orderBy("orientation")
