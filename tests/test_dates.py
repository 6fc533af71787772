"""Reports by date leave out values that no calendar date can state."""

from __future__ import annotations

from datetime import date, datetime
from avis.plans.threads import parent_links

NOON = 1492689600000  # 2017-04-20 12:00 UTC


def test_parents_of_replies_starts_and_deleted_comments(spark):
    rows = spark.createDataFrame([("a", None), ("b", "a"), ("c", "gone")], "row_key string, reply_to string")
    assert {tuple(r) for r in parent_links(rows).collect()} == {("a", None), ("b", "a"), ("c", None)}
