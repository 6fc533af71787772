"""When the daily number of comments on a topic moved to a new level."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avis.functions.columns import ORIENTATIONS
from avis.plans.params import CAMPAIGN_END, CAMPAIGN_START
from avis.plans.reports import TOPIC_KEYWORDS, keyword_daily_opinion

PERIODS_SCHEMA = "keyword string, orientation string, first_day date, last_day date, daily_mean double"


def level_periods(counts: np.ndarray) -> list[tuple[int, int]]:
    """First and last index of the periods that divide a daily series best.

    A division costs the squared distances of the counts' square roots, whose
    spread does not grow with the level, from their period's mean, and
    ``ln(days)`` for each period. The best division up to a day is the best one up to
    some earlier day and one more period.
    """
    n, roots = len(counts), np.sqrt(counts)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (roots, roots * roots))
    best, cut = np.zeros(n + 1), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        start = np.arange(end)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        costs = best[:end] + spread + np.log(n)
        cut[end] = costs.argmin()
        best[end] = costs[cut[end]]
    periods, end = [], n
    while end:
        periods.append((int(cut[end]), end - 1))
        end = cut[end]
    return periods[::-1]


def shifts(daily: DataFrame, keywords=TOPIC_KEYWORDS, first: date = CAMPAIGN_START,
           last: date = CAMPAIGN_END) -> DataFrame:
    """``keyword, orientation, first_day, last_day, daily_mean`` from counts per keyword and day.

    Every keyword and orientation has one series with a value for each day from
    ``first`` to ``last``, 0 where ``daily`` has none, so a task holds as many
    numbers as there are days.
    """
    days = (last - first).days + 1
    counted = daily.where(F.col("day").between(first, last)).select(
        "keyword", F.date_diff("day", F.lit(first)).alias("i"),
        F.explode(F.create_map(*[c for o in ORIENTATIONS for c in (F.lit(o), F.col(o))])).alias("orientation", "n"))
    series = daily.sparkSession.createDataFrame([(k, o, 0, 0) for k in keywords for o in ORIENTATIONS],
                                                "keyword string, orientation string, i int, n bigint")

    def divide(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.bincount(rows["i"], rows["n"], days)
        day = np.datetime64(first) + np.arange(days)
        return pd.DataFrame([(*key, day[a].item(), day[b].item(), counts[a:b + 1].mean()) for a, b in level_periods(counts)],
                            columns=["keyword", "orientation", "first_day", "last_day", "daily_mean"])

    return counted.unionByName(series).groupBy("keyword", "orientation").applyInPandas(divide, PERIODS_SCHEMA)


def opinion_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of steady opinion on each campaign topic, to link their ends to events."""
    return shifts(keyword_daily_opinion(spark, tables_dir))
