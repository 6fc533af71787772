"""Request bounds across clock changes, and the physical plans of the main report."""

from __future__ import annotations

import contextlib
import io

from avis.operators import scoring
from avis.operators.filters import selection
from avis.plans.opinion import feed, labelled
from avis.plans.params import epoch_millis, window_bounds
from avis.plans.requests import checked_requests, with_epoch_millis
from avis.sources.lexicon import read_lexicon
from avis.sources.tables import newest_where

# Made-up requests around the Paris clock changes of 2017 and bad inputs.
REQUESTS = [
    (1, "RUE", "2017/04/09 00:00:00", "2017/04/23 23:59:59", "UTC"),
    (2, "RUE", "2017/04/09 00:00:00", "2017/04/23 23:59:59", "Europe/Paris"),
    (3, "RUE", "2017/03/26 02:30:00", "2017/10/29 02:30:00", "Europe/Paris"),
    (4, "RUE", "2017/02/30 00:00:00", "2017/03/01 00:00:00", "UTC"),
    (5, None, "2017/04/01 00:00:00", "2017/04/02 00:00:00", "UTC"),
    (6, "RUE", "2017-04-01 00:00:00", "2017/04/02 00:00:00", "UTC"),
]
SCHEMA = "report_id long, keyword string, start_text string, end_text string, tz string"


def test_bounds(spark):
    df = spark.createDataFrame(REQUESTS, SCHEMA)
    got = {r.report_id: (r.start_ms, r.end_ms) for r in with_epoch_millis(df).collect()}
    assert got[1] == (1491696000000, 1492991999000)
    assert got[2] == (1491688800000, 1492984799000)
    # 02:30 does not exist on 26 March (moves to 03:30 CEST); on 29 October
    # it happens twice and the earlier (CEST) one is taken.
    assert got[3] == (1490491800000, 1509237000000)
    assert got[3] == (epoch_millis("2017/03/26 02:30:00", "Europe/Paris"),
                      epoch_millis("2017/10/29 02:30:00", "Europe/Paris"))
    assert got[4] == (None, 1488326400000)
    assert got[6][0] is None


def test_rejections(spark):
    df = spark.createDataFrame(REQUESTS, SCHEMA)
    got = {r.report_id: r.reason for r in checked_requests(df).collect()}
    assert got == {1: None, 2: None, 3: None, 4: "bad start", 5: "missing keyword", 6: "bad start"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_selection_reaches_the_scan(spark, sf0001):
    lo, hi = window_bounds()
    plan = _plan(newest_where(feed(spark, sf0001), selection(lo, hi, "RUE")))
    assert "GreaterThanOrEqual(date_ms,1491696000000)" in plan
    assert "LessThanOrEqual(date_ms,1492991999000)" in plan
    assert "StringContains(text,RUE)" in plan


def test_lexicon_scorer_stays_in_the_jvm(spark, sf0001):
    lexicon = scoring.prepare_lexicon(read_lexicon(spark, sf0001))
    plan = _plan(labelled(feed(spark, sf0001), lexicon))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
