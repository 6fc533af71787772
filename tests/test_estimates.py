"""Approximate jobs stay within their allowed error of the exact answers."""

from __future__ import annotations

import math
import os

import pytest

from avis.plans import opinion, reports, reports_sql
from helpers import duck_rows


@pytest.fixture(scope="module")
def tables(data_root_dir):
    return os.path.join(data_root_dir, "sf0.1")


def test_distinct_authors_within_five_percent(spark, tables):
    got = {r.day: r.authors for r in reports.approx_distinct_authors(spark, tables).collect()}
    exact = dict(duck_rows(tables, reports_sql.EXACT_DISTINCT_AUTHORS_SQL))
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_score_quantiles_within_one_percent_of_rank(spark, tables):
    got = {r.source: r for r in reports.approx_score_quantiles(spark, tables).collect()}
    scores: dict = {}
    for r in reports.french_scores(spark, tables, ("source",)).collect():
        scores.setdefault(r.source.lower() if r.source is not None else None, []).append(r.score)
    assert set(got) == set(scores)
    for source, values in scores.items():
        values.sort()
        n = len(values)
        row = got[source]
        assert row.n == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            # Ranks (1-based) at which the returned value occurs.
            first = values.index(value) + 1
            last = n - values[::-1].index(value)
            assert first - slack <= target <= last + slack, (source, q, value, target)


def test_sampled_estimate_within_bounds(spark, tables):
    exact = {r.orientation: r.n for r in opinion.opinion_report(spark, tables).collect()}
    f = 0.05
    for seed in (1, 2, 3):
        est = {r.orientation: r.n_est
               for r in reports.sampled_opinion_estimate(spark, tables, f, seed).collect()}
        for label, n in exact.items():
            bound = 4 * math.sqrt(n * (1 - f) / f)
            assert abs(est.get(label, 0.0) - n) <= bound + 1 / f, (seed, label, est.get(label), n)


def test_full_sample_is_exact(spark, tables):
    exact = sorted((r.orientation, float(r.n)) for r in opinion.opinion_report(spark, tables).collect())
    full = sorted(map(tuple, reports.sampled_opinion_estimate(spark, tables, 1.0, 7).collect()))
    assert full == exact
