"""Consensus labels and agreement on made-up ratings; classifier accuracy on held-out comments."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from avis.functions.columns import is_french
from avis.operators.filters import selection
from avis.plans import ratings
from avis.plans.opinion import feed
from avis.plans.params import window_bounds
from avis.sources.tables import newest_where

T0 = dt.datetime(2017, 6, 1)

# Made-up ratings: r1 changes its mind on c1, c2 is a tie, c3 has only
# unusable labels, c4 has a padded capitalised label and an exact repeat.
RATINGS = [
    ("c1", "r1", "negative", T0), ("c1", "r1", "positive", T0 + dt.timedelta(hours=1)),
    ("c1", "r2", "positive", T0), ("c1", "r3", "negative", T0),
    ("c2", "r1", "positive", T0), ("c2", "r2", "negative", T0),
    ("c3", "r1", "neg", T0), ("c3", "r2", None, T0),
    ("c4", "r1", " Neutral ", T0), ("c4", "r1", " Neutral ", T0), ("c4", "r2", "neutral", T0),
]
SCHEMA = "row_key string, rater string, orientation string, rated_at timestamp"


def test_majority_labels(spark):
    df = spark.createDataFrame(RATINGS, SCHEMA)
    got = {r.row_key: (r.label, r.votes, r.top_votes) for r in ratings.majority_labels(df).collect()}
    assert got == {"c1": ("positive", 3, 2), "c2": (None, 2, 1), "c4": ("neutral", 2, 2)}


def test_rater_agreement(spark):
    df = spark.createDataFrame(RATINGS, SCHEMA)
    got = {r.rater: (r.rated, r.agreed, r.agreement) for r in ratings.rater_agreement(df).collect()}
    assert got == {"r1": (3, 2, 1.0), "r2": (3, 2, 1.0), "r3": (1, 0, 0.0)}


def test_classifier_beats_the_bar_on_held_out_comments(spark, data_root_dir, scratch):
    tables = os.path.join(data_root_dir, "sf0.1")
    pred = ratings.train_orientation_classifier(spark, tables, os.path.join(scratch, "model")).cache()
    n = pred.count()
    assert n >= 200
    assert pred.where(F.col("label") == F.col("predicted")).count() / n >= 0.6
    assert pred.where(~ratings.held_out()).count() == 0


def test_model_report_counts_every_selected_comment(spark, sf001, scratch):
    model = os.path.join(scratch, "model")
    ratings.train_orientation_classifier(spark, sf001, model).count()
    counts = {r.orientation: r.n for r in
              ratings.score_with_model(spark, sf001, model, os.path.join(scratch, "out")).collect()}
    lo, hi = window_bounds()
    selected = newest_where(feed(spark, sf001), selection(lo, hi, "RUE"))
    assert sum(counts.values()) == selected.count()
    # Comments outside the French gate are never scored, so they are neutral.
    assert counts.get("neutral", 0) >= selected.where(~is_french("lang")).count()
