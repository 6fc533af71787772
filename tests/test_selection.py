"""Selection, language gate, labels, counts and the counts file on edge cases."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from avis.operators import scoring
from avis.operators.counts import count_orientations, merge_counts, sort_counts
from avis.operators.filters import matches_keyword, select_comments
from avis.operators.sinks import read_counts, write_counts
from avis.plans.opinion import apply_scorer_job, plus_minus_score
from avis.plans.params import window_bounds
from helpers import comments

LO, HI = 1491696000000, 1492991999000

# Made-up comments around the window bounds, the keyword and the gate.
CASES = [
    ("r01", 1491696000000, "RUE +", "fr"),        # lower bound inclusive
    ("r02", 1491695999999, "RUE +", "fr"),        # 1 ms early
    ("r03", 1492991999000, "RUE -", "fr"),        # upper bound inclusive
    ("r04", 1492991999001, "RUE -", "fr"),        # 1 ms late
    ("r05", None, "RUE +", "fr"),                 # no date
    ("r06", 1492000000000, None, "fr"),           # no text
    ("r07", 1492000000000, "rue +", "fr"),        # case-sensitive keyword
    ("r08", 1492000000000, "CRUEL -", "fr"),      # substring match
    ("r09", 1492000000000, "a\nRUE\n+", "fr"),    # multi-line text
    ("r10", 1492000000000, "RUE +", "en"),        # other languages count as neutral
    ("r11", 1492000000000, "RUE +", " fr\t\r"),   # trimmed like a classic string trim
    ("r12", 1492000000000, "RUE +", "FR"),        # gate is case-sensitive
    ("r13", 1492000000000, "RUE + -", "fr"),      # zero score
    ("r14", 1492000000000, "RUE +", None),        # no language: neutral
]


def plus_minus(df):
    return df.select("row_key", plus_minus_score(F.col("text"), F.col("lang")).alias("score"))


def labelled_cases(spark, rows=CASES):
    selected = select_comments(comments(spark, rows), LO, HI, "RUE")
    return scoring.label_orientation(scoring.score_by_language(selected, plus_minus))


def test_window_bounds_are_the_standard_report():
    assert window_bounds() == (LO, HI)
    assert window_bounds(tz="Europe/Paris") == (LO - 7_200_000, HI - 7_200_000)


def test_selection_gate_and_labels(spark):
    got = {r.row_key: r.orientation for r in labelled_cases(spark).collect()}
    assert got == {"r01": "positive", "r03": "negative", "r08": "negative", "r09": "positive",
                   "r10": "neutral", "r11": "positive", "r12": "neutral", "r13": "neutral",
                   "r14": "neutral"}


def test_counts_and_sink_bytes(spark, scratch):
    counts = count_orientations(labelled_cases(spark))
    assert sorted(map(tuple, counts.collect())) == [("negative", 2), ("neutral", 4), ("positive", 3)]
    path = os.path.join(scratch, "counts")
    write_counts(counts, path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), "rb") as fh:
        assert fh.read() == b"negative\t2\nneutral\t4\npositive\t3\n"
    # Writing again replaces the folder's content.
    write_counts(count_orientations(labelled_cases(spark, CASES[:1])), path)
    assert [tuple(r) for r in read_counts(spark, path).collect()] == [("positive", 1)]


def test_empty_input_gives_no_rows_and_an_empty_file(spark, scratch):
    counts = count_orientations(labelled_cases(spark, [CASES[1]]))
    assert counts.count() == 0
    path = os.path.join(scratch, "empty")
    write_counts(counts, path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1 and os.path.getsize(os.path.join(path, files[0])) == 0


def test_merge_of_split_counts_equals_whole(spark):
    lab = labelled_cases(spark)
    parts = [count_orientations(lab.where(F.col("row_key") < k)) for k in ("r05",)]
    parts.append(count_orientations(lab.where(F.col("row_key") >= "r05")))
    merged = merge_counts(*parts)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, count_orientations(lab).collect()))
    assert [r.orientation for r in sort_counts(merged).collect()] == ["negative", "neutral", "positive"]


def test_keyword_pattern_forms(spark):
    df = comments(spark, [("a", 1, "x RUES y", "fr"), ("b", 1, "R U E", "fr"), ("c", 1, "ab\ncd", "fr")])
    assert {r.row_key for r in df.where(matches_keyword("RUE")).collect()} == {"a"}
    assert {r.row_key for r in df.where(matches_keyword("R.U")).collect()} == {"b"}
    assert {r.row_key for r in df.where(matches_keyword("b.c")).collect()} == {"c"}


def test_apply_scorer_accepts_a_vectorized_udf(spark, sf0001):
    @pandas_udf("int")
    def plus_minus_batch(text: pd.Series, lang: pd.Series) -> pd.Series:
        t = text.fillna("")
        return (t.str.count(r"\+") - t.str.count("-")).astype("int32")

    expr = {r.row_key: r.score for r in apply_scorer_job(spark, sf0001).collect()}
    udf = {r.row_key: r.score for r in apply_scorer_job(spark, sf0001, plus_minus_batch).collect()}
    assert udf == expr and len(expr) > 0
