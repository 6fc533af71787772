"""Revisions, influence and languages of comments against plain Python.

All comments, authors and dictionaries here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from avis.plans import authors, languages, opinion, revisions
from avis.sources.lexicon import load_lexicon
from helpers import comments, dictionary_lines

DAY = 86_400_000
LO, HI = 1_491_696_000_000, 1_492_991_999_000


def test_revisions_equal_a_report_for_every_day(spark):
    rng, rows = random.Random(4), []
    for key in range(40):
        for _ in range(rng.randint(1, 5)):
            version = LO + rng.randint(0, 6) * DAY + rng.randint(0, 3) * 1000 + key
            text = rng.choice(["RUE bon", "RUE mal", "RUE", "rue bon", None, "la RUE n'est pas bonne"])
            rows.append((f"k{key}", version, rng.choice([LO, HI, HI + 1, None]), text, rng.choice(["fr", "fr\t", "en", None])))
    # Rows equal in key and version are copies.
    rows = list({row[:2]: row for row in rows}.values())
    lexicon = load_lexicon(dictionary_lines(spark))
    got = revisions.revisions(comments(spark, rows + rows[:5]), lexicon, LO, HI, "RUE").collect()
    before, expected = {}, []
    for day in range(LO // DAY, LO // DAY + 7):
        stored = comments(spark, [row for row in rows if row[1] // DAY <= day])
        now = {r["orientation"]: r["n"] for r in opinion.selected_counts(stored, lexicon, LO, HI, "RUE").collect()}
        expected += [(day, o, now.get(o, 0), now.get(o, 0) - before.get(o, 0))
                     for o in now.keys() | before.keys() if now.get(o, 0) != before.get(o, 0)]
        before = now
    assert sorted(((r["day"] - np.datetime64(0, "D").item()).days, *tuple(r)[1:]) for r in got) == sorted(expected)


def test_last_revision_is_the_report(spark, sf001):
    last = {}
    for r in sorted(revisions.report_revisions(spark, sf001).collect()):
        assert r["change"] == r["n"] - last.get(r["orientation"], 0) != 0
        last[r["orientation"]] = r["n"]
    assert {o: n for o, n in last.items() if n} == {
        r["orientation"]: r["n"] for r in opinion.opinion_report(spark, sf001).collect()}


def solved(rows: list[tuple]) -> dict[str, float]:
    """Influences from the linear equations of all authors."""
    names = sorted({author for _, author, _ in rows if author})
    by_key = {key: author for key, author, _ in rows}
    replies = Counter((a, by_key.get(to)) for _, a, to in rows if a and by_key.get(to) and by_key[to] != a)
    n, moves = len(names), np.zeros((len(names), len(names)))
    for (a, b), count in replies.items():
        moves[names.index(b), names.index(a)] = count
    total = moves.sum(0)
    moves = np.where(total > 0, moves / np.maximum(total, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))))


def test_influence_equals_the_exact_solution(spark):
    rng = random.Random(2)
    people = [f"a{i}" for i in range(30)] + [None]
    rows = [(f"k{i}", people[min(int(rng.expovariate(0.15)), 30)],
             f"k{int(rng.triangular(0, 330, 3))}" if rng.random() < 0.7 else None) for i in range(300)]
    got = {r["author"]: r["influence"]
           for r in authors.influence(spark.createDataFrame(rows, "row_key string, author string, reply_to string")).collect()}
    want = solved(rows)
    assert got.keys() == want.keys() and abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[a] - want[a]) <= 1e-3 * want[a] for a in want)


def test_influence_without_replies_or_comments(spark):
    schema = "row_key string, author string, reply_to string"
    alone = authors.influence(spark.createDataFrame([("k1", "a", "k1"), ("k2", "b", "gone"), ("k3", None, "k1")], schema))
    assert {tuple(r) for r in alone.collect()} == {("a", 0.5), ("b", 0.5)}
    assert authors.influence(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("lang, code", [(" fr\t\r", "fr"), ("FR", "fr"), ("fr-FR", "fr"), ("", None), (" ", None), (None, None)])
def test_language_codes(spark, lang, code):
    assert spark.createDataFrame([(lang,)], "lang string").select(languages.language_code()).first()[0] == code


def test_detected_languages_of_held_out_comments(spark, data_root_dir, scratch):
    found = languages.detect_comment_language(spark, os.path.join(data_root_dir, "sf0.1"), scratch).toPandas()
    known = found[found["lang"].notna()]
    assert len(known) >= 200 and (known["lang"] == known["detected"]).mean() >= 0.9
    assert known["row_key"].str[-1].isin(["0", "1", "2"]).all() and found["row_key"].is_unique
    assert found["detected"].notna().all() and found["lang"].isna().any()
    assert spark.read.parquet(f"{scratch}/languages").count() == len(found)
    assert PipelineModel.load(f"{scratch}/model").stages


def test_trigrams_reach_over_word_ends(spark):
    row = spark.createDataFrame([("Où? A-b",)], "text string").select(languages.trigrams()).first()
    assert row[0] == [" où", "où ", "ù a", " a ", "a b", " b "]


def test_languages_without_examples(spark, scratch):
    rows = comments(spark, [("k1", 1, "des mots", None), ("k20", 1, "words", "en"), ("k3", 1, "12", "fr")])
    rows.write.parquet(f"{scratch}/blog_comments.parquet")
    assert languages.detect_comment_language(spark, scratch, f"{scratch}/out").count() == 0
