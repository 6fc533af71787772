"""Sessions, active authors, rating versions, level shifts, keyword matches and learned words against plain Python.

All comments, authors, ratings and keywords here are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest

from avis.plans import authors, expansion, matches, ratings, shifts
from avis.sources.lexicon import load_lexicon
from helpers import dictionary_lines

DAY, MINUTE = 86_400_000, 60_000


def test_sessions_equal_plain_python(spark):
    rng, rows = random.Random(3), []
    for key in range(400):
        # Midnight, exact half hours and equal times are frequent.
        ms = rng.choice([DAY, 2 * DAY]) + rng.randint(-20, 20) * 15 * MINUTE + rng.choice([0, 0, 1])
        rows.append((f"k{key}", rng.choice("aaaabcdefgh" + "é"), rng.choice([ms, ms, ms, ms - 9 * DAY]), rng.randint(1, 4)))
    rows += [("x1", None, DAY, 1), ("x2", "a", None, 1)]
    expected = []
    for author in {row[1] for row in rows if row[1]}:
        session = []
        for ms, thread in sorted((row[2], row[3]) for row in rows if row[1] == author and row[2] is not None):
            if session and ms - session[-1][0] > 30 * MINUTE:
                expected.append((author, session[0][0], session[-1][0], len(session), len({t for _, t in session})))
                session = []
            session.append((ms, thread))
        expected.append((author, session[0][0], session[-1][0], len(session), len({t for _, t in session})))
    schema = "row_key string, author string, date_ms long, thread_id long"
    assert sorted(map(tuple, authors.sessions(spark.createDataFrame(rows, schema)).collect())) == sorted(expected)
    assert authors.sessions(spark.createDataFrame([], schema)).count() == 0


def test_active_authors_are_close_to_exact_counts(spark):
    rng, first = random.Random(5), date(2017, 3, 1)
    rows = [(f"a{int(rng.expovariate(0.001))}", rng.randint(-35, 20)) for _ in range(20_000)] + [(None, 25)]
    epoch = (first - date(1970, 1, 1)).days
    posts = spark.createDataFrame([(a, (epoch + d) * DAY + 5) for a, d in rows], "author string, date_ms long")
    got = authors.active_authors(authors.daily_authors(posts), first, first + timedelta(60)).collect()
    assert len(got) == 61
    for row in got:
        day = (row["day"] - first).days
        for length in (7, 30):
            exact = len({a for a, d in rows if a and day - length < d <= day})
            assert abs(row[f"authors_{length}d"] - exact) <= 0.05 * exact


def test_ratings_get_the_version_their_rater_saw(spark):
    rng = random.Random(7)
    start = datetime(2017, 4, 1)
    rows = [(f"k{rng.randint(0, 9)}", version * 6 * 60 * MINUTE + 1_491_004_800_000, rng.choice(["x", "y", None]))
            for version in rng.sample(range(60), 50)]
    rated = [(f"k{rng.randint(0, 11)}", f"r{i % 3}", start + timedelta(hours=3 * rng.randint(-4, 130)), "positive") for i in range(80)]
    rated = list({row[:3]: row for row in rated}.values())
    got = ratings.seen_versions(
        spark.createDataFrame(rated + rated[:5], "row_key string, rater string, rated_at timestamp_ntz, orientation string"),
        spark.createDataFrame(rows + rows[:5], "row_key string, version long, text string")).collect()
    expected = {}
    for key, rater, at, _ in rated:
        ms = (at - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
        versions = sorted((v, t) for k, v, t in rows if k == key)
        seen = [(v, t) for v, t in versions if v <= ms]
        # Collected instants are in the machine's zone.
        local = at.replace(tzinfo=timezone.utc).astimezone().replace(tzinfo=None)
        expected[key, rater, local] = (*seen[-1], seen[-1][1] != versions[-1][1]) if seen else (None, None, None)
    assert len(got) == len(expected)
    assert {(r.row_key, r.rater, r.rated_at): (r.seen_version, r.text, r.outdated) for r in got} == expected


def cost(counts: np.ndarray, periods: list[tuple[int, int]]) -> float:
    roots = np.sqrt(counts)
    return sum(((roots[a:b + 1] - roots[a:b + 1].mean()) ** 2).sum() + math.log(len(counts)) for a, b in periods)


def test_periods_cost_least_of_all_divisions():
    rng = np.random.default_rng(1)
    for _ in range(20):
        counts = np.repeat(rng.integers(0, 60, 3), [3, 4, 3]) + rng.integers(0, 8, 10)
        all_costs = []
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, 10), k) for k in range(10)):
            edges = [0, *cuts, 10]
            all_costs.append(cost(counts, [(a, b - 1) for a, b in itertools.pairwise(edges)]))
        assert cost(counts, shifts.level_periods(counts)) == pytest.approx(min(all_costs))


def test_planted_shift_is_found_and_flat_series_stay_whole(spark):
    first, last = date(2017, 3, 1), date(2017, 5, 31)
    rows = [("a", first + timedelta(d), 4 if d < 40 else 49, 9, 0) for d in range(-3, 92)]
    daily = spark.createDataFrame(rows, "keyword string, day date, positive long, negative long, neutral long")
    got = sorted(map(tuple, shifts.shifts(daily, ("a", "b"), first, last).collect()))
    assert got == [("a", "negative", first, last, 9.0), ("a", "neutral", first, last, 0.0),
                   ("a", "positive", first, first + timedelta(39), 4.0), ("a", "positive", first + timedelta(40), last, 49.0),
                   *[("b", o, first, last, 0.0) for o in ("negative", "neutral", "positive")]]


def test_matches_equal_a_search_for_every_keyword(spark, scratch):
    rng = random.Random(9)
    pieces = ["impôts", "imp", "RUE", "école", "\n", " ", "^^", "😀", "😀😀😀", "gouvernement", "gouvernements", ":/", "a", "é"]
    texts = [(f"k{i}", "".join(rng.choices(pieces, k=rng.randint(0, 12)))) for i in range(150)] + [("null", None)]
    valid = ["RUE", "imp", "gouvernement", "gouvernements", "vernement", "impôts", ":/", "a", "", "^^", "R.E", "e$", "a|é",
             "😀", "😀😀😀", "RUE.*RUE", "absent", "s\n", "t\nRUE"]
    keywords = spark.createDataFrame([(k,) for k in [*valid, "=(", "*a", None, "RUE"]], "keyword string")
    got = matches.keyword_matches(spark.createDataFrame(texts, "row_key string, text string"), keywords, scratch).collect()
    # "$" also matches before a final line end in both languages.
    expected = [(k, key) for k in valid for key, text in texts if text is not None and re.search(k, text, re.DOTALL)]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert {r.keyword for r in spark.read.parquet(os.path.join(scratch, "invalid")).collect()} == {"=(", "*a"}


def test_fragments_are_hashed_by_their_characters_alone():
    texts = ["gouvernement", "", "ab", "le gouvernement", "😀é^", "x😀é^"]
    hashes, counts = matches.hashed_fragments(texts)
    parts, seen = iter(hashes.tolist()), {}
    for text, count in zip(texts, counts):
        pieces = [text[i:i + n] for i in range(len(text)) for n in (matches.SHORT, matches.LONG) if i + n <= len(text)]
        assert len(pieces) == count
        for piece in pieces:
            seen.setdefault(piece, set()).add(next(parts))
    assert next(parts, None) is None and all(len(found) == 1 for found in seen.values())
    assert len(set.union(*seen.values())) == len(seen)


def test_learned_words_help_on_held_out_comments(spark):
    lexicon = load_lexicon(dictionary_lines(spark))
    rows = [(f"k{i}9", "bon chouette", "fr") for i in range(6)] + [(f"k{i}8", "nul moche", "fr") for i in range(3)]
    # The held-out comments would teach the opposite.
    tested = [("k10", "chouette", "fr", "positive"), ("k11", "moche", "fr", "negative"), ("k12", "chouette", "en", "neutral")] \
        + [(f"k{i}0", "mal chouette", "fr", "negative") for i in range(20, 27)]
    comments = spark.createDataFrame(rows + [t[:3] for t in tested], "row_key string, text string, lang string")
    labels = spark.createDataFrame([(t[0], t[3]) for t in tested] + [("gone0", "positive")], "row_key string, label string")
    settings = [expansion.Thresholds(n, 0.6) for n in (2, 5, 50)]
    got = {r.thresholds: tuple(r)[1:] for r in expansion.expansion_accuracy(comments, labels, lexicon, settings).collect()}
    # With "chouette" learned, "mal chouette" becomes neutral.
    assert got == {str(settings[0]): (2, 10, 0.8, 0.3), str(settings[1]): (1, 10, 0.8, 0.2), str(settings[2]): (0, 10, 0.8, 0.8)}
    none = expansion.expansion_accuracy(comments, labels.where("false"), lexicon, settings[:1]).first()
    assert tuple(none)[2:] == (0, None, None)
