"""Properties: raw dictionary files, partition-independence, count sums, and random texts."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import functions as F

from avis.operators import scoring
from avis.operators.filters import selection
from avis.plans import opinion
from avis.plans.params import window_bounds
from avis.sources.lexicon import load_lexicon, read_lexicon_files
from avis.sources.tables import newest_where
from helpers import TEST_DICTIONARIES, comments, dictionary_lines


def test_raw_dictionary_files_read_as_stored_lines(spark, scratch):
    paths = []
    for name, lines in TEST_DICTIONARIES.items():
        path = os.path.join(scratch, name)
        body = "\r\n".join(lines) + ("" if name.startswith("emoticons") else "\r\n")
        with open(path, "wb") as fh:
            fh.write(body.encode("utf-8"))
        paths.append(path)
    got = sorted(map(tuple, read_lexicon_files(spark, paths).collect()))
    want = sorted(map(tuple, dictionary_lines(spark).collect()))
    assert got == want


def test_partitioning_changes_nothing(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, opinion.count_orientations_job(spark, sf001).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_counts_sum_to_the_selected_comments(spark, sf001):
    lo, hi = window_bounds()
    rows = opinion.feed(spark, sf001)
    selected = newest_where(rows, selection(lo, hi, "RUE")).count()
    counts = opinion.opinion_report(spark, sf001).agg(F.sum("n")).first()[0]
    assert counts == selected > 0


# --- the scoring rules written out plainly, for random texts ----------------

def python_score(text, lex):
    if not text:
        return 0
    emo = sum(2 * lex["emoticon"][p] for p in re.split(r"[ \t\r\n]+", text) if p in lex["emoticon"])
    total = emo
    for clause in re.split(r"[.,;:!?\n]+", text.lower()):
        toks = re.findall(r"[^\W\d_]+", clause)
        for i, t in enumerate(toks):
            if t not in lex["word"]:
                continue
            prev = toks[i - 1] if i > 0 else None
            nxt = toks[i + 1] if i + 1 < len(toks) else None
            if prev in lex["diminisher"]:
                weight = 1
            elif prev in lex["intensifier"] or nxt == "énormément":
                weight = 4
            else:
                weight = 2

            def av_before(j):
                return any(toks[k] in lex["neg_av"] for k in range(max(0, j - 3), j))

            def active(j):
                return toks[j] in lex["neg_ap"] and (toks[j] not in ("plus", "personne") or av_before(j))

            negated = (av_before(i) or any(active(k) for k in range(max(0, i - 2), i))
                       or (i + 1 < len(toks) and active(i + 1)))
            total += lex["word"][t] * weight * (-1 if negated else 1)
    return total


def test_random_texts_score_as_the_rules_say(spark):
    lexicon = load_lexicon(dictionary_lines(spark))
    lex = {"emoticon": {}, "word": {}, "intensifier": set(), "diminisher": set(), "neg_av": set(),
           "neg_ap": set()}
    for r in lexicon.collect():
        if r.kind in ("emoticon", "word"):
            lex[r.kind][r.term] = r.polarity
        else:
            lex[r.kind].add(r.term)
    vocab = (list(lex["word"]) + list(lex["intensifier"]) + list(lex["diminisher"])
             + list(lex["neg_av"]) + list(lex["neg_ap"]) + list(lex["emoticon"])
             + ["le", "film", "était", "BON", "Très", "n'aime", "j’aime", "12:30", "^^^", "😀", "ça"])
    seps = [" ", " ", " ", ", ", ". ", "! ", "\n", "\t", "  "]
    rng = random.Random(7)
    texts = []
    for i in range(400):
        words = [rng.choice(vocab) for _ in range(rng.randint(0, 12))]
        text = "".join(w + rng.choice(seps) for w in words)
        texts.append((f"t{i:03d}", 1, text, "fr"))
    got = {r.row_key: r.score for r in scoring.score_comments(comments(spark, texts), lexicon).collect()}
    want = {k: python_score(t, lex) for k, _, t, _ in texts}
    assert got == want
