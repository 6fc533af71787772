"""The lexicon scorer, one rule at a time, and the dictionary loader."""

from __future__ import annotations

import random

import pytest

from avis.operators import scoring
from avis.sources.lexicon import load_lexicon, validate_lexicon
from helpers import TEST_DICTIONARIES, assert_same_rows, comments, dictionary_lines

SCORES = [
    ("s01", "bon", 2),                        # plain word
    ("s02", "TRÈS bon", 4),                   # intensifier, case folding
    ("s03", "moins mauvais", -1),             # diminisher
    ("s04", "j'aime énormément", 4),          # trailing intensifier
    ("s05", "je n'aime pas", -2),             # ne ... pas flips once
    ("s06", "j’aime pas", -2),                # dropped ne, curly apostrophe
    ("s07", "ce n'est pas très bon", -4),     # negation with intensifier
    ("s08", "pas mal", 2),                    # negated negative
    ("s09", "plus beau", 2),                  # comparative plus
    ("s10", "une bonne personne", 2),         # noun personne
    ("s11", "ni, c'est bon", 2),             # scope ends at the comma
    ("s12", "ni triste", 2),                 # the ':' dictionary line is loaded
    ("s13", "x=] o=]", 4),                    # no extra hit for the inner =]
    ("s14", "12=]30 (v_v)", 0),               # no hit for an inner emoticon
    ("s15", "bon =[ =[", -2),                 # repeats count
    ("s16", "vraiment moins bon", 1),         # only the adjacent modifier applies
    ("s17", "ce n'est plus très bon", -4),    # plus negates after ne
    ("s18", "", 0),                           # empty text
    ("s19", None, 0),                         # missing text
    ("s20", "bon.\nbon", 4),                  # two clauses
    ("s21", "BON 😀 =]", 4),                  # emoji is no letter; emoticon counts
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return load_lexicon(dictionary_lines(spark)).cache()


def test_lexicon_entries(lexicon):
    rows = lexicon.collect()
    kinds = {}
    for r in rows:
        kinds[r.kind] = kinds.get(r.kind, 0) + 1
    assert kinds == {"emoticon": 8, "intensifier": 3, "diminisher": 2, "neg_av": 3,
                     "neg_ap": 4, "word": 13}
    assert {r.term for r in rows if r.kind == "neg_av"} == {"ne", "n", "ni"}
    assert all(r.lang is None for r in rows if r.kind == "emoticon")


@pytest.mark.parametrize("key,text,score", SCORES)
def test_score_rule(spark, lexicon, key, text, score):
    df = comments(spark, [(key, 1, text, "fr")])
    got = scoring.score_comments(df, lexicon).collect()
    assert [(r.row_key, r.score) for r in got] == [(key, score)]


def test_all_comments_scored_at_once(spark, lexicon):
    df = comments(spark, [(k, 1, t, "fr") for k, t, _ in SCORES])
    got = {r.row_key: r.score for r in scoring.score_comments(df, lexicon).collect()}
    assert got == {k: s for k, _, s in SCORES}


def test_tokens_and_clauses(spark):
    df = comments(spark, [("t", 1, "Je n'aime PAS, vraiment!\n  très bien", "fr"),
                          ("u", 1, "123 :)", "fr"), ("v", 1, None, "fr")])
    got = [tuple(r) for r in scoring.tokenize(df).orderBy("row_key", "clause", "pos").collect()]
    assert got == [("t", 0, 0, "je"), ("t", 0, 1, "n"), ("t", 0, 2, "aime"), ("t", 0, 3, "pas"),
                   ("t", 1, 0, "vraiment"), ("t", 2, 0, "très"), ("t", 2, 1, "bien")]


def test_decomposed_accents_split_words(spark):
    df = comments(spark, [("n", 1, "très", "fr")])
    assert [r.token for r in scoring.tokenize(df).collect()] == ["tre", "s"]


def test_validation_reasons(spark):
    # Made-up dirty polarity lines next to the clean dictionaries.
    dirty = dict(TEST_DICTIONARIES)
    dirty["polarity-fr.csv"] = ["term;polarity", "  Super ; 2", "", "# comment", "bon;1", "bon;1",
                                "bof;?", "juste;1", "juste;-1", "sans separateur"]
    dirty["unknown.txt"] = ["x"]
    lines = dictionary_lines(spark, dirty)
    reasons = {(r.file, r.line_no): r.reason for r in validate_lexicon(lines).collect()}
    assert reasons == {
        ("negation-fr.csv", 1): "header", ("polarity-fr.csv", 1): "header",
        ("polarity-fr.csv", 3): "blank", ("polarity-fr.csv", 4): "comment",
        ("polarity-fr.csv", 6): "duplicate", ("polarity-fr.csv", 7): "bad polarity",
        ("polarity-fr.csv", 8): "conflict", ("polarity-fr.csv", 9): "conflict",
        ("polarity-fr.csv", 10): "malformed", ("unknown.txt", 1): "malformed"}
    words = {r.term: r.polarity for r in load_lexicon(lines).collect() if r.kind == "word"}
    assert words == {"super": 2, "bon": 1}


@pytest.mark.parametrize("max_rows", [scoring.MAX_BROADCAST_TERMS, 0])
def test_one_pass_gives_the_same_scores(spark, max_rows):
    # Made-up comments of opinion words, modifiers, negators, emoticons and clause breaks, a few without text or language.
    rng = random.Random(17)
    parts = ["bon", "mauvais", "très", "peu", "ne", "pas", "plus", "énormément", "=]", "=[", "v_v", ".", ",\n", "mot", "n'aime"]
    rows = [(f"k{i}", " ".join(rng.choices(parts, k=rng.randrange(12))), rng.choice(["fr", " fr ", "fr", "en", None]), i)
            for i in range(400)] + [("null", None, "fr", None), ("empty", "", "fr", None)]
    # Columns named like those of the scorer are carried along.
    comments = spark.createDataFrame(rows, "row_key string, text string, lang string, clause int")
    lexicon = scoring.prepare_lexicon(load_lexicon(dictionary_lines(spark)), max_rows)
    want = scoring.score_by_language(comments, scoring.lexicon_scorer(lexicon))
    got = scoring.score_in_one_pass(comments, lexicon)
    assert got.columns == want.columns
    assert_same_rows(got, map(tuple, want.collect()))
    assert got.where("score != 0").count() > 100
    assert scoring.score_in_one_pass(comments.limit(0), lexicon).count() == 0
