"""Jobs without a SQL statement, against plain Python over the same stored rows."""

from __future__ import annotations

import os
import re

import duckdb
import pytest

from avis.plans import expansion, loading
from avis.sources.lexicon import load_lexicon
from helpers import comments, dictionary_lines

INT64_MIN, INT64_MAX = -2**63, 2**63 - 1


def python_comments_from_cells(tables: str) -> dict:
    con = duckdb.connect()
    rows = con.execute(f"SELECT row_key, family, qualifier, version, value "
                       f"FROM read_parquet('{tables}/comment_cells.parquet')").fetchall()
    newest: dict = {}
    for key, family, qualifier, version, value in rows:
        if family != "Comment":
            continue
        cell = newest.setdefault(key, {})
        if qualifier in ("Date", "Text", "Lang") and (qualifier not in cell or version > cell[qualifier][0]):
            cell[qualifier] = (version, bytes(value))
    out = {}
    for key, cell in newest.items():
        def text(q):
            return cell[q][1].decode("utf-8", "replace") if q in cell else None
        date = text("Date")
        ms = int(date) if date is not None and re.fullmatch(r"-?[0-9]+", date) else None
        if ms is not None and not INT64_MIN <= ms <= INT64_MAX:
            ms = None
        out[key] = (ms, text("Text"), text("Lang"))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_comments_from_cells(spark, data_root_dir, scratch, folder):
    tables = os.path.join(data_root_dir, folder)
    got = {r.row_key: (r.date_ms, r.text, r.lang)
           for r in loading.load_comments_from_cells(spark, tables, os.path.join(scratch, "c")).collect()}
    assert got == python_comments_from_cells(tables)


def test_expansion_learns_from_company(spark):
    lexicon = load_lexicon(dictionary_lines(spark))
    # Made-up comments: 'radieux' keeps company with positive words,
    # 'sinistre' with negative ones, 'table' with both.
    texts = (["radieux et bon", "super radieux", "radieux bien"] * 6
             + ["sinistre et mauvais", "horrible sinistre", "sinistre nul"] * 6
             + ["table bon", "table mauvais"] * 6)
    df = comments(spark, [(f"e{i}", 1, t, "fr") for i, t in enumerate(texts)])
    edges = expansion.cooccurrence_edges(df, span=3)
    seeds = lexicon.where("kind = 'word'").select("term", "polarity")
    blocked = lexicon.where("lang = 'fr'").select("term")
    labels = {r.term: (r.polarity, r.round)
              for r in expansion.propagate(edges, seeds, blocked, [expansion.Thresholds(min_support=6)]).collect()}
    assert labels["radieux"] == (1, 1)
    assert labels["sinistre"] == (-1, 1)
    assert "table" not in labels and "et" not in labels
    assert all(labels[t][1] == 0 for t in ("bon", "mauvais"))


def test_expansion_labels_a_long_chain(spark):
    # Made-up words w0 to w29, each a neighbour of the next only.
    edges = spark.createDataFrame([(f"w{a}", f"w{b}", 1) for i in range(29) for a, b in ((i, i + 1), (i + 1, i))],
                                  "word string, neighbour string, weight long")
    seeds = spark.createDataFrame([("w0", 1)], "term string, polarity int")
    labels = {r.term: r.polarity for r in expansion.propagate(edges, seeds, seeds, [expansion.Thresholds(min_support=1)]).collect()}
    assert labels == {f"w{i}": 1 for i in range(30)}
