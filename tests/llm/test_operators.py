"""Operators against brute force, exact round trips and odd rows.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from avis.llm import (graph, html_text, jaccard, language, line_dedup, neighbours, packing, pieces, quality, samples,
                      sharding, storage, toxicity)

DOCS = "doc_id long, text string, lang string, _id string, _class string, block int"
ODD = ["", None, " ", "\n\n", "one", "a  b", "tab\tand\n line ", "é́😀 ▁x", "<s> </s>", "word " * 3000, "z" * 5000,
       "mark <|endoftext|> inside", "same text here now again", "same text here now again"]


def prose(seed: int, n: int, stems: str = "ka lo mi ne ru sa to vi") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(stems.split(), k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a null id, a repeated row and columns named as inner ones."""
    rows = [(i, t, "xx", "a", "b", 1) for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, (None, "text without id", None, None, None, None), rows[4]], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def brute_measures(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_equal_brute_force(spark, odd):
    many = " ".join(f"w{i % 150}" for i in range(400))
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(
        [(90, "a b c a b c d\na b c a b c d\n# $x <y>"), (91, many), (92, prose(1, 80))], "doc_id long, text string"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    got = quality.measured(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        assert tuple(r)[1:6] == brute_measures(texts[r["doc_id"]])
    kept = {r["doc_id"] for r in got if r["kept"]}
    assert 92 in kept and not kept & {0, 4, 9, 91}


def test_quality_cascade_keeps_columns_and_agrees_with_measures(odd, empty):
    kept = quality.keep_good(odd)
    assert kept.columns == odd.columns
    assert kept.count() == quality.measured(odd).where("kept").count()
    assert quality.keep_good(empty).count() == quality.measured(empty).count() == 0


def test_sharding_balances_bytes_even_when_one_text_repeats(spark, odd, empty):
    docs = spark.createDataFrame([(i, "the same text" if i % 3 else prose(i, 20)) for i in range(3000)],
                                 "doc_id long, text string")
    got = sharding.shard(docs, shards=8).toPandas()
    assert len(got) == 3000
    size = got.groupby("shard")["size"].sum()
    assert len(size) == 8 and size.max() - size.min() <= 2 * got["size"].max() + 0.002 * size.mean()
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.shard(odd, shards=3).count() == odd.count()
    assert sharding.shard(empty).count() == 0


def test_packing_is_gapless_and_ids_equal_the_tokenizer(odd, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = packing.pack(odd).toPandas()
    for i, text in enumerate(ODD):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = got[got["doc_id"] == i].drop_duplicates().sort_values("piece").drop_duplicates("piece")
        assert own["length"].sum() == len(ids)
        assert (own["length"].iloc[1:] == packing.CAPACITY).all()
        for r in own.itertuples():
            assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert list(own["offset"]) == [0, *np.cumsum(own["length"])[:-1]]
        assert own["length"].sum() <= packing.CAPACITY
    assert packing.pack(empty).count() == 0


def test_packing_plan_equals_best_fit_of_single_pieces():
    rng = random.Random(2)
    counts = {n: rng.randint(1, 30) for n in rng.sample(range(1, 101), 60)}
    used: Counter = Counter()
    for length, n in counts.items():
        slots = sorted((s for s in packing.plan(counts, 100) if s.length == length), key=lambda s: s.first_rank)
        assert [s.first_rank for s in slots] == [0, *np.cumsum([s.count for s in slots])[:-1]]
        assert sum(s.count for s in slots) == n
        for s in slots:
            used.update({q: length for q in range(s.first_sequence, s.first_sequence + s.count)})
    assert max(used.values()) <= 100
    rooms: list[int] = []
    for length in sorted((n for n, k in counts.items() for _ in range(k)), reverse=True):
        best = min((room for room in rooms if room >= length), default=None)
        if best is None:
            rooms.append(100 - length)
        else:
            rooms[rooms.index(best)] -= length
    assert len(used) == len(rooms)


def test_pieces_equal_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        encoder = pieces.Encoder(file.read())
    rng, library = random.Random(4), encoder.vocabulary.library
    texts = [t or "" for t in ODD] + ["".join(rng.choices(" ab▁é😀\nthe.,", k=rng.randint(0, 40))) for _ in range(500)]
    for text, (ids, n, decoded, agrees) in zip(texts, encoder(texts)):
        expected = library.encode(text, add_eos=True)
        assert (ids, n, decoded) == (" ".join(map(str, expected)), len(expected), library.decode(expected))
        assert agrees


def test_pieces_of_odd_rows(odd, empty):
    got = odd.select("doc_id", pieces.encoded("text").alias("p")).select("doc_id", "p.*").collect()
    assert len(got) == odd.count() and all(r["agrees"] for r in got)
    assert {r["n_tokens"] for r in got if r["doc_id"] in (0, 1)} == {1}
    assert empty.select(pieces.encoded("text")).count() == 0


def test_jaccard_links_equal_brute_force(spark, odd, empty):
    texts, base = list(ODD), prose(7, 120).split()
    for i in range(60):
        words = list(base)
        for k in random.Random(i).sample(range(120), i % 7):
            words[k] = f"new{i}x{k}"
        texts.append(" ".join(words))
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    near = [[i != j and bool(a) and 5 * len(a & b) >= 4 * len(a | b) for j, b in enumerate(sets)]
            for i, a in enumerate(sets)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in jaccard.near_duplicates(docs).collect()}
    assert {i: r["n_links"] for i, r in got.items()} == {i: sum(row) for i, row in enumerate(near)}
    for i, row in enumerate(near):
        assert all(got[i]["class_id"] == got[j]["class_id"] for j, linked in enumerate(row) if linked)
    kept = jaccard.one_of_each(docs)
    assert kept.count() == len({r["class_id"] for r in got.values()})
    once = jaccard.one_of_each(odd)
    assert once.columns == odd.columns and once.count() == odd.count() - 2
    assert jaccard.near_duplicates(empty).count() == jaccard.one_of_each(empty).count() == 0


def test_blocks_of_a_large_group_give_the_same_links(spark, monkeypatch):
    base = prose(8, 200).split()
    docs = spark.createDataFrame([(i, " ".join(base[:i] + [f"x{i}"] + base[i:])) for i in range(40)],
                                 "doc_id long, text string")
    monkeypatch.setattr(jaccard, "BLOCK", 8)
    got = jaccard.near_duplicates(docs).toPandas()
    assert set(got["n_links"]) == {39} and set(got["class_id"]) == {0}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {k: 100 for k in range(100, 140)}


def test_line_dedup_removes_repeated_passages_from_later_documents(spark, odd, empty):
    passage, other, short = prose(1, 60), prose(2, 30) + "\n" + prose(3, 30), prose(4, 20)
    texts = [f"first\n{passage}\n{short}\n{other}", f"{other}\nsecond\n{passage}", f"third\n{short}", passage,
             f"{short}\nalone"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, _gone int")
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated(docs).collect()}
    assert got == {0: texts[0], 1: "second", 2: texts[2], 3: "", 4: texts[4]}
    same = line_dedup.remove_repeated(odd)
    assert same.columns == odd.columns and same.count() == odd.count()
    assert line_dedup.remove_repeated(empty).count() == 0


def test_line_dedup_finds_passages_inside_lines(spark):
    passage = prose(1, 55)
    around = [prose(i, 30, "do ge hu pi") for i in range(10, 18)]
    docs = spark.createDataFrame(
        [(0, f"{around[0]} {passage} {around[1]}"), (1, f"{around[2]}\n\n{around[3]} {passage} {around[4]}"),
         (2, f"{passage} {around[5]}"), (3, f"{around[6]}  {passage}\n{around[7]}"),
         (4, " ".join(passage.split()[:45]))], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated(docs).collect()}
    assert got == {0: f"{around[0]} {passage} {around[1]}", 1: f"{around[2]}\n\n{around[3]} {around[4]}",
                   2: around[5], 3: f"{around[6]}\n{around[7]}", 4: " ".join(passage.split()[:45])}


def left_by_brute_force(texts: list[str]) -> list[list[str]]:
    """Words of each text outside windows of 50 words that an earlier one has."""
    seen, out = set(), []
    for text in texts:
        words = text.split()
        windows = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        gone = {i + k for i, window in enumerate(windows) if window in seen for k in range(50)}
        seen.update(windows)
        out.append([w for i, w in enumerate(words) if i not in gone])
    return out


def left_words(spark, texts: list[str]) -> list[list[str]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"].split() for r in line_dedup.remove_repeated(docs).orderBy("doc_id").collect()]


def test_line_dedup_finds_every_long_passage_in_any_order(spark):
    rng = np.random.default_rng(8)
    texts, wanted = [], []
    for _ in range(100):
        passages = [rng.integers(0, 1 << 32, rng.integers(55, 120), np.uint32) for _ in range(3)]
        earlier, later = (np.concatenate([x for i in rng.permutation(3) for x in (
            rng.integers(0, 1 << 32, rng.integers(1, 40), np.uint32), passages[i])]) for _ in range(2))
        texts += [" ".join(map(str, x)) for x in (earlier, later)]
        wanted += [[str(w) for w in earlier], [str(w) for w in later[~np.isin(later, np.concatenate(passages))]]]
        shared = [set(line_dedup.blocks(x)[0]) for x in (earlier, later)]
        assert all(set(line_dedup.blocks(p)[0]) <= shared[0] & shared[1] for p in passages)
    assert left_words(spark, texts) == wanted


def test_line_dedup_removes_passages_that_stand_twice_in_a_document(spark):
    one, two = prose(1, 60), prose(2, 60)
    around = [prose(i, 30, "do ge hu pi") for i in range(10, 16)]
    texts = [f"{around[0]} {one} {around[1]} {one}", f"{around[2]} {one}", two, f"{two} {around[3]} {two} {around[4]}",
             "so " * 70, "so " * 90 + around[5]]
    got = left_words(spark, texts)
    assert got == left_by_brute_force(texts)
    assert got[1] == around[2].split() and got[3] == f"{around[3]} {around[4]}".split() and got[5] == around[5].split()


def test_line_dedup_finds_passages_whose_parts_an_earlier_document_quotes(spark):
    passages = [prose(i, 55).split() for i in range(20)]
    around = [prose(i, 9, "do ge hu pi") for i in range(100, 140)]
    texts = [" ".join(p[3:50]) + " " + around[i] for i, p in enumerate(passages)]
    texts += [f"{around[i]} {' '.join(passages[i % 20])}" for i in range(40)]
    got = left_words(spark, texts)
    assert got == left_by_brute_force(texts)
    assert got[40:] == [a.split() for a in around[20:]]


def test_line_dedup_finds_moved_passages_in_long_texts_of_few_words(spark):
    texts = []
    for i in range(10):
        rng, passage = random.Random(i), prose(i, 60)
        long = [" ".join(rng.choices("a b c d e f g h".split(), k=4000)) for _ in range(2)]
        texts += [f"{i} {passage} {long[0]}", f"{long[1]} {passage} {i}"]
    got = left_words(spark, texts)
    assert got == left_by_brute_force(texts)
    assert all(len(words) == 4001 for words in got[1::2])


def test_neighbours_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(5000, 16)) + 3 * rng.normal(size=(20, 16))[rng.integers(0, 20, 5000)]
    rows[10:15] = rows[10]
    bad = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [float("inf")] * 16)]
    docs = spark.createDataFrame([*((i, row.tolist()) for i, row in enumerate(rows)), *bad],
                                 "vec_id long, vector array<double>")
    got = neighbours.nearest(docs, F.col("vec_id") % 50 == 10).toPandas()
    hits = 0
    for query, own in got.groupby("query_id"):
        distance = np.sqrt(((rows - rows[query]) ** 2).sum(1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(5000), distance))[:10]
        own = own.sort_values("rank")
        assert list(own["rank"]) == list(range(1, 11))
        assert np.allclose(own["score"], distance[own["vec_id"]], rtol=1e-12)
        hits += len(set(best) & set(own["vec_id"]))
    assert hits >= 0.9 * 10 * got["query_id"].nunique()
    assert list(got[got["query_id"] == 10].sort_values("rank")["vec_id"])[:4] == [11, 12, 13, 14]
    few = neighbours.nearest(docs.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert len(few) == 2
    assert neighbours.nearest(docs.where("vec_id < 0"), F.lit(True)).count() == 0


def test_language_held_out_accuracy_and_odd_rows(spark, odd, empty):
    stems = {"aa": "ka lo mi ne ru", "bb": "schi tren wolf gar", "cc": "ção lho nha ei ou"}
    docs = spark.createDataFrame([(i, prose(i, 5 + i % 60, stems[lang]), lang) for i in range(300)
                                  for lang in [["aa", "bb", "cc"][i % 3]]], "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id < 200"))
    found = docs.where("doc_id >= 200").select("lang", language.language(model, "text").alias("p")).collect()
    assert np.mean([r["p"]["lang"] == r["lang"] for r in found]) >= 0.97
    got = {r["doc_id"]: r["p"] for r in odd.select("doc_id", language.language(model, "text").alias("p")).collect()}
    assert {got[i]["lang"] for i in (0, 1, 2, 3)} == {language.UNKNOWN}
    assert all(0 <= p["score"] <= 1 for p in got.values()) and got[4]["lang"] in stems
    unfitted = language.fit(empty)
    assert {r[0]["lang"] for r in odd.select(language.language(unfitted, "text")).collect()} == {language.UNKNOWN}


def test_toxicity_held_out_accuracy_and_odd_rows(spark, odd, empty):
    def text(i: int) -> str:
        words = prose(i, 80).split()
        if i % 4 == 0:
            words[i % 70:i % 70] = ["grumpf" + e for e in random.Random(i).choices(["", "ka", "lo", "mi", "ne"], k=3)]
        return " ".join(words)

    docs = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(docs, labels.where("doc_id < 400"))
    got = docs.where("doc_id >= 400").select("doc_id", toxicity.toxicity(model, "text").alias("p")).collect()
    assert np.mean([(r["p"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in got]) >= 0.95
    assert all(0 <= r[0] <= 1 for r in odd.select(toxicity.toxicity(model, "text")).collect())
    assert toxicity.fit(empty, labels.where("false")).score(["any"])[0] == 0


def test_toxicity_learns_from_thousands_of_labelled_documents(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("string").alias("label"))
    assert samples.labelled(docs, labels, toxicity.SAMPLE).count() == 6000


def test_page_layout():
    page = """<!DOCTYPE html><head><title>t</title><style>p{}</style></head><body><h1>Head &amp; <b>bold</b></h1>
    <p>One<p>two<br>three<ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul><table><tr><th>Name<th>N<tr><td>long cell<td>1
    <tr><td>x<td>22</table><div hidden>no</div><p style="display: none">no</p><pre>  keep
   this</pre><script>no</script>end <i>a</i><i>b</i>"""
    assert html_text.visible_text(page) == "\n".join([
        "Head & bold", "", "One", "", "two", "three", "", "- a", "- b", "  3. x", "  4. y", "", "Name       N",
        "long cell  1", "x          22", "", "  keep", "   this", "", "end ab"])


def test_end_tags_end_the_innermost_element():
    assert html_text.visible_text("<div hidden><div>a</div>secret</div>shown") == "shown"
    assert html_text.visible_text("<ol><li>a<ul><li>b</li><li>c</li></ul></li><li>d</li></ol>") == "\n".join(
        ["1. a", "  - b", "  - c", "2. d"])
    assert html_text.visible_text("<table><tr><td><table><tr><td>x</td></tr></table></td><td>a</td><td>b</td></tr>"
                                  "<tr><td>long</td><td>c</td></tr></table>") == "x     a  b\nlong  c"


@pytest.mark.parametrize("page", ["", "<", "<p", "</p>", "<td>x", "<li>x", "<table><p>a<td>b</table>c", "&nbsp;&#0;&x;",
                                  "<div>" * 5000 + "deep", "<ol start='٣'><li>x", "<pre>\n</pre>", "<tr><td></tr></table>"])
def test_broken_pages_render(page):
    assert isinstance(html_text.visible_text(page), str)


def test_pages_with_nulls(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "<p>x")], "page_id long, html string")
    assert [r[0] for r in rows.select(html_text.page_text("html")).collect()] == [None, "", "x"]


def test_shared_backoff_equals_counting_every_word(spark):
    rows = [(i, prose(i, 40, "ka lo mi")) for i in range(20)] + [(99, None), (100, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    words = sorted(set(prose(3, 40, "ka lo mi").split())) + ["unseen"]
    marks = "\x01" * (toxicity.ORDER - 1)
    corpus = {marks + w + "\x02" for _, text in rows for w in (text or "").split()}
    grams = {k: {w[i - k:i] for w in corpus for i in range(len(marks) + 1, len(w) + 1)}
             for k in range(1, toxicity.ORDER + 1)}

    def brute(sequence: str, k: int) -> float:
        if k == 0:
            return toxicity.LEAST
        own, lower = sequence[-k:], brute(sequence, k - 1)
        after = Counter(g[1:] for g in grams[k + 1] if g[1:-1] == own[:-1])
        if not after:
            return lower
        total = sum(after.values())
        return (max(after[own] - toxicity.DISCOUNT, 0) + min(total, toxicity.DISCOUNT * len(after)) * lower) / total

    codes, lengths = toxicity.spelling(words)
    ends, _ = toxicity.places(lengths)
    got = toxicity.shared_probabilities(docs, words)(toxicity.sequences(codes, ends, toxicity.ORDER))
    spelled = [marks + w + "\x02" for w in words]
    want = [brute(w[:i], toxicity.ORDER - 1) for w in spelled for i in range(len(marks) + 1, len(w) + 1)]
    assert np.allclose(got, want)


def test_queries_visit_parts_until_they_hold_enough(spark):
    rows = spark.createDataFrame([([2, 0, 3, 1],), ([1, 2, 3, 0],)], "parts array<int>")
    held = {0: 5, 1: 100, 2: 3, 3: 1}
    got = [r[0] for r in rows.select(neighbours.visited("parts", held, probes=1, k=8)).collect()]
    assert got == [[2, 0, 3], [1]]
    assert rows.select(neighbours.visited("parts", held, probes=4, k=8)).first()[0] == [2, 0, 3, 1]


def test_stored_tables_are_well_compressed(spark):
    files = storage.stored(spark.range(10).toDF("n"), "numbers").inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)
