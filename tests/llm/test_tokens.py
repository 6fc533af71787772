"""Resampling, token counts and tokenizer alignment against plain Python.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from avis.llm import alignment, resampling, token_counts

DOCS = "doc_id long, text string, pair int, block string, rank string"
ODD = ["", None, " ", "\n\n", "one", "a  b", " lead and trail ", "é́😀 ▁x", "a <|endoftext|> b<|endoftext|>", "<s> </s>",
       "it's he'll 12 3.4 -- ok?", "word " * 3000, "z" * 5000, "tab\tand\n line ", "same text", "same text", "x\x00y\x1cz"]


def texts_of(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    parts = ["the", "Thing", "'s", "12", ",", ".", " ", "\n", "é", "▁", "naïve", "ok", "<|endoftext|>", "\t", "re"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 25))) + " end" * rng.randint(0, 2) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return ODD + texts_of(1, 300)


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd texts, a repeated row, and columns named as inner ones."""
    rows = [(i, text, 1, "a", "b") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_checksums_equal_the_library():
    rng = random.Random(3)
    features = [rng.randbytes(rng.choice([0, 1, 2, 3, 9, 70])) for _ in range(2000)]
    assert list(resampling.crc32s(features)) == list(map(zlib.crc32, features))
    assert len(resampling.crc32s([])) == 0


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_plain_python(spark, docs, longest):
    target = ["the thing is ok", None, "naïve end end", ""]

    def features(text: str | None) -> list[int]:
        lowered = (text or "").translate({i: i + 32 for i in range(65, 91)})
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 500
                for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    rows = [(r["doc_id"], features(r["text"])) for r in docs.collect()]
    source, wanted = (Counter(f for own in side for f in own)
                      for side in ([own for _, own in rows], map(features, target)))
    ratio = (sum(source.values()) + 500) / (sum(wanted.values()) + 500)
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * ratio / (source[b] + 1))) for b in range(500)]
    expected = []
    for doc_id, own in rows:
        weight = sum(gain[f] for f in own) // len(own) if own else 0
        drawn = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        expected.append((doc_id, len(own), weight,
                         weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2 ** 32)))))
    open_ = sorted((-score, doc_id) for doc_id, n, _, score in expected if (n + longest - 1) // longest >= 5)
    places = {doc_id: i for i, (_, doc_id) in enumerate(open_[:30 * len(open_) // 100], 1)}
    got = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30,
                              min_words=5, longest=longest, buckets=500).collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(expected)
    assert {r["doc_id"]: r["rank"] for r in got if r["rank"]} == places


def test_resampling_of_empty_tables_and_null_ids(spark, docs, empty):
    assert resampling.resample(empty, docs).count() == 0
    lone = spark.createDataFrame([(None, "a b c")], "doc_id long, text string")
    assert resampling.resample(lone, empty, percent=100, min_words=1).first()["rank"] == 1


def test_places_follow_the_order_across_ranges(spark):
    rows = spark.range(5000).select((F.col("id") % 7).alias("score"), F.col("id").alias("doc_id"))
    got = resampling.ranked(rows, [F.col("score").desc(), F.col("doc_id")], "place").orderBy("place").collect()
    assert [(r["score"], r["doc_id"], r["place"]) for r in got] == [
        (s, i, n) for n, (s, i) in enumerate(((s, i) for s in range(6, -1, -1) for i in range(s, 5000, 7)), 1)]


def test_token_counts_equal_the_library(docs, empty, texts, tokenizer):
    got = {r[0]: r[1] for r in docs.select("doc_id", token_counts.token_count("text")).collect()}
    assert got == {i: len(tokenizer.encode(text or "", add_special_tokens=False).ids) for i, text in enumerate(texts)}
    assert empty.select(token_counts.token_count("text")).count() == 0


def test_every_whole_token_is_one_token(tokenizer):
    whole = token_counts.whole_tokens(tokenizer.to_str())
    assert "Ġthe" in whole and len(whole) > 40_000
    for entry in random.Random(5).sample(sorted(whole), 300):
        assert [t.value for t in tokenizer.model.tokenize(entry)] == [entry]


@pytest.mark.parametrize("piece", [1, 3, 64])
def test_overlaps_equal_all_pairs(piece):
    rng = np.random.default_rng(piece)
    for _ in range(30):
        a, b = (np.append(np.flatnonzero(rng.random(60) < 0.5) + 1, 61) for _ in range(2))
        at_a, at_b, group = alignment.overlaps(a, b, piece)
        starts = [np.append(0, x[:-1]) for x in (a, b)]
        assert list(zip(at_a, at_b)) == [(i, j) for i in range(len(a)) for j in range(len(b))
                                         if starts[0][i] < b[j] and starts[1][j] < a[i]]
        common = np.intersect1d(a, b)
        assert list(group) == list(np.searchsorted(common, a[at_a]))


def brute_alignment(texts: list[str | None], tokenizer) -> list[tuple]:
    """Every document's columns from its tokens' byte ranges, one by one."""
    import sentencepiece
    from tokenizers.pre_tokenizers import ByteLevel

    pieces = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    letters = [c for c in range(256) if chr(c).isprintable() and c not in (32, 173)]
    spelled = dict(zip(map(chr, letters), letters))
    spelled |= {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in letters)}
    assert set(spelled) == set(ByteLevel.alphabet())
    tokenizer.encode_special_tokens = True
    links, counts = [], Counter()
    for text in texts:
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        bytes_a = [bytes(spelled[c] for c in tokenizer.id_to_token(i)) for i in a]
        names = [pieces.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(n[3:5], 16)]) if re.fullmatch("<0x..>", n) else n.replace("▁", " ").encode() for n in names]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            links.append(([], [], [], ""))
            continue
        groups, own, i, j, end_a, end_b = [([], [])], [], 0, 0, len(bytes_a[0]), len(bytes_b[0])
        while True:
            own.append((a[i], b[j]))
            for side, token, at in ((0, a[i], i), (1, b[j], j)):
                if (side, at) not in groups[-1][0]:
                    groups[-1][0].append((side, at))
                    groups[-1][1].append((side, token))
            if end_a == end_b:
                i, j = i + 1, j + 1
                if i == len(a):
                    break
                groups.append(([], []))
                end_a, end_b = end_a + len(bytes_a[i]), end_b + len(bytes_b[j])
            elif end_a < end_b:
                i += 1
                end_a += len(bytes_a[i])
            else:
                j += 1
                end_b += len(bytes_b[j])
        written = ";".join("|".join(",".join(str(t) for s, t in group if s == side) for side in (0, 1))
                           for _, group in groups)
        links.append((a, b, own, written))
        counts.update(own)
    tokenizer.encode_special_tokens = False
    most: dict[int, int] = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(len(a), len(b), written.count("|"), len(own), sum(counts[p] == most[p[1]] for p in own),
             sum(counts[p] for p in own), written) for a, b, own, written in links]


def test_alignment_equals_brute_force(docs, empty, texts, tokenizer):
    expected = brute_alignment([*texts, texts[4]], tokenizer)
    got = alignment.align(docs).collect()
    assert sorted(map(tuple, got)) == sorted((i if i < len(texts) else 4, *row) for i, row in enumerate(expected))
    digests = {r["doc_id"]: r["groups"] for r in alignment.align(docs, digest=True).collect()}
    assert digests == {i: hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else ""
                       for i, row in enumerate(expected[:-1])}
    assert alignment.align(empty).count() == 0


def test_alignment_counts_pairs_across_blocks(spark, tokenizer):
    texts = texts_of(7, 400)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    got = {r["doc_id"]: tuple(r)[1:] for r in alignment.align(docs).collect()}
    assert got == dict(enumerate(brute_alignment(texts, tokenizer)))
