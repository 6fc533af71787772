"""Removal of passages that an earlier document already has.

A word goes if it stands in a window of ``MIN_WORDS`` words that an earlier
document has too, wherever in a line or text either stands. So that not every
word needs a row, windows in a row that share their lowest stretch of words
form a block. Blocks are looked up whole first; only where one stretch stands
in different blocks are windows looked up one by one, and of equal blocks only
the first document's. Every window has its own first holder, which keeps it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from avis.llm import words as W
from avis.llm.storage import stored

# Words that a repeated passage must have to be deleted.
MIN_WORDS = 50
# Words of a stretch by which blocks find each other.
STRETCH = 24
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        values = values * _ODD
    return values ^ (values >> np.uint64(29))


def joined(values: np.ndarray, width: int, combine) -> np.ndarray:
    """``combine`` over every ``width`` consecutive ``values``, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = combine(values[:len(values) - step], values[step:])
        have += step
    return values


def chained(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` consecutive ``words``."""
    return joined(mixed(words.astype(np.uint64) + np.uint64(1)), width, lambda a, b: mixed(a ^ (b >> np.uint64(1))))


def blocks(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The blocks of ``words``: stretch, hash, and span as ``start << 32 | end``.

    A window's stretch is the one with the lowest hash of all in it, so equal
    windows stand in blocks of the same stretch. Every window is in one block.
    """
    if len(words) < MIN_WORDS:
        return (np.zeros(0, np.int64),) * 3
    lowest = joined(chained(words, STRETCH), MIN_WORDS - STRETCH + 1, np.minimum)
    starts = np.concatenate([[0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1])
    ends = np.append(starts[1:], len(lowest))
    place = np.arange(len(lowest)) - np.repeat(starts, ends - starts)
    placed = mixed(chained(words, MIN_WORDS) ^ mixed(place.astype(np.uint64) + np.uint64(1)))
    return (lowest[starts].view(np.int64), np.add.reduceat(placed, starts).view(np.int64),
            starts << 32 | ends + MIN_WORDS - 1)


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``spans``.

    Of the white space around a span, that after it stays if it ends a line,
    else that before it; none stays at the ends of the text.
    """
    words = [m.span() for m in re.finditer(r"\S+", text)]
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    out, at = [], 0
    for start, end in merged:
        before = words[start - 1][1] if start else 0
        after = words[end][0] if end < len(words) else len(text)
        out.append(text[at:before])
        if start and end < len(words):
            space = text[words[end - 1][1]:after]
            out.append(space if "\n" in space else text[before:words[start][0]])
        at = after
    return "".join([*out, text[at:]])


def _read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of each text: its words, hashed, and its blocks."""
    for part in parts:
        start = 0
        for texts in W.slices(list(part["text"])):
            hashes, counts = W.hashed(texts)
            rows = [(words.view(np.int32), *blocks(words))
                    for words in np.split(hashes.astype(np.uint32), np.cumsum(counts)[:-1])]
            own = part[["doc", "of"]].iloc[start:start + len(texts)].reset_index(drop=True)
            yield pd.concat([own, pd.DataFrame(rows, columns=["words", "stretch", "block", "span"])], axis=1)
            start += len(texts)


def _windows(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of each text: the windows in its ``spans``, hashed, and their spans."""
    for part in parts:
        rows = []
        for words, spans in zip(part["words"], part["spans"]):
            spans = np.asarray(spans, np.int64)
            at = np.concatenate([np.arange(s >> 32, (s & 0xFFFFFFFF) - MIN_WORDS + 1) for s in spans])
            rows.append((chained(words.view(np.uint32), MIN_WORDS)[at].view(np.int64), at << 32 | at + MIN_WORDS))
        yield pd.concat([part[["doc", "of"]].reset_index(drop=True), pd.DataFrame(rows, columns=["window", "span"])], axis=1)


def identity(docs: DataFrame) -> list[Column]:
    """``doc``, by which documents are in order, and ``of``, which tells texts of one id apart."""
    return [F.coalesce(docs["doc_id"].cast("long"), F.lit(-(1 << 63))).alias("doc"), F.xxhash64(docs["text"]).alias("of")]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc, of, gone)``: per document with repeated passages, the spans of
    its words that an earlier document has, each as ``start << 32 | end``.

    ``doc`` and ``of`` are the document's :func:`identity`.
    """
    texts = stored(docs.where("text is not null").select(*identity(docs), "text").mapInPandas(
        _read, "doc long, of long, words array<int>, stretch array<long>, block array<long>, span array<long>").where(
        "size(span) > 0"), "words")
    every = texts.select("doc", "of", F.inline(F.arrays_zip("stretch", "block", "span")))
    several = every.groupBy("stretch").agg(
        F.min("doc").alias("earliest"), F.max("doc").alias("latest"),
        (F.min("block") != F.max("block")).alias("differ")).where("earliest != latest").select("stretch", "differ")
    shared = stored(every.join(several, "stretch"), "blocks")
    first = shared.groupBy("stretch", "block").agg(F.min("doc").alias("earliest"))
    known = stored(shared.join(first, ["stretch", "block"]).select(
        "doc", "of", "span", "differ", (F.col("doc") != F.col("earliest")).alias("again")), "known")
    open_ = known.where("differ and not again").groupBy("doc", "of").agg(F.collect_set("span").alias("spans"))
    windows = stored(texts.select("doc", "of", "words").join(open_, ["doc", "of"]).mapInPandas(
        _windows, "doc long, of long, window array<long>, span array<long>"), "windows").select(
        "doc", "of", F.inline(F.arrays_zip("window", "span")))
    first = windows.groupBy("window").agg(F.min("doc").alias("earliest"), F.max("doc").alias("latest")).where(
        "earliest != latest").drop("latest")
    found = windows.join(first, "window").where("doc != earliest").select("doc", "of", "span")
    return known.where("again").select("doc", "of", "span").union(found).groupBy("doc", "of").agg(
        F.collect_set("span").alias("gone"))


@F.pandas_udf(StringType())
def _without(texts: pd.Series, gone: pd.Series) -> pd.Series:
    return pd.Series([None if text is None else without(text, [(int(s) >> 32, int(s) & 0xFFFFFFFF) for s in spans])
                      for text, spans in zip(texts, gone)], dtype=object)


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, ...)`` without the passages an earlier document has.

    Documents are in the order of their ids, null first. Rows of one id are one
    document, so what only they share stays. All rows and columns stay; a text
    repeated whole becomes empty. Null and empty texts stay as they are, and an
    empty table stays empty.
    """
    found = stored(repeated_passages(docs.select("doc_id", "text")), "repeated").select(
        F.col("doc").alias("_doc"), F.col("of").alias("_of"), F.col("gone").alias("_gone"))
    gone, text = found["_gone"], docs["text"]
    left = F.coalesce(_without(F.when(gone.isNotNull(), text), gone), text).alias("text")
    doc, of = identity(docs)
    matched = docs.join(found, (doc == found["_doc"]) & (of == found["_of"]), "left")
    return matched.select(*(left if c == "text" else docs[c] for c in docs.columns))
