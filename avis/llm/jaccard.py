"""Near-duplicate documents: a self-join on the Jaccard similarity of n-grams.

Equal texts are joined first and treated as one. MinHash signatures, cut into
bands sized for the wanted recall, are shuffled on their band hashes; texts
that share one point to the first of them, so a bucket of any size gives one
link per text. The groups these links form are then verified: within each,
every pair is compared on its full n-gram sets, in blocks of bounded size.
Results are one row per document, never one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from avis.llm import words as W
from avis.llm.graph import components
from avis.llm.storage import stored

WORDS = 5
# Similarity from which two documents are linked, as a fraction.
SIMILAR = (4, 5)
# Share of pairs at that similarity that the bands must find.
RECALL = 0.998
ROWS = 8
# Texts compared at once, and texts given to one call.
BLOCK = 512
PER_CALL = 512
_ODD = np.uint64(0x9E3779B97F4A7C15)


def bands(similarity: float = SIMILAR[0] / SIMILAR[1], recall: float = RECALL, rows: int = ROWS) -> int:
    """How many bands of ``rows`` hashes find ``recall`` of similar pairs."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity ** rows)))


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of ``texts`` in a row, and how many each has.

    Words are runs of characters other than white space. A text with fewer
    words than an n-gram has one of all its words; one without words, none.
    """
    hashes, counts = W.hashed(texts)
    sizes = np.where(counts, np.maximum(counts - WORDS + 1, 1), 0)
    starts = np.repeat(np.cumsum(counts) - counts, sizes) + np.arange(sizes.sum()) - np.repeat(
        np.cumsum(sizes) - sizes, sizes)
    left = np.repeat(np.cumsum(counts), sizes)
    grams = np.zeros(len(starts), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(WORDS):
            here = starts + k
            word = np.where(here < left, hashes[np.minimum(here, len(hashes) - 1)], np.uint64(k)) if len(hashes) else 0
            grams = (grams ^ word) * _ODD
            grams ^= grams >> np.uint64(32)
    return grams, sizes


def signatures(texts: list[str], n_bands: int, rows: int = ROWS) -> list[np.ndarray | None]:
    """Each text's band hashes; None for one without words."""
    out: list[np.ndarray | None] = []
    multipliers = np.random.default_rng(5).integers(1, 1 << 63, n_bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    for part in W.slices(texts):
        grams, sizes = ngrams(part)
        full = np.flatnonzero(sizes)
        found: list[np.ndarray | None] = [None] * len(part)
        if len(full):
            starts = (np.cumsum(sizes) - sizes)[full]
            keys = np.zeros((n_bands, len(full)), np.uint64)
            with np.errstate(over="ignore"):
                for k, multiplier in enumerate(multipliers):
                    lowest = np.minimum.reduceat(grams * multiplier, starts)
                    band = keys[k // rows]
                    band ^= lowest ^ (lowest >> np.uint64(31))
                    band *= _ODD
                keys ^= np.arange(1, n_bands + 1, dtype=np.uint64)[:, None] * _ODD
            for i, own in zip(full, keys.T.astype(np.int64)):
                found[i] = own
        out += found
    return out


def similar(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Which texts numbered ``first`` are similar to which numbered ``second``."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, value, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[value] > 1
    number = np.cumsum(counts > 1) - 1
    value, owner = number[value[shared]], owner[shared]
    order = np.argsort(value, kind="stable")
    value, owner = value[order], owner[order]
    common = np.zeros((len(first), len(second)), np.int64)
    width = 4096
    for start in range(0, int(value[-1]) + 1 if len(value) else 0, width):
        a, b = np.searchsorted(value, (start, start + width))
        holds = np.zeros((len(sets), min(width, value[-1] + 1 - start)), np.float32)
        holds[owner[a:b], value[a:b] - start] = 1
        common += (holds[first] @ holds[second].T).astype(np.int64)
    union = sizes[first][:, None] + sizes[second] - common
    return SIMILAR[1] * common >= SIMILAR[0] * union


def _verify(part: pd.DataFrame) -> pd.DataFrame:
    """Links within each group (or between two blocks of it).

    Gives per text the documents linked to it through other texts, and the
    smallest text reached by links found here.
    """
    part = part.drop_duplicates(["grouped", "low", "high", "node"]).sort_values("node")
    grams, sizes = ngrams(list(part["text"]))
    sets = [np.unique(s) for s in np.split(grams, np.cumsum(sizes)[:-1])]
    out = []
    for (_, low, high), rows in part.reset_index(drop=True).groupby(["grouped", "low", "high"]):
        own = [sets[i] for i in rows.index]
        nodes, copies, block = (rows[c].to_numpy() for c in ("node", "copies", "block"))
        first, second = np.flatnonzero(block == low), np.flatnonzero(block == high)
        linked = similar(own, first, second)
        if low == high:
            np.fill_diagonal(linked, False)
        links = np.zeros(len(nodes), np.int64)
        links[first] += linked @ copies[second]
        if low != high:
            links[second] += linked.T @ copies[first]
        names, before = np.arange(len(nodes)), None
        while before is None or (names != before).any():
            before = names.copy()
            far = len(nodes)
            names[first] = np.minimum(names[first], np.where(linked, names[second], far).min(1, initial=far))
            names[second] = np.minimum(names[second], np.where(linked.T, names[first], far).min(1, initial=far))
        out.append(pd.DataFrame({"a": nodes, "b": nodes[names], "links": links}))
    return pd.concat(out)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_md5, class_id, n_links)`` for every row of ``docs(doc_id, text)``.

    ``class_id`` is the smallest id among the documents that links connect;
    ``n_links`` counts the other documents at least 0.8 similar. Null texts
    and texts without words are similar to none. Repeated rows are copies.
    """
    n_bands = bands()

    def sign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"doc_id": part["doc_id"], "text_md5": part["text_md5"],
                                "bands": signatures(list(part["text"]), n_bands)})

    keyed = docs.select(F.col("doc_id").cast("long"), F.unhex(F.md5("text")).alias("text_md5"), "text")
    signed = stored(keyed.where("text is not null").mapInPandas(
        sign, "doc_id long, text_md5 binary, bands array<long>").where("bands is not null"), "signatures")
    texts = stored(signed.groupBy("text_md5").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
                                                  F.first("bands").alias("bands"))
                   .withColumn("node", F.monotonically_increasing_id()), "texts")

    buckets = texts.select("node", F.explode("bands").alias("bucket"))
    heads = buckets.groupBy("bucket").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1")
    groups = stored(components(buckets.join(heads, "bucket").where("node != head")
                               .select(F.col("node").alias("a"), F.col("head").alias("b")).distinct()), "groups")
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    calls = max(1, groups.count() // PER_CALL)
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = (texts.drop("bands").join(groups, "node").join(sizes, "component")
               .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
               .select("text_md5", "first_id", "node", "copies", "block", F.col("component").alias("grouped"),
                       F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"), blocks.alias("blocks"))
               .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
               .withColumn("call", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("grouped"), F.lit(calls)))
                           .otherwise(F.xxhash64("grouped", "low", "high"))))
    found = stored(keyed.join(members, (F.col("doc_id").eqNullSafe(F.col("first_id")))
                              & (keyed["text_md5"] == members["text_md5"]))
                   .select("call", "grouped", "low", "high", "block", "node", "copies", "text")
                   .groupBy("call").applyInPandas(_verify, "a long, b long, links long"), "links")

    classes = components(found)
    of_text = (texts.drop("bands").join(classes, "node", "left")
               .join(found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
               .select("text_md5", "first_id", "copies", "links", F.coalesce("component", "node").alias("class")))
    first = of_text.groupBy("class").agg(F.min("first_id").alias("class_id"))
    known = of_text.join(first, "class").select(
        "text_md5", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return keyed.drop("text").join(known, "text_md5", "left").select(
        "doc_id", "text_md5", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document of each class, columns unchanged.

    Rows similar to none all stay. Where several rows of a class carry its
    smallest id (repeated rows), one of them stays.
    """
    found = stored(near_duplicates(docs.select("doc_id", "text")).where("n_links > 0")
                   .groupBy(F.col("doc_id").alias("_id"), F.col("text_md5").alias("_md5"), F.col("class_id").alias("_class"))
                   .agg(F.count("*").alias("_times")), "classes")
    first = found.where("_id <=> _class")
    repeated = first.groupBy("_class").agg(F.sum("_times").alias("_times")).where("_times > 1").select("_class")
    again = first.join(repeated, "_class", "left_semi")
    gone = found.where("not _id <=> _class").unionByName(again)

    def same(row: Column, other: DataFrame) -> Column:
        return row["doc_id"].eqNullSafe(other["_id"]) & (F.unhex(F.md5(row["text"])) == other["_md5"])

    whole = docs.select(F.struct("*").alias("_row"))
    first_rows = whole.join(again, same(F.col("_row"), again)).dropDuplicates(["_class"]).select("_row")
    return whole.join(gone, same(F.col("_row"), gone), "left_anti").union(first_rows).select("_row.*")
