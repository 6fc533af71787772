"""Importance resampling of documents towards the words of a target corpus.

Word n-grams are hashed into buckets, and a bucket's gain says how much more
often the target corpus has it than the documents do. A document's weight is
the mean gain of its features; adding Gumbel noise to it and keeping the
highest sums draws documents without replacement in proportion to their
weights.

Features are hashed in the executors by whole batches: the distinct ones are
laid out by length in two-dimensional byte arrays, and one numpy step a
column updates the checksums of all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from avis.llm import words as W
from avis.llm.storage import stored, text_or_empty

BUCKETS = 10_000
# Words of the longest feature.
NGRAM = 1
SEED = 2024
# Fewest words of a document that may be drawn, and the share of those drawn.
MIN_WORDS = 20
PERCENT = 10
# Bytes that separate words become spaces; A to Z become a to z.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def _crc_table() -> np.ndarray:
    """Checksums of all single bytes (reflected polynomial of CRC-32)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32s(features: list[bytes]) -> np.ndarray:
    """The CRC-32 of every feature.

    Features of one length form a matrix with a row each, so the number of
    steps is the number of distinct columns and not that of features.
    """
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    order = np.argsort(lengths, kind="stable")
    found = np.empty(len(features), np.uint32)
    starts = np.flatnonzero(np.diff(lengths[order], prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], len(order))):
        rows = order[start:end]
        matrix = np.frombuffer(b"".join([features[i] for i in rows]), np.uint8).reshape(len(rows), -1)
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = _CRC[(crc ^ column) & 0xFF] ^ crc >> 8
        found[rows] = ~crc
    return found


def words_of(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters from U+0080 on."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def features_of(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` words, joined by one space."""
    if longest == 1:
        return words
    return [b" ".join(run) for n in range(1, longest + 1) for run in zip(*(words[i:] for i in range(n)))]


def bucketed(texts: list[str], longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per part of ``texts``: the buckets of all features in a row, and each
    text's number of features and of words."""
    for part in W.slices(texts):
        words = list(map(words_of, part))
        features = [features_of(own, longest) for own in words]
        numbers = W.Numbers()
        at = np.fromiter(map(numbers.__getitem__, chain.from_iterable(features)), np.int64)
        yield ((crc32s(list(numbers)) % np.uint32(buckets)).astype(np.int64)[at],
               np.fromiter(map(len, features), np.int64, len(part)), np.fromiter(map(len, words), np.int64, len(part)))


def bucket_counts(docs: DataFrame, longest: int = NGRAM, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts of ``docs(text)`` each bucket holds."""
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for part in parts:
            for found, _, _ in bucketed(list(part["text"]), longest, buckets):
                total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    counted = docs.select("text").where("text is not null").mapInPandas(count, "bucket long, n long").groupBy(
        "bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(buckets, np.int64)
    total[counted["bucket"].to_numpy(int)] = counted["n"].to_numpy(int)
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more often the target corpus has
    each bucket, with one feature added to every bucket of both; rounded down."""
    ratio = (target + 1.0) * (source.sum() + float(len(source))) / ((source + 1.0) * (target.sum() + float(len(target))))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def noise(doc_id: Column | str, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of the id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    drawn = F.conv(F.left(F.sha2(key, 256), F.lit(8)), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def ranked(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with ``name``: their place from 1 on in ``order``.

    Ranges of ``order`` are dealt to partitions of near-equal size, which are
    numbered alone; the number of rows before each is then added.
    """
    dealt = stored(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    sizes = dealt.groupBy("_range").agg(F.count("*").alias("_n"))
    before = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    # One row for each shuffle partition, however many rows there are.
    return dealt.join(F.broadcast(before), "_range").withColumn(name, place + F.col("_before")).drop("_range", "_before")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED,
             longest: int = NGRAM, buckets: int = BUCKETS) -> DataFrame:
    """Weigh ``docs(doc_id, text)`` towards ``target(text)`` and draw a share.

    Returns ``doc_id, n_features, weight, score, rank`` for every row of
    ``docs``. ``percent`` of the documents with ``min_words`` words or more are
    drawn: those with the highest ``score`` (weight and noise), ties to the
    smaller id. ``rank`` numbers them from 1 and is null for the others.

    Null and empty texts have no features and weight 0. A null id draws its
    noise like an empty one. Repeated rows count as often as they occur. Empty
    tables give no rows; an empty target leaves every bucket's gain to the
    documents' counts.
    """
    gain = docs.sparkSession.sparkContext.broadcast(
        gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets)))

    @F.pandas_udf("n_features long, n_words long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = [np.zeros((3, 0), np.int64)]
        for found, n_features, n_words in bucketed(list(texts), longest, buckets):
            ends = np.cumsum(n_features)
            sums = np.append(0, np.cumsum(gain.value[found]))
            rows.append(np.stack([n_features, n_words, (sums[ends] - sums[ends - n_features]) // np.maximum(n_features, 1)]))
        return pd.DataFrame(np.concatenate(rows, axis=1).T, columns=["n_features", "n_words", "weight"])

    weighed = stored(docs.select(F.col("doc_id").cast("long"), weigh(text_or_empty()).alias("found")).select(
        "doc_id", "found.*").withColumn("score", F.col("weight") + noise("doc_id", seed)), "weighed")
    open_, out = weighed.where(F.col("n_words") >= min_words), weighed.where(F.col("n_words") < min_words)
    drawn = percent * open_.count() // 100
    places = ranked(open_, [F.col("score").desc(), F.col("doc_id").asc()], "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return places.select(*columns, rank).union(out.select(*columns, F.lit(None).cast("long")))
