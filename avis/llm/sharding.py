"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a 64-bit key. The boundaries between shards are found by
counting exact bytes below candidate keys: every round splits the intervals
that still hold a wanted boundary into finer candidates and counts only their
rows, until each boundary is near enough. Only then do rows move, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from avis.llm import storage

SHARDS = 40
ROW_BYTES = 16
# A boundary may be off by this share of a shard's bytes.
TOLERANCE = 0.001
# Each round splits an interval into 2 ** BITS.
BITS = 11


def sort_key(text: str, doc_id: str) -> Column:
    """Orders rows by their text's checksum, then by a hash of their id.

    Equal texts stand together, and a text that many rows hold can still be
    divided among shards.
    """
    low = F.xxhash64(doc_id).bitwiseAND(F.lit(0xFFFFFFFF))
    checksum = F.crc32(F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")) - F.lit(1 << 31)
    return F.shiftleft(checksum, 32).bitwiseOR(low)


def splitters(sizes: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> list[int]:
    """The ``shards - 1`` smallest keys of the shards after the first.

    ``sizes`` has ``key`` and ``size``. Rows with equal keys stay together.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    targets = [total * k / shards for k in range(1, shards)]
    found: dict[int, int] = {}
    # Open intervals: the keys that share a prefix, the bytes below them and the targets inside.
    open_, depth = {None: (0, list(range(len(targets))))}, 0
    while open_ and total:
        last, depth = depth, min(64, depth + BITS)
        prefix = F.shiftright("key", 64 - depth)
        rows = sizes if last == 0 else sizes.where(F.shiftright("key", 64 - last).isin(list(open_)))
        counted: dict[int | None, list[tuple[int, int]]] = {}
        for row in rows.groupBy(prefix.alias("prefix")).agg(F.sum("size").alias("size")).collect():
            counted.setdefault(row["prefix"] >> (depth - last) if last else None, []).append(tuple(row))
        finer = {}
        for parent, (below, wanted) in open_.items():
            for at, size in sorted(counted[parent]):
                inside = [k for k in wanted if below <= targets[k] < below + size]
                if inside and (size <= tolerance * total / shards or depth == 64):
                    for k in inside:
                        found[k] = (at if targets[k] - below <= below + size - targets[k] else at + 1) << (64 - depth)
                elif inside:
                    finer[at] = (below, inside)
                below += size
        open_ = finer
    return [found[k] for k in sorted(found)]


def shard(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """Shard and place of every document of ``docs(doc_id, text)``.

    A document's size is its text's UTF-8 bytes (null: none) and a fixed part.
    Shards differ by about one document's size. An empty table gives no rows.
    """
    text = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    sizes = storage.stored(docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                                       F.crc32(text).alias("text_crc32"), sort_key("text", "doc_id").alias("key")),
                           "sizes")
    borders = splitters(sizes, shards, tolerance)
    number = F.size(F.filter(F.array(*map(F.lit, borders)), lambda b: b <= F.col("key"))) if borders else F.lit(0)
    return storage.numbered(sizes.withColumn("shard", number), "shard", ["key", "doc_id"], "slot", sizes.count()).select(
        "doc_id", "size", "text_crc32", "shard", "slot")
