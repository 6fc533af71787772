"""Packing of tokenized documents into sequences of fixed capacity.

The plan needs only how many pieces have each length. Best-fit decreasing
runs over those counts, so its size depends on the capacity and not on the
number of documents; pieces then take the planned slots by their rank within
their length.
"""

from __future__ import annotations

import os
import zlib
from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avis.llm import storage

CAPACITY = 2048
END_ID = 0
# Texts that stand for one token, and their ids.
SPECIAL = {"<|endoftext|>": 50256}
# How the vocabulary's texts are cut before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoding(ranks: bytes, special: dict[str, int] | None = None):
    """The tokenizer of a vocabulary given as ranks, with its special texts' ids."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("bytes", pat_str=SPLIT, special_tokens=special or {},
                             mergeable_ranks={b64decode(token): int(rank) for token, rank in pairs})


@dataclass(frozen=True)
class Slots:
    """Room for ``count`` pieces of one length, from rank ``first_rank`` on:
    one each in the sequences from ``first_sequence`` on, at ``offset``."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[Slots]:
    """Best-fit decreasing over the number of pieces of each length."""
    opened: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    free, sequences, slots = 0, 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            fitting = free >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                first, available = opened[room].pop()
            else:
                room, first, available = capacity, sequences, -(-left // (capacity // length))
                sequences += available
            taken = min(left, available)
            slots.append(Slots(length, rank, taken, first, capacity - room))
            for at, start, n in ((room, first + taken, available - taken), (room - length, first, taken)):
                if n and at:
                    opened[at].append((start, n))
            for at in (room, room - length):
                free = free | (1 << at) if at and opened[at] else free & ~(1 << at)
            rank, left = rank + taken, left - taken
    return slots


def pieces(docs: DataFrame, ranks_path: str | None = None, capacity: int = CAPACITY,
           special: dict[str, int] = SPECIAL) -> DataFrame:
    """One row per piece of each document of ``docs(doc_id, text)``.

    A text that spells a ``special`` token has that token's id there.
    A document is its text's ids and an end id; null counts as empty text.
    Only one longer than ``capacity`` is cut, into full pieces after a first
    one that holds the rest.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = encoding(ranks.value, special)
        for part in parts:
            rows = []
            for doc_id, text in zip(part["doc_id"].array, part["text"]):
                ids = np.append(tokenizer.encode_to_numpy(text, allowed_special="all"), END_ID).astype("<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
                    start = end
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype(
                {"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), storage.text_or_empty().alias("text")).mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, ranks_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of ``docs`` with their ``sequence_id`` and ``offset``.

    An empty table gives no rows. Repeated rows are packed as often as they
    occur.
    """
    cut = storage.stored(pieces(docs, ranks_path, capacity), "pieces")
    counts = {row["length"]: row["count"] for row in cut.groupBy("length").count().collect()}
    slots = [(s.length, s.first_rank, s.first_rank + s.count, s.first_sequence, s.offset)
             for s in plan(counts, capacity)]
    planned = cut.sparkSession.createDataFrame(
        slots, "slot_length long, first_rank long, end_rank long, first_sequence long, offset long")
    ranked = storage.numbered(cut, "length", ["doc_id", "piece", "ids_crc32"], "rank", sum(counts.values()))
    fits = ((F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first_rank"))
            & (F.col("rank") < F.col("end_rank")))
    return ranked.join(F.broadcast(planned), fits).select(
        *cut.columns, (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")
