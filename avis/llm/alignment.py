"""Alignment of two tokenizers' tokens over the same texts.

Tokens of a byte-level BPE vocabulary (A) and of a SentencePiece vocabulary
(B) are cut into groups where tokens of both end at the same byte, and every
overlapping pair of tokens is a link. How often a pair of ids is linked in
the whole corpus then says how good a document's links are.

Ends of A and B are two ascending lists. Diagonals through their merge, each
found by binary search, split it into pieces of equal work that numpy advances
side by side. Each piece gives its overlaps; counting the common ends across
pieces stitches groups that a border cut.
"""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avis.llm import packing, pieces
from avis.llm import words as W
from avis.llm.storage import stored, text_or_empty

# Ends that one piece of the merge takes.
PIECE = 64
# Characters of documents aligned together, which bounds a task's memory and
# the ids that one block can ask counts for.
BLOCK_CHARS = 4_000_000
# Units encoded in one call.
_TOGETHER = 1000


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places ``i, j`` of all overlapping tokens in order, and each one's group.

    ``a`` and ``b`` are the ascending ends of two cuts of the same bytes.
    """
    diagonals = np.arange(0, len(a) + len(b), piece)
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        before = a[np.where(open_, middle, 0)] <= b[np.where(open_, diagonals - 1 - middle, 0)]
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    i, j = low, diagonals - low
    found = np.zeros((2, len(diagonals), piece), np.int64)
    linked = np.zeros((len(diagonals), piece), bool)
    start_a, start_b = np.append(0, a), np.append(0, b)
    end_a, end_b = np.append(a, np.iinfo(np.int64).max), np.append(b, np.iinfo(np.int64).max)
    for step in range(piece):
        found[0, :, step], found[1, :, step] = i, j
        linked[:, step] = (i < len(a)) & (j < len(b)) & (start_a[i] < end_b[j]) & (start_b[j] < end_a[i])
        first = end_a[i] <= end_b[j]
        i, j = np.minimum(i + first, len(a)), np.minimum(j + ~first, len(b))
    at_a, at_b = found[:, linked]
    closes = a[at_a] == b[at_b]
    return at_a, at_b, np.cumsum(closes) - closes


def packed(values: np.ndarray) -> bytes:
    """Small numbers in few bytes: equal places of all numbers stand together."""
    return zlib.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive whole numbers, ``counts[i]`` of them for ``i``."""
    ends, total = np.cumsum(counts), np.append(0, np.cumsum(values, dtype=np.int64))
    return total[ends] - total[ends - counts]


class Aligner:
    """Tokens, links and groups of texts under both vocabularies."""

    def __init__(self, ranks: bytes, model: bytes):
        import sentencepiece

        self.a = packing.encoding(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_a = [self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        self.bytes_b = pieces.piece_bytes(self.b)
        self.lengths = [np.fromiter(map(len, own), np.int64) for own in (self.bytes_a, self.bytes_b)]
        # Ids as they are written in groups: before another id of their side, and as its last.
        self.names = [np.array([f"{i}{mark}" for mark in marks for i in range(len(own))], object)
                      for own, marks in ((self.bytes_a, ",|"), (self.bytes_b, ",;"))]

    def encode(self, units: list[str]) -> Iterator[tuple[list[int], list[int], list[int]]]:
        """Ids of A and of B for ``units`` in order, and their lengths in bytes.

        Units go through the tokenizers together. One whose ids don't spell
        it has neither ids nor length.
        """
        together: list[list[str]] = [[]]
        for unit in units:
            if not unit or unit[0].isspace() or unit[-1].isspace():
                together += [[unit], []]
            elif len(together[-1]) < _TOGETHER:
                together[-1].append(unit)
            else:
                together.append([unit])
        together = [own for own in together if own]
        for own, ids_b in zip(together, self.b.encode([" ".join(own) for own in together], num_threads=1)):
            text = " " + " ".join(own)
            ids_a, spelled = self.a.encode_ordinary(text), text.encode()
            if all(b"".join(map(names.__getitem__, ids)) == spelled
                   for names, ids in ((self.bytes_a, ids_a), (self.bytes_b, ids_b))):
                yield ids_a, ids_b, [len(unit.encode()) + 1 for unit in own]
            elif len(own) > 1:
                for unit in own:
                    yield from self.encode([unit])
            else:
                yield [], [], [0]

    def align(self, units: list[str]) -> tuple[pd.DataFrame, np.ndarray]:
        """Per unit: its length in bytes, tokens, groups, links and the groups
        in writing; and the ids of all links, A's in the upper half."""
        found = list(self.encode(units))
        ids = [np.fromiter(chain.from_iterable(part[side] for part in found), np.int64) for side in (0, 1)]
        sizes = np.fromiter(chain.from_iterable(part[2] for part in found), np.int64)
        a, b = (np.cumsum(lengths[own]) for lengths, own in zip(self.lengths, ids))
        at_a, at_b, group = overlaps(a, b)
        closes = np.append(group[1:] != group[:-1], True)[:len(group)]
        last = [np.zeros(len(own), np.int64) for own in ids]
        last[0][at_a[closes]] = last[1][at_b[closes]] = 1
        # A's tokens of a group are written before B's.
        before = [np.cumsum(own) - own for own in last]
        tokens = [np.append(0, np.flatnonzero(own) + 1) for own in last]
        written = np.empty(len(a) + len(b), object)
        written[np.arange(len(a)) + tokens[1][before[0]]] = self.names[0][ids[0] + last[0] * len(self.bytes_a)]
        written[np.arange(len(b)) + tokens[0][before[1] + 1]] = self.names[1][ids[1] + last[1] * len(self.bytes_b)]
        ends = np.cumsum(sizes)
        upto_a, upto_b, links = (np.searchsorted(x, ends, "right") for x in (a, b, np.minimum(a[at_a], b[at_b])))
        cuts = np.append(0, upto_a + upto_b)
        return pd.DataFrame({
            "size": sizes, "n_a": np.diff(upto_a, prepend=0), "n_b": np.diff(upto_b, prepend=0),
            "n_groups": np.diff(np.append(0, np.cumsum(closes))[links], prepend=0), "n_links": np.diff(links, prepend=0),
            "groups": ["".join(written[start:end]) for start, end in zip(cuts, cuts[1:])],
        }), ids[0][at_a] << 32 | ids[1][at_b]


def _blocks(aligner: Aligner, doc_ids: list[int | None], texts: list[str], digest: bool) -> dict:
    """One block: its documents, their units, the units' links, and how often
    the block links each pair of ids."""
    own = [W.units(text) if text else [] for text in texts]
    numbers = W.Numbers()
    at = np.fromiter(map(numbers.__getitem__, chain.from_iterable(own)), np.int64)
    units, links = aligner.align(list(numbers))
    n_units = np.fromiter(map(len, own), np.int64, len(own))
    whole = sums((units["size"].to_numpy() == 0)[at], n_units) == 0
    at, n_units = at[np.repeat(whole, n_units)], n_units * whole
    names, end = units["groups"].to_numpy(), 0
    groups = []
    for n in n_units:
        text = "".join(names[at[end:end + n]])[:-1]
        groups.append(hashlib.sha256(text.encode()).hexdigest() if digest and text else text)
        end += n
    pair, number = np.unique(links, return_inverse=True)
    uses = np.repeat(np.bincount(at, minlength=len(units)), units["n_links"])
    return {
        "block": uuid.uuid4().int >> 65, "doc_id": doc_ids, "groups": groups,
        **{name: sums(units[name].to_numpy()[at], n_units) for name in ("n_a", "n_b", "n_groups", "n_links")},
        "n_units": n_units, "units": packed(at), "unit_links": packed(units["n_links"].to_numpy()), "links": packed(number),
        "pair": pair, "n": np.bincount(number, uses, len(pair)).astype(np.int64)}


_BLOCK = ("block long, doc_id array<long>, groups array<string>, n_a array<long>, n_b array<long>, "
          "n_groups array<long>, n_links array<long>, n_units array<long>, units binary, unit_links binary, "
          "links binary, pair array<long>, n array<long>")
_DOCUMENT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
             "groups string")


def _judged(blocks: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """The documents of a block, given the corpus's count of each of its pairs."""
    block, counts = blocks.iloc[0], counts.sort_values("pair")
    at, unit_links, links = (unpacked(block[name]) for name in ("units", "unit_links", "links"))
    rows = {"doc_id": pd.array(block["doc_id"], "Int64") if len(block["doc_id"]) else []}
    rows |= {name: block[name] for name in ("n_a", "n_b", "n_groups", "n_links")}
    for name, of in (("n_best", "best"), ("count_sum", "total")):
        rows[name] = sums(sums(counts[of].to_numpy(np.int64)[links], unit_links)[at], block["n_units"])
    return pd.DataFrame(rows | {"groups": block["groups"]})


def align(docs: DataFrame, digest: bool = False, ranks_path: str | None = None,
          model_path: str | None = None) -> DataFrame:
    """Align both tokenizers' tokens over every text of ``docs(doc_id, text)``.

    ``ranks_path`` names A's vocabulary as ranks, ``model_path`` B's model;
    A reads a space before each text, as B adds one. Returns per document:
    ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` (links
    whose pair of ids is the most frequent one of its B id in the corpus, ties
    included), ``count_sum`` (the corpus's counts of its links' pairs, added
    up) and ``groups``, written ``a1,a2|b1;a3|b2,b3`` in ids, or with
    ``digest`` their SHA-256 in hexadecimal.

    Null and empty texts, and those whose tokens don't spell them (one that
    holds B's mark for a space), have no tokens: zeros and an empty string.
    Repeated rows count as often as they occur; an empty table gives none.

    Documents are aligned in blocks, and a unit that repeats in a block once.
    Only each block's distinct pairs are shuffled to be counted, and come back
    to the block with their counts.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    vocabularies = []
    for path in (ranks_path or os.path.join(folder, "byte_bpe_50k.tiktoken"),
                 model_path or os.path.join(folder, "piece_bpe_32k.model")):
        with open(path, "rb") as file:
            vocabularies.append(file.read())
    shipped = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def aligned(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*shipped.value)
        for part in parts:
            doc_ids = [None if pd.isna(i) else int(i) for i in part["doc_id"]]
            start = 0
            for texts in W.slices(list(part["text"]), BLOCK_CHARS):
                yield pd.DataFrame([_blocks(aligner, doc_ids[start:start + len(texts)], texts, digest)])
                start += len(texts)

    blocks = stored(docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInPandas(
        aligned, _BLOCK), "alignment")
    pairs = blocks.select("block", F.inline(F.arrays_zip("pair", "n")))
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.expr("pair & 4294967295"))
    # One row for each id of B's vocabulary.
    most = F.broadcast(totals.groupBy("b").agg(F.max("total").alias("most")))
    judged = totals.join(most, "b").select("pair", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    counts = pairs.select(F.col("block").alias("of"), "pair").join(judged, "pair")
    return blocks.drop("pair", "n").groupBy("block").cogroup(counts.groupBy("of")).applyInPandas(_judged, _DOCUMENT)
