"""Which comments mention which of many saved keywords.

Plain keywords are found through an index of their first characters: texts
are cut into overlapping fragments of two lengths, a fragment that starts a
keyword names it as a candidate, and candidates are looked up in the text. The
work thus grows with the texts and the matches, not with texts times keywords.
Fragments are compared by a hash, since a text has two for each character.
Keywords that are patterns, or shorter than the shorter fragment, are searched
in the texts themselves, many in one pass.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avis.operators.filters import REGEX_META, matches_keyword
from avis.operators.scoring import broadcast_if_small, emoticon_entries, tokenize
from avis.plans.opinion import feed
from avis.plans.requests import REQUESTS_PER_PASS, valid_pattern
from avis.session import run_dir, shared_dir
from avis.sources.lexicon import read_lexicon
from avis.sources.tables import newest_versions, read_comments, read_table

# Lengths of the fragments; a keyword is indexed by the longest that it fills.
SHORT, LONG = 3, 8
# Characters whose fragments are made at once.
SLICE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
MATCHES_SCHEMA = "keyword string, row_key string"


def hashed_fragments(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all fragments of ``texts``, and how many each text has.

    At each character the short fragment comes first, then the long one, as far
    as the text reaches.
    """
    sizes = np.array([len(text) for text in texts], np.int64)
    total = int(sizes.sum())
    characters = np.frombuffer("".join([*texts, "\0" * LONG]).encode("utf-32-le"), np.uint32).astype(np.uint64)
    found = np.zeros((total, 2), np.uint64)
    value = np.zeros(total, np.uint64)
    for place in range(LONG):
        value = value * _BASE + characters[place:place + total]
        if place + 1 in (SHORT, LONG):
            found[:, int(place + 1 == LONG)] = value
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(total)
    counts = np.maximum(sizes - SHORT + 1, 0) + np.maximum(sizes - LONG + 1, 0)
    return found[left[:, None] >= np.array([SHORT, LONG])].view(np.int64), counts


def _with_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, fragments`` of batches of ``id, text``."""
    for batch in batches:
        filled = np.cumsum(pc.utf8_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64)) // SLICE
        cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), batch.num_rows]
        for start, end in itertools.pairwise(cuts):
            part = batch.slice(start, end - start)
            hashes, counts = hashed_fragments(part.column(1).to_pylist())
            ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(ends, pa.array(hashes))],
                                             ["id", "fragments"])


def fragments(rows: DataFrame, key: str, text: str) -> DataFrame:
    """``key, fragments``: the hashed fragments of each row's ``text``, which is never null."""
    return rows.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        _with_fragments, "id string, fragments array<long>").withColumnRenamed("id", key)


def plain_matches(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """``keyword, row_key`` for keywords of at least ``SHORT`` characters, taken literally."""
    first = F.element_at("fragments", F.when(F.length("keyword") >= LONG, 2).otherwise(1))
    index = broadcast_if_small(fragments(keywords, "keyword", "keyword").select("keyword", first.alias("fragment")))
    pieces = fragments(texts, "row_key", "text").select("row_key", F.explode("fragments").alias("fragment"))
    candidates = pieces.join(index, "fragment").groupBy("row_key").agg(F.collect_set("keyword").alias("candidates"))
    found = F.filter("candidates", lambda keyword: F.contains(F.col("text"), keyword))
    return texts.join(candidates, "row_key").select(F.explode(found).alias("keyword"), "row_key")


def keyword_matches(comments: DataFrame, keywords: DataFrame, root: str) -> DataFrame:
    """``keyword, row_key``: one row per saved keyword and comment whose text it matches.

    Keywords are case-sensitive regular expressions that may match anywhere.
    Those that aren't valid are listed at ``<root>/invalid`` and leave the
    others alone; the matches are stored at ``<root>/matches``.
    """
    spark = comments.sparkSession
    shared_dir(spark)
    texts = comments.where(F.col("text").isNotNull()).select("row_key", "text").checkpoint()
    keywords = keywords.select("keyword").where(F.col("keyword").isNotNull()).distinct().checkpoint()
    plain = ~F.col("keyword").rlike(REGEX_META.pattern) & (F.length("keyword") >= SHORT)
    matches, invalid = f"{root}/matches", f"{root}/invalid"
    plain_matches(texts, keywords.where(plain)).write.parquet(matches)
    spark.createDataFrame([], "keyword string").write.parquet(invalid)
    waiting = (row["keyword"] for row in keywords.where(~plain).toLocalIterator())
    while some := list(itertools.islice(waiting, REQUESTS_PER_PASS)):
        valid = [k for k in some if valid_pattern(spark, k)]
        if len(valid) < len(some):
            bad = [(k,) for k in some if k not in valid]
            spark.createDataFrame(bad, "keyword string").write.mode("append").parquet(invalid)
        if valid:
            found = F.array_compact(F.array(*[F.when(matches_keyword(k), F.lit(k)) for k in valid]))
            texts.select(F.explode(found).alias("keyword"), "row_key").write.mode("append").parquet(matches)
    return spark.read.schema(MATCHES_SCHEMA).parquet(matches)


def request_matches(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Comments that mention a saved keyword, to alert those who saved it.

    Saved are the keywords of the report requests, the emoticons of the
    lexicon and the long words of the comments that people have rated.
    """
    rated = feed(spark, tables_dir, ("text",)).join(
        read_table(spark, tables_dir, "rated_comments").select("row_key"), "row_key", "left_semi")
    keywords = (read_table(spark, tables_dir, "report_requests").select("keyword")
                .unionByName(emoticon_entries(read_lexicon(spark, tables_dir)).select(F.col("term").alias("keyword")))
                .unionByName(tokenize(newest_versions(rated)).where(F.length("token") >= 8)
                             .select(F.col("token").alias("keyword"))))
    return keyword_matches(read_comments(spark, tables_dir, ("text",)), keywords,
                           out or run_dir(spark, "request_matches"))
