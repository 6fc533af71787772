"""Approximate nearest neighbours with learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into parts of
equal size that separate few neighbours. A small classifier learns from it in
which parts a vector's neighbours lie. Every vector is stored in its most
probable part; a query visits its most probable parts and ranks all their
vectors by exact distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from avis.llm import samples
from avis.llm.storage import stored

# Vectors that fit the partitions, and neighbours of each in the graph.
SAMPLE = 8000
DEGREE = 10
# Share of a held-out query's neighbours that the visited parts must hold.
RECALL = 0.94
# Vectors compared with a part's queries at once.
BLOCK = 4096


@dataclass
class Router:
    """A classifier with one hidden layer from vectors to parts."""

    mean: np.ndarray
    scale: float
    hidden: np.ndarray
    output: np.ndarray
    probes: int = 1

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's parts, most probable first."""
        x = np.maximum(_ones((vectors - self.mean) / self.scale) @ self.hidden, 0)
        return np.argsort(-(_ones(x) @ self.output), axis=1, kind="stable")


def _ones(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def neighbour_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """The nearest ``degree`` other rows of every row."""
    norms, out = (vectors ** 2).sum(1), []
    for start in range(0, len(vectors), 256):
        block = vectors[start:start + 256]
        distance = norms - 2 * block @ vectors.T
        distance[np.arange(len(block)), np.arange(start, start + len(block))] = np.inf
        out.append(np.argpartition(distance, degree - 1, axis=1)[:, :degree])
    return np.concatenate(out)


def balanced_parts(graph: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """A part for every node, none over 1.1 times the mean, few edges cut.

    Parts start as equal slices along directions of most spread; then nodes
    move to the part most of their neighbours are in, while it has room.
    """
    part, n = np.zeros(len(vectors), np.int64), 1
    while n < parts:
        for p in range(n):
            own = np.flatnonzero(part == p)
            centred = vectors[own] - vectors[own].mean(0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[own[np.argsort(along, kind="stable")[len(own) // 2:]]] += n
        n *= 2
    room = 1.1 * len(vectors) / n
    sizes = np.bincount(part, minlength=n)
    both = [[] for _ in graph]
    for i, near in enumerate(graph):
        for j in near:
            both[i].append(j)
            both[j].append(i)
    for _ in range(rounds):
        moved = 0
        for i in np.random.default_rng(3).permutation(len(both)):
            votes = np.bincount(part[both[i]], minlength=n)
            votes[sizes >= room] = -1
            best = votes.argmax()
            if votes[best] > np.count_nonzero(part[both[i]] == part[i]):
                sizes[part[i]] -= 1
                sizes[best] += 1
                part[i], moved = best, moved + 1
        if not moved:
            break
    return part


def train_router(vectors: np.ndarray, wanted: np.ndarray, width: int = 128, epochs: int = 30) -> Router:
    """Fit the classifier to ``wanted``, the share of neighbours in each part."""
    rng = np.random.default_rng(7)
    mean, scale = vectors.mean(0), float(vectors.std()) or 1.0
    x = _ones((vectors - mean) / scale)
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], width)), np.zeros((width + 1, wanted.shape[1]))]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            inner = _ones(np.maximum(x[batch] @ weights[0], 0))
            logits = inner @ weights[1]
            p = np.exp(logits - logits.max(1, keepdims=True))
            error = (p / p.sum(1, keepdims=True) - wanted[batch]) / len(batch)
            back = (error @ weights[1][:-1].T) * (inner[:, :-1] > 0)
            step += 1
            for k, slope in enumerate((x[batch].T @ back, inner.T @ error)):
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.01 * (slope ** 2 - second[k])
                weights[k] -= 0.003 * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return Router(mean, scale, *weights)


def fit(vectors: np.ndarray, parts: int) -> Router:
    """Learn parts and router; half of the sample only chooses how many parts
    a query visits."""
    half = len(vectors) // 2
    if parts < 2 or half <= DEGREE:
        return Router(np.zeros(vectors.shape[1]), 1.0, np.zeros((vectors.shape[1] + 1, 1)), np.zeros((2, 1)))
    learn = vectors[:half]
    graph = neighbour_graph(learn, DEGREE)
    part = balanced_parts(graph, learn, parts)
    wanted = np.zeros((half, part.max() + 1))
    np.add.at(wanted, (np.repeat(np.arange(half), DEGREE), part[graph].ravel()), 1 / DEGREE)
    router = train_router(learn, wanted)
    order = router.order(vectors)
    rank = np.argsort(order, axis=1)
    near = neighbour_graph(vectors, DEGREE)[half:]
    visited = np.take_along_axis(rank[half:], order[near, 0], axis=1)
    shares = np.cumsum(np.bincount(visited.ravel(), minlength=rank.shape[1])) / visited.size
    router.probes = int(np.searchsorted(shares, RECALL) + 1)
    return router


def usable(vector: Column) -> Column:
    """Neither null nor zero, with finite components only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def _nearest(k: int):
    """For a group's queries: their ``k`` nearest of the group's vectors."""
    def compare(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(vectors):
            ids, rows = vectors["vec_id"].to_numpy(), np.stack(vectors["vector"]).astype(np.float64)
            for query_id, query in zip(queries["query_id"], queries["query"]):
                distance = np.sqrt(((rows - np.asarray(query, np.float64)) ** 2).sum(1))
                distance[ids == query_id] = np.inf
                limit = np.partition(distance, min(k, len(distance)) - 1)[min(k, len(distance)) - 1]
                near = np.flatnonzero((distance <= limit) & np.isfinite(distance))
                near = near[np.lexsort((ids[near], distance[near]))][:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near], "score": distance[near]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return compare


def visited(parts: str, held: dict[int, int], probes: int, k: int) -> Column:
    """The first ``probes`` of a query's ``parts``, and further ones until they
    hold more than ``k`` vectors, as one may be the query itself."""
    sizes = F.array(*[F.lit(held.get(part, 0)).cast("long") for part in range(max(held, default=0) + 1)])

    def before(place: Column) -> Column:
        return F.aggregate(F.slice(parts, F.lit(1), place), F.lit(0).cast("long"),
                           lambda total, part: total + F.coalesce(F.get(sizes, part), F.lit(0)))

    return F.filter(parts, lambda part, place: (place < probes) | (before(place) <= k))


def nearest(vectors: DataFrame, queries: Column, k: int = 10, sample: int = SAMPLE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest vectors found for the
    rows of ``vectors(vec_id, vector)`` that ``queries`` selects.

    Scores are Euclidean distances in double precision, ties go to the smaller
    id, and a row is no neighbour of its own. Vectors that are null, zero or
    not finite take no part. A query gets ``k`` rows, or all others if there
    are fewer; an empty table gives none. Rows that repeat an id are the same
    vector and no neighbours of each other. Parts and their queries are compared
    in blocks, so copies of one vector may be any number.
    """
    rows = vectors.where(usable(F.col("vector"))).select("vec_id", "vector", queries.alias("asks"))
    n = rows.count()
    drawn = rows.where(samples.share("vec_id", "vectors") < min(1.0, sample / max(n, 1))).select(
        "vec_id", "vector").toArrow().to_pandas().sort_values("vec_id").sample(frac=1, random_state=1)
    parts = 1 << max(0, min(6, int(n / 2000).bit_length()))
    router = fit(np.stack(drawn["vector"]).astype(np.float64), parts) if len(drawn) else None
    if router is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                           F.lit(0.0).alias("score")).limit(0)
    shipped = rows.sparkSession.sparkContext.broadcast(router)

    @F.pandas_udf("array<int>")
    def route(batch: pd.Series) -> pd.Series:
        order = shipped.value.order(np.stack(batch).astype(np.float64)) if len(batch) else []
        return pd.Series([row.astype(np.int32) for row in order])

    by_likelihood = route("vector")
    routed = stored(rows.withColumn("parts", F.when(F.col("asks"), by_likelihood).otherwise(F.slice(by_likelihood, 1, 1))),
                    "routed")
    held = {row["part"]: row["count"] for row in routed.groupBy(F.col("parts")[0].alias("part")).count().collect()}
    asking = routed.where("asks").withColumn("parts", visited("parts", held, router.probes, k))
    sizes = (routed.select(F.col("parts")[0].alias("part"), F.lit(1).alias("held"), F.lit(0).alias("asked"))
             .union(asking.select(F.explode("parts"), F.lit(0), F.lit(1)))
             .groupBy("part").agg(F.ceil(F.sum("held") / BLOCK).cast("int").alias("blocks"),
                                  F.ceil(F.sum("asked") / BLOCK).cast("int").alias("sets")).where("blocks > 0 and sets > 0"))
    held = routed.select("vec_id", "vector", F.col("parts")[0].alias("part")).join(F.broadcast(sizes), "part").select(
        "part", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("sets") - 1)).alias("set"), "vec_id", "vector")
    asked = asking.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
                                        F.explode("parts").alias("part")).join(F.broadcast(sizes), "part").select(
        "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("query_id"), "sets").cast("int").alias("set"), "query_id", "query")
    key = ["part", "block", "set"]
    found = asked.groupBy(*key).cogroup(held.groupBy(*key)).applyInPandas(
        _nearest(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
