"""Reply trees: the depth of every comment and the opinion of every subtree.

A comment's parent is the comment named by its ``reply_to``; a comment
whose ``reply_to`` is null or names no comment is a root. Both jobs use
pointer doubling: after round ``k`` every comment knows its ancestor
``2**k`` steps up, so a tree of depth ``D`` takes about ``log2(D)`` rounds
whatever its shape, and every round is one join and one grouping over the
comments. Each round's result is checkpointed to the shared folder, which
keeps the plan (and the recovery of a lost executor) short.

A root with a large share of all replies is a skewed join and grouping key:
the grouping combines partial sums map-side and adaptive execution splits
the skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avis.plans.opinion import feed, labelled
from avis.session import shared_dir
from avis.sources.lexicon import read_lexicon
from avis.sources.tables import newest_versions, read_comments

# Rounds after which pointer doubling has covered any tree of up to 2**62
# comments deep; a loop that reaches it has met a broken invariant.
MAX_ROUNDS = 64


def parent_links(comments: DataFrame) -> DataFrame:
    """``row_key, parent``: the parent if ``reply_to`` names an existing comment, else null.

    Only replies are joined. Most comments answer none, and a join on their
    null ``reply_to`` would send them all to one task.
    """
    keys = comments.select(F.col("row_key").alias("parent"))
    replies = (comments.where(F.col("reply_to").isNotNull()).select("row_key", "reply_to")
               .join(keys, F.col("reply_to") == F.col("parent"), "left").select("row_key", "parent"))
    starts = comments.where(F.col("reply_to").isNull()).select("row_key", F.lit(None).cast("string").alias("parent"))
    return replies.unionByName(starts)


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint()


def reply_depths(links: DataFrame) -> DataFrame:
    """``row_key, depth, root_key`` from parent links; null for comments in or below a cycle.

    State per comment: its current ancestor, the distance to it and whether
    that ancestor is a root. A pending comment jumps to its ancestor's
    ancestor, adding the distances. A round in which no pending comment
    reaches a root can only happen when all pending comments sit in or
    below a cycle (the pending comment nearest a root always reaches it),
    so the loop stops there.
    """
    is_root = F.col("parent").isNull()
    state = _cut(links.select(
        "row_key",
        F.when(is_root, F.col("row_key")).otherwise(F.col("parent")).alias("anc"),
        F.when(is_root, F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        is_root.alias("done")))
    pending_before = state.where(~F.col("done")).count()
    rounds = 0
    while pending_before > 0:
        rounds += 1
        if rounds > MAX_ROUNDS:
            raise RuntimeError("reply depth did not converge")
        up = state.select(F.col("row_key").alias("_k"), F.col("anc").alias("_anc"),
                          F.col("dist").alias("_dist"), F.col("done").alias("_done"))
        pending = state.where(~F.col("done"))
        jumped = (pending.join(up, F.col("anc") == F.col("_k"))
                  .select("row_key", F.col("_anc").alias("anc"),
                          (F.col("dist") + F.col("_dist")).alias("dist"),
                          F.col("_done").alias("done")))
        state = _cut(state.where(F.col("done")).unionByName(jumped))
        pending_after = state.where(~F.col("done")).count()
        if pending_after == pending_before:
            break
        pending_before = pending_after
    return state.select("row_key",
                        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
                        F.when(F.col("done"), F.col("anc")).alias("root_key"))


def subtree_totals(links: DataFrame, own: DataFrame, measures: list[str]) -> DataFrame:
    """Sum ``measures`` over every comment's subtree (itself and all its descendants).

    ``links`` must hold only comments whose chains reach a root. Round ``k``
    keeps, per comment, the sums over descendants less than ``2**k`` steps
    down and its ancestor ``2**k`` steps up; the sums of the comments
    exactly ``2**k`` steps below are then added, doubling the covered depth.
    """
    state = _cut(links.join(own, "row_key").select(
        "row_key", F.col("parent").alias("up"), *measures))
    rounds = 0
    while not state.where(F.col("up").isNotNull()).isEmpty():
        rounds += 1
        if rounds > MAX_ROUNDS:
            raise RuntimeError("subtree sums did not converge")
        climbing = state.where(F.col("up").isNotNull())
        below = (climbing.groupBy(F.col("up").alias("row_key"))
                 .agg(*[F.sum(m).alias(f"_add_{m}") for m in measures]))
        # Comments whose ancestor has none itself drop out here and get a null ``up``.
        ups = climbing.select(F.col("row_key").alias("_k"), F.col("up").alias("_up"))
        higher = climbing.select("row_key", "up").join(ups, F.col("up") == F.col("_k")).select("row_key", "_up")
        state = _cut(
            state.join(below, "row_key", "left")
            .join(higher, "row_key", "left")
            .select("row_key", F.col("_up").alias("up"),
                    *[(F.col(m) + F.coalesce(F.col(f"_add_{m}"), F.lit(0))).alias(m)
                      for m in measures]))
    return state.drop("up")


def comments_with_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return newest_versions(feed(spark, tables_dir, ("reply_to",)))


def thread_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_key, depth, root_key`` for every comment."""
    comments = comments_with_links(spark, tables_dir)
    return reply_depths(parent_links(comments))


def thread_subtree_opinion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_key, size, positive, negative`` of the reply subtree each comment starts.

    Comments in or below a reply cycle are left out. Links are found without
    the texts, which only the scoring reads.
    """
    links = _cut(parent_links(comments_with_links(spark, tables_dir)))
    depths = reply_depths(links)
    rooted = links.join(depths.where(F.col("depth").isNotNull()).select("row_key"), "row_key", "left_semi")
    lab = labelled(read_comments(spark, tables_dir, ("text", "lang")), read_lexicon(spark, tables_dir))
    own = lab.select("row_key", F.lit(1).cast("long").alias("size"),
                     (F.col("orientation") == "positive").cast("long").alias("positive"),
                     (F.col("orientation") == "negative").cast("long").alias("negative"))
    return subtree_totals(rooted, own, ["size", "positive", "negative"])
