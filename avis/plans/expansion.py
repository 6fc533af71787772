"""Growing the word-polarity list from co-occurrence in comments.

Words that keep company with positive words tend to be positive. The job
builds a co-occurrence graph of the words of French comments and spreads
the lexicon's word polarities (the seeds) over it, round by round, until no
word changes:

* two words co-occur when they are at most ``span`` tokens apart in one
  clause; each token is paired with the next ``span`` tokens only, so the
  pairs grow linearly with the text (never all pairs of a comment);
* an edge's weight is the number of such co-occurrences over all comments;
* a word without polarity that is not a lexicon term (so no negator or
  modifier) takes the sign of the weighted polarity of its labelled
  neighbours when their total weight is at least ``min_support`` and they
  agree by at least ``min_agreement`` (``|sum w*p| / sum w``); once
  labelled, a word keeps its label, so the rounds only add labels and stop.

Pair generation is array work on each comment (no shuffle); edge weights
are one grouping with map-side partial sums; every round is one join of
the edges with the newest labels and one grouping, checkpointed to the
shared folder.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avis.functions.columns import is_french
from avis.operators.scoring import broadcast_if_small, clause_tokens
from avis.plans.opinion import labelled
from avis.plans.ratings import held_out, majority_labels
from avis.session import shared_dir
from avis.sources.lexicon import DICTIONARY_LANG, read_lexicon
from avis.sources.tables import read_comments, read_table

SPAN = 3
MIN_SUPPORT = 10
MIN_AGREEMENT = 0.6


class Thresholds(NamedTuple):
    """What it takes to learn a word: votes in all, and how far they agree."""

    min_support: int = MIN_SUPPORT
    min_agreement: float = MIN_AGREEMENT

    def __str__(self) -> str:
        return f"min_support={self.min_support}, min_agreement={self.min_agreement}"


def cooccurrence_edges(comments: DataFrame, span: int = SPAN) -> DataFrame:
    """``word, neighbour, weight``: directed both ways, one row per word pair."""
    def pairs_of(tokens):
        n = F.size(tokens)
        return F.flatten(F.transform(
            F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))),
            lambda i: F.transform(
                F.filter(F.sequence(F.lit(1), F.lit(span)), lambda d: i + d < n),
                lambda d: F.struct(F.get(tokens, i).alias("a"), F.get(tokens, i + d).alias("b")))))

    clauses = comments.select(F.explode(clause_tokens(F.col("text"))).alias("tokens"))
    pairs = (clauses.where(F.size("tokens") > 1)
             .select(F.explode(pairs_of(F.col("tokens"))).alias("p"))
             .where(F.col("p.a") != F.col("p.b")))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("p.a").alias("word"), F.col("p.b").alias("neighbour")),
        F.struct(F.col("p.b").alias("word"), F.col("p.a").alias("neighbour")))).alias("e"))
    return (both.groupBy("e.word", "e.neighbour").agg(F.count(F.lit(1)).alias("weight")))


def propagate(edges: DataFrame, seeds: DataFrame, blocked: DataFrame,
              thresholds: Sequence[Thresholds] = (Thresholds(),)) -> DataFrame:
    """``thresholds, term, polarity, round, support, agreement`` for seeds (round 0) and learned words.

    ``seeds`` holds ``term, polarity``; ``blocked`` holds terms that never get
    a learned label. All settings in ``thresholds`` spread over the graph
    together. A round joins the edges with the words that the round before
    labelled and adds their votes to the sums of the words that are still open.
    It labels at least one more word or is the last.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    edges = edges.join(blocked.select(F.col("term").alias("word")), "word", "left_anti").checkpoint()
    # A few rows, as many as the caller named.
    settings = F.broadcast(spark.createDataFrame([(str(t), t.min_support, float(t.min_agreement)) for t in thresholds],
                                                 "thresholds string, min_support long, min_agreement double"))
    names = F.array(*[F.lit(str(t)) for t in thresholds])
    labels = fresh = seeds.select(
        F.explode(names).alias("thresholds"), "term", F.col("polarity").cast("int").alias("polarity"),
        F.lit(0).alias("round"), F.lit(None).cast("long").alias("support"),
        F.lit(None).cast("double").alias("agreement")).checkpoint()
    undecided = spark.createDataFrame([], "thresholds string, word string, support long, balance long")
    for rnd in itertools.count(1):
        known = broadcast_if_small(fresh.select("thresholds", F.col("term").alias("neighbour"),
                                                F.signum("polarity").cast("int").alias("sign")))
        votes = edges.join(known, "neighbour").select("thresholds", "word", F.col("weight").alias("support"),
                                                      (F.col("weight") * F.col("sign")).alias("balance"))
        sums = (votes.join(labels.select("thresholds", F.col("term").alias("word")), ["thresholds", "word"], "left_anti")
                .unionByName(undecided).groupBy("thresholds", "word")
                .agg(F.sum("support").alias("support"), F.sum("balance").alias("balance"))
                .withColumn("agreement", F.abs("balance") / F.col("support")).join(settings, "thresholds")
                .withColumn("sure", (F.col("support") >= F.col("min_support")) & (F.col("agreement") >= F.col("min_agreement")))
                .checkpoint())
        undecided = sums.where(~F.col("sure")).select("thresholds", "word", "support", "balance")
        fresh = sums.where("sure").select(
            "thresholds", F.col("word").alias("term"), F.signum("balance").cast("int").alias("polarity"),
            F.lit(rnd).alias("round"), "support", "agreement")
        if fresh.isEmpty():
            return labels
        labels = labels.unionByName(fresh)


def seeds_of(lexicon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lexicon's polar words, and all its terms, which are never learned."""
    terms = lexicon.where(F.col("lang") == DICTIONARY_LANG)
    return (terms.where((F.col("kind") == "word") & (F.col("polarity") != 0)).select("term", "polarity"),
            terms.select("term").distinct())


def lexicon_expansion(spark: SparkSession, tables_dir: str, span: int = SPAN,
                      min_support: int = MIN_SUPPORT,
                      min_agreement: float = MIN_AGREEMENT) -> DataFrame:
    """The lexicon's word polarities grown over the French comments' co-occurrence graph."""
    french = read_comments(spark, tables_dir, ("text", "lang")).where(is_french("lang"))
    return propagate(cooccurrence_edges(french, span), *seeds_of(read_lexicon(spark, tables_dir)),
                     [Thresholds(min_support, min_agreement)]).drop("thresholds")


def expansion_accuracy(comments: DataFrame, labels: DataFrame, lexicon: DataFrame,
                       thresholds: Sequence[Thresholds], span: int = SPAN) -> DataFrame:
    """``thresholds, learned_words, comments, accuracy_without, accuracy_with`` per setting.

    ``labels`` holds ``row_key, label`` of the comments that are held out: words
    are learned from all others, and the scorer labels the held-out ones with
    the lexicon alone and with each setting's words added to it.
    """
    spark = comments.sparkSession
    shared_dir(spark)
    lexicon = lexicon.checkpoint()
    tested = comments.join(labels, "row_key").checkpoint()
    others = comments.where(is_french("lang")).join(labels.select("row_key"), "row_key", "left_anti")
    learned = propagate(cooccurrence_edges(others, span), *seeds_of(lexicon), thresholds).where("round > 0").checkpoint()

    def accuracy(words: DataFrame, name: str) -> DataFrame:
        right = (F.col("orientation") == F.col("label")).cast("int")
        return labelled(tested, words).agg(F.count(F.lit(1)).alias("comments"), F.avg(right).alias(name))

    without = accuracy(lexicon, "accuracy_without")
    rows = []
    for setting in thresholds:
        added = learned.where(F.col("thresholds") == str(setting)).select(
            F.lit(DICTIONARY_LANG).alias("lang"), "term", F.lit("word").alias("kind"), "polarity")
        # Each of the three has one row.
        rows.append(added.agg(F.lit(str(setting)).alias("thresholds"), F.count(F.lit(1)).alias("learned_words"))
                    .join(F.broadcast(without)).join(F.broadcast(
                        accuracy(lexicon.unionByName(added), "accuracy_with").drop("comments"))))
    return reduce(DataFrame.unionByName, rows)


def lexicon_expansion_accuracy(spark: SparkSession, tables_dir: str,
                               thresholds: Sequence[Thresholds] = (Thresholds(),)) -> DataFrame:
    """What the learned words do for the scorer on held-out rated comments, to choose the thresholds."""
    ratings = majority_labels(read_table(spark, tables_dir, "rated_comments"))
    return expansion_accuracy(read_comments(spark, tables_dir, ("text", "lang")),
                              ratings.where(F.col("label").isNotNull() & held_out()).select("row_key", "label"),
                              read_lexicon(spark, tables_dir), thresholds)
