"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_STEPS = 1_000_000


def session() -> SparkSession:
    """The running session."""
    return SparkSession.active()


def share(of: str, salt: str) -> Column:
    """A number in [0, 1) that depends on column ``of`` alone."""
    return F.pmod(F.xxhash64(F.lit(salt), of), F.lit(_STEPS)) / _STEPS


def labelled(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Texts of about ``2 * per_label`` documents of each label.

    ``labels(doc_id, label)`` says what documents are; the result has
    ``label``, ``half`` (0 or 1, each with half of them) and ``text``. A
    label with fewer documents gives all it has. Documents are drawn by a
    hash of their id, so a run repeats. Only the drawn ids, whose number the
    bound limits, are sent to the executors that read the texts.
    """
    labels = labels.dropna().dropDuplicates(["doc_id"])
    wanted = labels.groupBy("label").agg((F.lit(2 * per_label) / F.count("*")).alias("wanted"))
    drawn = (labels.join(F.broadcast(wanted), "label").where(share("doc_id", "sample") < F.col("wanted"))
             .select("doc_id", "label", (share("doc_id", "half") < 0.5).cast("int").alias("half")))
    return (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")
            .select("label", "half", "text"))
