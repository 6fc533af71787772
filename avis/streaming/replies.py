"""How quickly comments draw replies, as a join of the comment feed with itself.

The feed arrives in ascending order of version. Only what was stored within a
day of its posting counts, so the newest posting time seen tells which comments
can no longer gain a reply or a parent: the watermark trails it by that day,
and the state holds a few days of keys and dates however long the feed runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from avis.functions.columns import MS_PER_DAY, dated

LATENCY_SCHEMA = "row_key string, date_ms bigint, reply_to string, latency_ms bigint"


def reply_latencies(feed: DataFrame) -> DataFrame:
    """``row_key, date_ms, reply_to, latency_ms``: replies within a day of their parent.

    ``feed`` may be a stream or a table. Versions stored before their posting
    date or over a day after it are left out, as are dates outside the years 1
    to 9999. Repeated rows and edits that keep the dates add nothing; a reply
    may arrive before its parent.
    """
    prompt = F.col("date_ms").between(F.col("version") - MS_PER_DAY, F.col("version"))
    # Rows exactly as old as the watermark count as late, hence one millisecond more.
    posted = (feed.where(dated("date_ms") & prompt).withColumn("posted", F.timestamp_millis("date_ms"))
              .withWatermark("posted", f"{MS_PER_DAY + 1} milliseconds"))
    parents = (posted.select(F.col("row_key").alias("parent"), F.col("posted").alias("parent_posted"))
               .dropDuplicates(["parent", "parent_posted"]))
    replies = (posted.where("reply_to != row_key").select("row_key", "reply_to", "posted")
               .dropDuplicates(["row_key", "reply_to", "posted"]))
    within = F.expr("posted >= parent_posted and posted <= parent_posted + interval 24 hours")
    pairs = replies.join(parents, (F.col("reply_to") == F.col("parent")) & within)
    date_ms = F.unix_millis("posted")
    return pairs.select("row_key", date_ms.alias("date_ms"), "reply_to",
                        (date_ms - F.unix_millis("parent_posted")).alias("latency_ms"))


def stream_reply_latency(source: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the latencies of a streamed feed to ``<root>/latencies``, each exactly once.

    The sink's log and the checkpoint under ``root`` let a stopped query go on
    where it was.
    """
    writer = (reply_latencies(source).writeStream.format("parquet").outputMode("append")
              .option("path", f"{root}/latencies").option("checkpointLocation", f"{root}/checkpoint")
              .queryName("stream_reply_latency"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_latencies(spark: SparkSession, root: str) -> DataFrame:
    """All latencies that :func:`stream_reply_latency` has written under ``root``."""
    return spark.read.schema(LATENCY_SCHEMA).parquet(f"{root}/latencies")
