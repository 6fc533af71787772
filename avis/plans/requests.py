"""Saved report requests: their bounds and running all of them in one job.

A request asks for the opinion counts of comments matching ``keyword``
posted between two local date-times of a time zone. Requests form a small
control table; running them together reads and labels the comment feed
once, whatever the number of requests.
"""

from __future__ import annotations

import itertools

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avis.functions.columns import local_to_epoch_millis
from avis.operators.counts import count_orientations
from avis.operators.filters import in_window, matches_keyword
from avis.operators.sinks import write_counts, write_counts_per_key
from avis.plans.opinion import feed, labelled
from avis.operators.scoring import prepare_lexicon
from avis.session import run_dir
from avis.sources.lexicon import read_lexicon
from avis.sources.tables import newest_where, read_table

# Requests matched against the feed in one pass; more requests are run in
# several passes of this many, so generated code stays small.
REQUESTS_PER_PASS = 200
COUNTS_SCHEMA = "report_id bigint, orientation string, n bigint"


def with_epoch_millis(requests: DataFrame) -> DataFrame:
    """``report_id, start_ms, end_ms``: each request's bounds as epoch milliseconds.

    Strict calendar; an impossible date or another layout gives null.
    """
    return requests.select(
        "report_id",
        local_to_epoch_millis("start_text", "tz").alias("start_ms"),
        local_to_epoch_millis("end_text", "tz").alias("end_ms"))


def checked_requests(requests: DataFrame) -> DataFrame:
    """Requests with their bounds and ``reason`` (null when accepted).

    Rejected: a null keyword, or a bound that is not a valid date-time. A
    start after its end is accepted and selects nothing.
    """
    bounds = with_epoch_millis(requests)
    reason = (F.when(F.col("keyword").isNull(), F.lit("missing keyword"))
              .when(F.col("start_ms").isNull(), F.lit("bad start"))
              .when(F.col("end_ms").isNull(), F.lit("bad end")))
    return (requests.join(bounds, "report_id")
            .select("report_id", "keyword", "start_text", "end_text", "tz", "start_ms",
                    "end_ms", reason.alias("reason")))


def with_epoch_millis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_epoch_millis(read_table(spark, tables_dir, "report_requests"))


def valid_pattern(spark: SparkSession, keyword: str) -> bool:
    """Whether ``keyword`` is a regular expression that Spark accepts."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(keyword)
    except IllegalArgumentException:
        return False
    return True


def request_counts(rows: DataFrame, lexicon: DataFrame, requests: list) -> DataFrame:
    """``report_id, orientation, n`` for some accepted requests over feed ``rows``.

    Every version is tagged with the ids of the requests it matches (one
    literal predicate per request, so each keyword pattern is compiled
    once); the newest version of a key is kept if it matches any, labelled
    once, and counted once per matching request.
    """
    tags = F.array(*[F.when(in_window(r["start_ms"], r["end_ms"]) & matches_keyword(r["keyword"]),
                            F.lit(r["report_id"])) for r in requests])
    tagged = rows.withColumn("report_ids", F.filter(tags, lambda x: x.isNotNull()))
    selected = newest_where(tagged, F.size("report_ids") > 0)
    per_request = labelled(selected, lexicon).select(F.explode("report_ids").alias("report_id"), "orientation")
    return count_orientations(per_request, "report_id")


def batch_opinion_reports(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Run every saved request as an opinion report in one job.

    Rejected requests (with their reason) go to ``<out>/rejected``; each
    accepted request gets its own counts file in ``<out>/counts/report_id=<id>``,
    an empty one if it selects nothing. Returns ``report_id, orientation, n``
    for the accepted requests.

    Requests come to the driver :data:`REQUESTS_PER_PASS` at a time, to build
    one literal predicate each, and the feed is read once for each such pass.
    """
    root = out or run_dir(spark, "batch_opinion_reports")
    stored = f"{run_dir(spark, 'batch_counts')}/counts"
    checked = checked_requests(read_table(spark, tables_dir, "report_requests"))
    checked.where(F.col("reason").isNotNull()).select("report_id", "reason") \
        .coalesce(1).write.mode("overwrite").parquet(f"{root}/rejected")
    spark.createDataFrame([], COUNTS_SCHEMA).write.parquet(stored)
    lexicon = prepare_lexicon(read_lexicon(spark, tables_dir))
    rows, accepted = feed(spark, tables_dir), []
    waiting = checked.where(F.col("reason").isNull()).select("report_id", "keyword", "start_ms", "end_ms").toLocalIterator()
    while some := list(itertools.islice(waiting, REQUESTS_PER_PASS)):
        valid = [r for r in some if valid_pattern(spark, r["keyword"])]
        if len(valid) < len(some):
            bad = [(r["report_id"], "bad keyword") for r in some if r not in valid]
            spark.createDataFrame(bad, "report_id long, reason string").write.mode("append").parquet(f"{root}/rejected")
        if valid:
            request_counts(rows, lexicon, valid).write.mode("append").parquet(stored)
            accepted += [r["report_id"] for r in valid]
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(stored)
    write_counts_per_key(counts, f"{root}/counts", "report_id")
    busy = {r["report_id"] for r in counts.select("report_id").distinct().toLocalIterator()}
    for report_id in accepted:
        if report_id not in busy:
            write_counts(counts.where("false"), f"{root}/counts/report_id={report_id}")
    return counts
