"""Loading comments from the other stores and keeping stored tables current.

* the raw cell export of the wide-column store: scan, newest cells, decoding,
  quarantine of undecodable cells and the canonical comments table;
* the all-text export: typing, validation with a quarantine of rejected rows;
* the opinion report computed from either of them;
* the comment feed merged into a canonical table (newest version wins), the
  opinion counts kept current incrementally, and the scored comments written
  as a table partitioned by posting day.

Stored tables get one new Parquet folder per version (:mod:`avis.sources.versions`),
so a job that stops half way leaves the version before it in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avis.functions.columns import utc_day
from avis.operators.counts import count_orientations
from avis.operators.filters import selection
from avis.operators.sinks import read_counts, write_counts, write_scored_comments
from avis.plans.opinion import SCORING_COLUMNS, feed, labelled
from avis.plans.params import REPORT_END, REPORT_KEYWORD, REPORT_START, REPORT_TZ, window_bounds
from avis.session import job_dir, run_dir, shared_dir
from avis.sources import cells as cell_store
from avis.sources import export as text_export
from avis.operators.scoring import prepare_lexicon
from avis.sources.lexicon import read_lexicon
from avis.sources.tables import newest_versions, read_table
from avis.sources.versions import newest_version, read_version, write_version

COMMENTS_SCHEMA = "row_key string, date_ms bigint, text string, lang string"
BAD_CELLS_SCHEMA = "row_key string, qualifier string, version bigint, reason string"
EXPORT_ROWS_SCHEMA = ("row_key string, date_ms bigint, text string, lang string, "
                      "source string, reason string")
FEED_SCHEMA = ("row_key string, version bigint, date_ms bigint, text string, lang string, "
               "source string, thread_id bigint, author string, reply_to string")
FEED_COLUMNS = [column.split()[0] for column in FEED_SCHEMA.split(", ")]


# --- the cell export -------------------------------------------------------

def scan_comments(spark: SparkSession, tables_dir: str, family: str = cell_store.COMMENT_FAMILY) -> DataFrame:
    """Every cell of one column family, copies included."""
    return cell_store.scan_comments(cell_store.read_cells(spark, tables_dir), family)


def latest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per comment key, the newest raw Date, Text and Lang values."""
    return cell_store.latest_cells(cell_store.read_cells(spark, tables_dir))


def decode_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per comment key, the newest cells decoded to ``date_ms, text, lang``."""
    return cell_store.decode_cells(latest_cells(spark, tables_dir))


def quarantine_bad_cells(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write every undecodable Comment cell (all versions) to a quarantine table.

    The quarantine table at ``out`` gets a new version holding exactly this
    run's findings, which are returned as read back.
    """
    root = out or job_dir(spark, "quarantine_bad_cells")
    write_version(cell_store.bad_cells(cell_store.read_cells(spark, tables_dir)), root)
    return read_version(spark, root, BAD_CELLS_SCHEMA)


def load_comments_from_cells(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Replace the canonical comments table at ``out`` with the cell export's comments."""
    root = out or job_dir(spark, "comments_from_cells")
    write_version(cell_store.comments_from_cells(cell_store.read_cells(spark, tables_dir)), root)
    return read_version(spark, root, COMMENTS_SCHEMA)


def _report(spark: SparkSession, comments: DataFrame, lexicon: DataFrame, out: str,
            start: str, end: str, tz: str, keyword: str) -> DataFrame:
    lo, hi = window_bounds(start, end, tz)
    counts = count_orientations(labelled(comments.where(selection(lo, hi, keyword)), lexicon))
    write_counts(counts, out)
    return read_counts(spark, out)


def opinion_report_from_cells(spark: SparkSession, tables_dir: str, out: str | None = None,
                              start: str = REPORT_START, end: str = REPORT_END,
                              tz: str = REPORT_TZ, keyword: str = REPORT_KEYWORD) -> DataFrame:
    """The opinion report over the cell export's comments (newest cell per qualifier)."""
    comments = cell_store.comments_from_cells(cell_store.read_cells(spark, tables_dir))
    return _report(spark, comments, read_lexicon(spark, tables_dir),
                   out or run_dir(spark, "opinion_report_from_cells"), start, end, tz, keyword)


# --- the text export -------------------------------------------------------

def read_comment_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row with the comments schema and a typed date."""
    return text_export.type_export(text_export.read_export(spark, tables_dir))


def load_comments_from_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Validate the export: kept rows replace a comments table, rejected ones a quarantine table.

    Both tables live under ``out`` (``comments`` and ``quarantine``); every
    distinct export row is returned once with its reason (null when kept),
    as read back from the two tables.
    """
    root = out or job_dir(spark, "comments_from_export")
    checked = text_export.validate_export(text_export.read_export(spark, tables_dir))
    # Stored once in the checkpoint folder, so both tables are split from the
    # same rows without running the validation and its shuffles twice.
    shared_dir(spark)
    checked = checked.checkpoint()
    write_version(checked.where(F.col("reason").isNull()), f"{root}/comments")
    write_version(checked.where(F.col("reason").isNotNull()), f"{root}/quarantine")
    return read_version(spark, f"{root}/comments", EXPORT_ROWS_SCHEMA).unionByName(
        read_version(spark, f"{root}/quarantine", EXPORT_ROWS_SCHEMA))


def opinion_report_from_export(spark: SparkSession, tables_dir: str, out: str | None = None,
                               start: str = REPORT_START, end: str = REPORT_END,
                               tz: str = REPORT_TZ, keyword: str = REPORT_KEYWORD) -> DataFrame:
    """The opinion report over the export's kept rows, after validating and quarantining.

    The validation result is stored (comments and quarantine tables) and the
    report reads the stored comments table.
    """
    root = out or run_dir(spark, "opinion_report_from_export")
    load_comments_from_export(spark, tables_dir, f"{root}/tables")
    comments = read_version(spark, f"{root}/tables/comments", EXPORT_ROWS_SCHEMA)
    return _report(spark, comments.select("row_key", "date_ms", "text", "lang"),
                   read_lexicon(spark, tables_dir), f"{root}/counts", start, end, tz, keyword)


# --- the feed --------------------------------------------------------------

def upsert_into(spark: SparkSession, root: str, batch: DataFrame, number: int | None = None) -> None:
    """Merge ``batch`` (feed rows) into the comments table stored at ``root``.

    The table keeps the newest version per key, so merging in any split or
    order gives the same table, merging rows again changes nothing, and an
    older version never replaces a stored newer one. Each merge writes the
    whole table anew (as version ``number``, if given): merge large batches.
    """
    rows = read_version(spark, root, FEED_SCHEMA).unionByName(batch.select(*FEED_COLUMNS))
    write_version(newest_versions(rows), root, number)


def upsert_comments(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The comments table after merging the whole feed into an empty target.

    Each call starts a fresh target under the shared folder unless ``out``
    names an existing one to merge into.
    """
    root = out or run_dir(spark, "upsert_comments")
    upsert_into(spark, root, read_table(spark, tables_dir, "blog_comments"))
    return read_version(spark, root, FEED_SCHEMA)


STATE_SCHEMA = "row_key string, version bigint, orientation string"


def incremental_run(spark: SparkSession, rows: DataFrame, lexicon: DataFrame, root: str,
                    upto: int | None = None, start: str = REPORT_START, end: str = REPORT_END,
                    tz: str = REPORT_TZ, keyword: str = REPORT_KEYWORD) -> None:
    """One run of the incremental report over feed ``rows``.

    Reads only rows whose version exceeds the stored high-water mark (and is
    at most ``upto``, when given). The state at ``<root>/state`` has one row
    per comment, ``(row_key, version, orientation)``, with a null orientation
    when the comment is not selected; each batch key's newest version replaces
    the key's row. The state's version number is the new mark, so both are
    stored in one step and a run that stopped before it is simply done again.
    The counts file at ``<root>/report`` is the state counted by label.
    """
    state = f"{root}/state"
    stored = newest_version(spark, state)
    if stored:
        rows = rows.where(F.col("version") > stored[0])
    if upto is not None:
        rows = rows.where(F.col("version") <= upto)
    mark = rows.agg(F.max("version")).first()[0]
    if mark is not None:
        lo, hi = window_bounds(start, end, tz)
        newest = newest_versions(rows.select(*SCORING_COLUMNS))
        scored = labelled(newest.where(selection(lo, hi, keyword)), lexicon).select("row_key", "orientation")
        fresh = newest.select("row_key", "version").join(scored, "row_key", "left")
        write_version(newest_versions(read_version(spark, state, STATE_SCHEMA).unionByName(fresh)), state, mark)
    kept = read_version(spark, state, STATE_SCHEMA).where(F.col("orientation").isNotNull())
    write_counts(count_orientations(kept), f"{root}/report")


def incremental_opinion_report(spark: SparkSession, tables_dir: str, out: str | None = None,
                               runs: int = 3) -> DataFrame:
    """Keep the report's counts current run after run; returns the final counts file.

    To show the job at work on one stored table, the feed is consumed in
    ``runs`` runs cut at approximate version quantiles, as if the rows had
    arrived over time. Each run writes the counts file as the opinion report does.
    """
    root = out or run_dir(spark, "incremental_opinion_report")
    rows = feed(spark, tables_dir)
    lexicon = prepare_lexicon(read_lexicon(spark, tables_dir))
    cuts = rows.approxQuantile("version", [i / runs for i in range(1, runs)], 0.01) if runs > 1 else []
    for cut in [int(c) for c in cuts] + [None]:
        incremental_run(spark, rows, lexicon, root, upto=cut)
    return read_counts(spark, f"{root}/report")


def scored_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comment with score, orientation and UTC posting ``day``."""
    comments = newest_versions(feed(spark, tables_dir))
    lab = labelled(comments, read_lexicon(spark, tables_dir))
    return lab.select("row_key", "date_ms", "text", "lang", "score", "orientation",
                      utc_day("date_ms").alias("day"))


def write_scored_comments_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Replace the scored-comments table at ``out`` (partitioned by day) and read it back."""
    path = out or run_dir(spark, "scored_comments")
    write_scored_comments(scored_comments(spark, tables_dir), path)
    return (spark.read.parquet(path)
            .select("row_key", "date_ms", "text", "lang", "score", "orientation",
                    F.col("day").cast("date").alias("day")))
