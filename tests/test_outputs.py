"""Side outputs: the day-partitioned scored table and the batch reports' files."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from avis.operators.sinks import write_scored_comments
from avis.plans import loading, reports, requests
from avis.plans.opinion import opinion_report
from avis.sources.tables import read_table


def test_scored_table_partitions_by_day_and_replaces(spark, sf0001, scratch):
    path = os.path.join(scratch, "scored")
    scored = loading.scored_comments(spark, sf0001)
    write_scored_comments(scored, path)
    days = sorted(d for d in os.listdir(path) if d.startswith("day="))
    assert "day=__HIVE_DEFAULT_PARTITION__" in days
    assert len(days) > 10
    # A second write replaces every partition of the first.
    write_scored_comments(scored.where("day = DATE'2017-04-20'"), path)
    assert sorted(d for d in os.listdir(path) if d.startswith("day=")) == ["day=2017-04-20"]


def test_batch_reports_write_one_file_per_request(spark, sf001, scratch):
    root = os.path.join(scratch, "batch")
    counts = requests.batch_opinion_reports(spark, sf001, root)
    ids = {r.report_id for r in counts.collect()}
    requested = {r.report_id for r in read_table(spark, sf001, "report_requests").collect()}
    rejected = {(r.report_id, r.reason) for r in spark.read.parquet(os.path.join(root, "rejected")).collect()}
    assert rejected == {(8, "bad start"), (12, "missing keyword")}
    folders = {int(d.split("=")[1]) for d in os.listdir(os.path.join(root, "counts")) if d.startswith("report_id=")}
    assert folders == requested - {8, 12}
    for rid in folders:
        folder = os.path.join(root, "counts", f"report_id={rid}")
        parts = [f for f in os.listdir(folder) if f.startswith("part-")]
        assert len(parts) == 1
        assert (os.path.getsize(os.path.join(folder, parts[0])) > 0) == (rid in ids)
    assert 9 in folders - ids   # its start is after its end: accepted, selects nothing
    # Request 1 is the standard report.
    standard = sorted((r.orientation, r.n) for r in opinion_report(spark, sf001).collect())
    assert sorted((r.orientation, r.n) for r in counts.collect() if r.report_id == 1) == standard


FEED = "row_key string, version long, date_ms long, text string, lang string"


def write_tables(spark, folder, source, comments, **tables):
    """Made-up comments, and the lexicon of ``source``, as a folder of tables."""
    tables |= {"blog_comments": spark.createDataFrame(comments, FEED),
               "lexicon_lines": read_table(spark, source, "lexicon_lines")}
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_bad_pattern_rejects_only_its_own_request(spark, sf0001, scratch):
    day = ("2017/04/10 00:00:00", "2017/04/11 00:00:00", "UTC")
    asked = spark.createDataFrame([(1, "RUE(", *day), (2, "nowhere", *day)],
                                  "report_id long, keyword string, start_text string, end_text string, tz string")
    write_tables(spark, scratch, sf0001, [("a", 1, 1491800000000, "RUE", "fr")], report_requests=asked)
    root = os.path.join(scratch, "out")
    assert requests.batch_opinion_reports(spark, scratch, root).collect() == []
    assert [tuple(r) for r in spark.read.parquet(f"{root}/rejected").collect()] == [(1, "bad keyword")]
    assert os.path.isdir(f"{root}/counts/report_id=2")


def test_periods_leave_out_the_second_between_them(spark, sf0001, scratch):
    dates = (1491696000000, 1492387199000, 1492387199500, 1492387200000, 1492991999000, 1492991999001)
    write_tables(spark, scratch, sf0001, [(str(d), 1, d, "RUE", "en") for d in dates])
    assert [tuple(r) for r in reports.compare_periods(spark, scratch).collect()] == [("neutral", 2, 2, 0)]


def test_next_job_sees_changed_dictionaries(spark, sf0001, scratch):
    write_tables(spark, scratch, sf0001, [("a", 1, 1491800000000, "RUE bizardou", "fr")])
    path = os.path.join(scratch, "lexicon_lines.parquet")

    def labels() -> list[str]:
        return [r.orientation for r in opinion_report(spark, scratch).collect()]

    assert labels() == ["neutral"]
    (part,) = [f for f in os.listdir(path) if f.startswith("part-") and f.endswith(".parquet")]
    lines = pq.read_table(os.path.join(path, part))
    row = pa.table({"file": ["polarity-fr.csv"], "line_no": [999_999], "line": ["bizardou;1"]}, lines.schema)
    # Another program changes the file behind Spark's back.
    os.unlink(os.path.join(path, f".{part}.crc"))
    pq.write_table(pa.concat_tables([lines, row]), os.path.join(path, part))
    spark.catalog.refreshByPath(path)
    assert labels() == ["positive"]
