"""Stored tables: merging laws, incremental runs with a stop, cells and the text export."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from avis.operators.counts import count_orientations
from avis.operators.filters import selection
from avis.operators.sinks import read_counts
from avis.plans import loading
from avis.plans.opinion import feed, labelled
from avis.plans.params import window_bounds
from avis.sources import cells as cell_store
from avis.sources import export as text_export
from avis.sources.lexicon import read_lexicon
from avis.sources.tables import newest_versions
from avis.sources.versions import newest_version, read_version, write_version
from helpers import normalized, spark_rows


def test_merge_in_any_split_and_order_equals_whole(spark, sf0001, scratch):
    rows = spark.read.parquet(os.path.join(sf0001, "blog_comments.parquet"))
    whole = normalized(spark_rows(newest_versions(rows)))
    bucket = F.pmod(F.xxhash64("row_key", "version"), F.lit(3))
    root = os.path.join(scratch, "target")
    for b in (2, 0, 1):
        loading.upsert_into(spark, root, rows.where(bucket == b))
    merged = read_version(spark, root, loading.FEED_SCHEMA)
    assert normalized(spark_rows(merged)) == whole
    # Merging the same rows again changes nothing.
    loading.upsert_into(spark, root, rows)
    assert normalized(spark_rows(read_version(spark, root, loading.FEED_SCHEMA))) == whole


def test_older_version_never_replaces(spark, scratch):
    schema = loading.FEED_SCHEMA
    new = spark.createDataFrame([("k", 5, 1, "new", "fr", None, 1, None, None)], schema)
    old = spark.createDataFrame([("k", 3, 1, "old", "fr", None, 1, None, None)], schema)
    root = os.path.join(scratch, "t")
    loading.upsert_into(spark, root, new)
    loading.upsert_into(spark, root, old)
    assert [r.text for r in read_version(spark, root, schema).collect()] == ["new"]


def test_unfinished_version_is_ignored(spark, scratch):
    root = os.path.join(scratch, "s")
    assert newest_version(spark, root) is None and read_version(spark, root, "x int").count() == 0
    write_version(spark.createDataFrame([(1,)], "x int"), root, 8)
    # A run that wrote files but stopped before the version was complete.
    spark.createDataFrame([(2,)], "x int").write.parquet(os.path.join(root, "9-stopped"))
    os.remove(os.path.join(root, "9-stopped", "_SUCCESS"))
    assert [r.x for r in read_version(spark, root, "x int").collect()] == [1]
    write_version(read_version(spark, root, "x int").selectExpr("x + 2 AS x"), root, 10)
    assert newest_version(spark, root)[0] == 10
    assert [r.x for r in read_version(spark, root, "x int").collect()] == [3]


def test_incremental_runs_equal_the_report(spark, sf001, scratch):
    rows = feed(spark, sf001)
    lexicon = read_lexicon(spark, sf001)
    root = os.path.join(scratch, "inc")
    cuts = rows.approxQuantile("version", [0.2, 0.5, 0.8], 0.0)
    loading.incremental_run(spark, rows, lexicon, root, upto=int(cuts[0]))
    # A run stopped while it wrote its state: files are there, but not all.
    stopped = os.path.join(root, "state", f"{int(cuts[1])}-stopped")
    spark.createDataFrame([("k", 1, "positive")], loading.STATE_SCHEMA).write.parquet(stopped)
    os.remove(os.path.join(stopped, "_SUCCESS"))
    for cut in [int(c) for c in cuts[1:]] + [None]:
        loading.incremental_run(spark, rows, lexicon, root, upto=cut)
    loading.incremental_run(spark, rows, lexicon, root)  # nothing new: no change
    got = read_counts(spark, os.path.join(root, "report"))
    lo, hi = window_bounds()
    want = count_orientations(labelled(newest_versions(rows).where(selection(lo, hi, "RUE")), lexicon))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


CELLS = [
    ("c1", "Comment", "Date", 1, b"1492000000000"),
    ("c1", "Comment", "Text", 1, b"RUE old"),
    ("c1", "Comment", "Text", 2, "très new".encode()),
    ("c1", "Comment", "Lang", 1, b"fr"),
    ("c1", "Other", "Text", 9, b"RUE other"),
    ("c2", "Comment", "Date", 1, b"1492x"),
    ("c2", "Comment", "Text", 1, b"R\xffE"),
    ("c2", "Comment", "Lang", 1, b""),
    ("c3", "Other", "Text", 1, b"RUE"),
    ("c4", "Comment", "Date", 1, b"1492000000"),
    ("c4", "Comment", "Date", 1, b"1492000000"),   # an exact repeated cell
    ("c5", "Comment", "Date", 1, b"99999999999999999999"),
]


def test_cells_to_comments(spark):
    cells = spark.createDataFrame(CELLS, cell_store.CELLS_SCHEMA)
    got = {r.row_key: tuple(r)[1:] for r in cell_store.comments_from_cells(cells).collect()}
    assert got == {"c1": (1492000000000, "très new", "fr"), "c2": (None, "R�E", ""),
                   "c4": (1492000000, None, None), "c5": (None, None, None)}
    # Only c1's old version mentions the keyword, so the newest does not match.
    selected = cell_store.comments_from_cells(cells).where(selection(0, 2**62, "RUE"))
    assert selected.count() == 0


def test_bad_cells(spark):
    cells = spark.createDataFrame(CELLS, cell_store.CELLS_SCHEMA)
    got = sorted(tuple(r) for r in cell_store.bad_cells(cells).collect())
    assert got == [("c2", "Date", 1, "bad date"), ("c2", "Text", 1, "bad utf8"),
                   ("c5", "Date", 1, "bad date")]


# Made-up export rows: quotes, tabs, separators and line ends inside values.
EXPORT = [
    ("x1", " 1492000000000 ", 'il a dit "RUE"; puis\tpartit', "fr", "a.example"),
    ("x1", " 1492000000000 ", 'il a dit "RUE"; puis\tpartit', "fr", "a.example"),  # exact repeat
    ("x2", "n/a", "texte", "fr", None),
    ("x3", "1.49e12", "texte", "fr", None),
    ("x4", "", "vide, date\nsur deux lignes", " fr", None),
    (None, "1492000000000", "sans clef", "fr", None),
    ("  ", "1492000000000", "clef blanche", "fr", None),
    ("x5", "1492000000000", "un", "fr", None),
    ("x5", "1492000000001", "deux", "fr", None),
    ("x6", "2017-04-12T10:00:00", "iso", "fr", None),
]


def test_export_validation(spark):
    df = spark.createDataFrame(EXPORT, text_export.EXPORT_CSV_SCHEMA)
    got = sorted(((r.row_key or "<null>"), r.date_ms, r.reason)
                 for r in text_export.validate_export(df).collect())
    assert got == sorted([
        ("x1", 1492000000000, None), ("x2", None, "bad date"), ("x3", None, "bad date"),
        ("x4", None, None), ("<null>", 1492000000000, "missing key"),
        ("  ", 1492000000000, "missing key"), ("x5", 1492000000000, "duplicate key"),
        ("x5", 1492000000001, "duplicate key"), ("x6", None, "bad date")])


def test_export_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(EXPORT, text_export.EXPORT_CSV_SCHEMA)
    path = os.path.join(scratch, "export_csv")
    (df.coalesce(1).write.option("header", "true").option("escape", '"').option("quoteAll", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "\\N").csv(path))
    back = text_export.read_export_csv(spark, path, nullValue="\\N")
    assert normalized(spark_rows(back)) == normalized(EXPORT)


def test_cells_from_other_formats(spark, scratch):
    cells = spark.createDataFrame(CELLS, cell_store.CELLS_SCHEMA)
    for fmt in ("orc", "json"):
        path = os.path.join(scratch, f"cells_{fmt}")
        cells.write.format(fmt).save(path)
        back = cell_store.load_cells(spark, path, fmt)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, cells.collect()))
