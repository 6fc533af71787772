"""The raw cell export of the wide-column store.

Each row of a cell export is one stored version of one cell:
``row_key, family, qualifier, version, value`` with the value as raw bytes.
A comment is the set of its ``Comment`` cells; the reader of a wide-column
store sees the newest version of each cell, so every column of a comment is
the value of its newest cell.

Reducing cells to comments is one grouping on ``row_key`` whose ``max_by``
aggregates are combined map-side: a key with many cell versions (or many
exact copies) reaches the reducer as one partial row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avis.functions.columns import decode_utf8, strict_long
from avis.sources.tables import read_table

COMMENT_FAMILY = "Comment"
# The qualifiers of a comment's cells and the columns they become.
COMMENT_QUALIFIERS = {"Date": "date_value", "Text": "text_value", "Lang": "lang_value"}
CELLS_SCHEMA = "row_key string, family string, qualifier string, version bigint, value binary"


def read_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comment_cells")


def load_cells(spark: SparkSession, path: str, format: str = "parquet", **options: str) -> DataFrame:
    """A cell export in any Spark source format, with the cell schema.

    Self-describing formats (Parquet, ORC) are read as stored; others (JSON,
    CSV with base64 values, ...) are read with the declared schema.
    """
    reader = spark.read.format(format).options(**options)
    if format not in ("parquet", "orc"):
        reader = reader.schema(CELLS_SCHEMA)
    return reader.load(path).select("row_key", "family", "qualifier", "version", "value")


def scan_comments(cells: DataFrame, family: str = COMMENT_FAMILY) -> DataFrame:
    """Cells of one column family, exactly as stored (copies included).

    The family test is an equality on a plain column, so it is pushed to
    the Parquet scan.
    """
    return cells.where(F.col("family") == F.lit(family))


def latest_cells(cells: DataFrame, qualifiers: dict[str, str] | Sequence[str] = COMMENT_QUALIFIERS,
                 family: str = COMMENT_FAMILY) -> DataFrame:
    """One row per key with a cell in ``family``: the newest raw value per qualifier.

    ``qualifiers`` maps each qualifier to its output column (a plain list
    names the columns ``<qualifier>_value`` in lower case). A missing
    qualifier gives null. Values are not decoded.
    """
    if not isinstance(qualifiers, dict):
        qualifiers = {q: f"{q.lower()}_value" for q in qualifiers}
    fam = scan_comments(cells, family)
    q = F.col("qualifier")
    newest = [F.max_by(F.col("value"), F.when(q == F.lit(name), F.col("version"))).alias(out)
              for name, out in qualifiers.items()]
    return fam.groupBy("row_key").agg(*newest)


def decode_cells(latest: DataFrame) -> DataFrame:
    """``row_key, date_ms, text, lang`` from the newest raw Comment cells.

    Text and language are decoded as UTF-8 with every ill-formed subsequence
    replaced by U+FFFD; the date is the value's ASCII digits as a signed
    64-bit number, null for anything else (including empty bytes).
    """
    return latest.select(
        "row_key",
        strict_long(decode_utf8("date_value")).alias("date_ms"),
        decode_utf8("text_value").alias("text"),
        decode_utf8("lang_value").alias("lang"))


def comments_from_cells(cells: DataFrame) -> DataFrame:
    """The canonical comments (``row_key, date_ms, text, lang``) of a cell export."""
    return decode_cells(latest_cells(cells))


def bad_cells(cells: DataFrame, family: str = COMMENT_FAMILY) -> DataFrame:
    """Distinct cells whose bytes do not decode as their column's type.

    Every version is checked, not only the newest: a ``Date`` value that is
    not an optional minus and ASCII digits fitting 64 bits is a
    ``bad date``; a ``Text`` or ``Lang`` value that is not well-formed
    UTF-8 is ``bad utf8``. Cells equal in key, qualifier and version are
    copies, so a whole-row distinct (a hash aggregation) gives each once.
    """
    value = F.col("value")
    qualifier = F.col("qualifier")
    date_ok = strict_long(decode_utf8(value)).isNotNull()
    utf8_ok = F.is_valid_utf8(value.cast("string"))
    reason = (F.when((qualifier == "Date") & ~date_ok, F.lit("bad date"))
              .when(qualifier.isin("Text", "Lang") & ~utf8_ok, F.lit("bad utf8")))
    return (scan_comments(cells, family)
            .select("row_key", "qualifier", "version", reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .distinct())
