"""The all-text comment export: reading, typing and validating it.

Every column of the export is text. Typing keeps the text columns as they
are and turns the date into epoch milliseconds; validation sorts distinct
export rows into kept comments and rejected rows with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avis.functions.columns import strict_long, trim_whitespace
from avis.sources.tables import read_table

EXPORT_COLUMNS = ("row_key", "date_ms", "text", "lang", "source")
# The comments schema as it is read from an all-text CSV export.
EXPORT_CSV_SCHEMA = "row_key string, date_ms string, text string, lang string, source string"


def read_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comment_export")


def read_export_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """An all-text CSV export with a header; values may span lines.

    Leading and trailing white space inside values is kept. An empty field
    is null unless ``nullValue`` names another marker for nulls (such as
    ``\\N``), in which case empty fields stay empty strings. Multi-line files
    cannot be split, so each file is read by one task; a large export should
    come as many files.
    """
    opts = {"header": "true", "multiLine": "true", "escape": '"',
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "mode": "PERMISSIVE"}
    opts.update(options)
    return spark.read.schema(EXPORT_CSV_SCHEMA).options(**opts).csv(path)


def export_date_ms(date_text) -> F.Column:
    """The export's date text, trimmed of white space, as a signed 64-bit number, else null."""
    return strict_long(trim_whitespace(date_text))


def type_export(export: DataFrame) -> DataFrame:
    """``row_key, date_ms, text, lang`` for every export row, copies kept."""
    return export.select("row_key", export_date_ms(F.col("date_ms")).alias("date_ms"),
                         "text", "lang")


def validate_export(export: DataFrame) -> DataFrame:
    """Distinct export rows with a typed date and the reason each is rejected.

    ``reason`` is checked in order: ``missing key`` (null or blank key),
    ``bad date`` (a non-empty date that is not an integer), ``duplicate
    key`` (another distinct row has the same key); null means kept.

    Keys are counted with a grouping whose partial counts are combined
    map-side, then joined back; adaptive execution splits the join of a key
    that holds a large share of the rows.
    """
    distinct = export.select(*EXPORT_COLUMNS).dropDuplicates()
    per_key = (distinct.where(F.col("row_key").isNotNull()).groupBy("row_key")
               .agg(F.count(F.lit(1)).alias("_rows")))
    trimmed_date = trim_whitespace(F.col("date_ms"))
    typed = export_date_ms(F.col("date_ms"))
    missing_key = F.coalesce(trim_whitespace(F.col("row_key")) == F.lit(""), F.lit(True))
    bad_date = F.coalesce(trimmed_date != F.lit(""), F.lit(False)) & typed.isNull()
    reason = (F.when(missing_key, F.lit("missing key"))
              .when(bad_date, F.lit("bad date"))
              .when(F.col("_rows") > 1, F.lit("duplicate key")))
    return (distinct.join(per_key, "row_key", "left")
            .select("row_key", typed.alias("date_ms"), "text", "lang", "source",
                    reason.alias("reason")))
