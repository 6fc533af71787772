"""Small input builders shared by the tests."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession

COMMENTS_SCHEMA = "row_key string, version bigint, date_ms bigint, text string, lang string"

# A small lexicon in the six dictionary layouts, made up for the tests.
# Lines end in CR like the stored dictionaries, except the last line of the
# emoticon files; one negation line uses ':' as its separator.
TEST_DICTIONARIES = {
    "emoticons-positive.txt": ["=]", "x=]", "o=]", "\\o/", "d(^_^)b"],
    "emoticons-negative.txt": ["=[", "v_v", "D="],
    "intensifiers-fr.csv": ["très incr", "vraiment incr", "énormément incr"],
    "diminishers-fr.csv": ["moins decre", "peu decre"],
    "negation-fr.csv": ["negation;type", "ne;negationAV", "n;negationAV", "ni:negationAV",
                        "pas;negationAP", "plus;negationAP", "point;negationAP", "personne;negationAP"],
    "polarity-fr.csv": ["term;polarity", "bon;1", "bonne;1", "bien;1", "beau;1", "aime;1",
                        "super;1", "ravi;1", "mauvais;-1", "mal;-1", "nul;-1", "triste;-1",
                        "horrible;-1", "fade;-1"],
}


def dictionary_lines(spark: SparkSession, files: dict[str, list[str]] = TEST_DICTIONARIES) -> DataFrame:
    rows = []
    for name, lines in files.items():
        last = len(lines)
        for i, line in enumerate(lines, start=1):
            keep_cr = not (name.startswith("emoticons") and i == last)
            rows.append((name, i, line + ("\r" if keep_cr else "")))
    return spark.createDataFrame(rows, "file string, line_no int, line string")


def comments(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """``row_key, version, date_ms, text, lang`` rows; a 4-tuple gets version 1."""
    full = [r if len(r) == 5 else (r[0], 1, *r[1:]) for r in rows]
    return spark.createDataFrame(full, COMMENTS_SCHEMA)


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows: Iterable[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, expected: Iterable[tuple]):
    got = normalized(spark_rows(df))
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
