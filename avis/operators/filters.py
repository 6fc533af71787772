"""Comment selection: presence, date window and keyword.

Each filter has a predicate form (a Column) and a DataFrame form; the
predicates compose into one ``where`` so that Catalyst can push the
comparisons on ``date_ms`` down to the Parquet scan.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that make a keyword a regular expression rather than a literal.
REGEX_META = re.compile(r"[\\^$.|?*+()\[\]{}]")


def present(date_col: str = "date_ms", text_col: str = "text") -> Column:
    """Both a posting date and a text (an empty text is present)."""
    return F.col(date_col).isNotNull() & F.col(text_col).isNotNull()


def in_window(lo: int | Column, hi: int | Column, date_col: str = "date_ms") -> Column:
    """``lo <= date <= hi`` as numbers; a null date is outside (the predicate is null).

    Plain comparisons on the stored column, so the range reaches the Parquet
    scan as pushed filters (row groups outside it are skipped).
    """
    d = F.col(date_col)
    return (d >= lo) & (d <= hi)


def matches_keyword(keyword: str | Column, text_col: str = "text") -> Column:
    """Text contains a match of ``keyword`` anywhere, case-sensitively.

    The keyword is a regular expression searched across line ends; a null
    text gives a null (not kept) predicate. A keyword without metacharacters is compared as a plain substring, which needs no
    regex engine and is pushed to the scan; a pattern is searched with
    ``(?s)`` (dot matches line ends) and no leading or trailing ``.*``.
    """
    t = F.col(text_col)
    if isinstance(keyword, str):
        return t.contains(keyword) if not REGEX_META.search(keyword) else t.rlike("(?s)" + keyword)
    return t.rlike(F.concat(F.lit("(?s)"), keyword))


def filter_present(df: DataFrame, date_col: str = "date_ms", text_col: str = "text") -> DataFrame:
    return df.where(present(date_col, text_col))


def filter_date_range(df: DataFrame, lo: int, hi: int, date_col: str = "date_ms") -> DataFrame:
    return df.where(in_window(lo, hi, date_col))


def filter_keyword(df: DataFrame, keyword: str, text_col: str = "text") -> DataFrame:
    return df.where(matches_keyword(keyword, text_col))


def selection(lo: int, hi: int, keyword: str) -> Column:
    """All three filters at once: present, in the window and matching."""
    return present() & in_window(lo, hi) & matches_keyword(keyword)


def select_comments(df: DataFrame, lo: int, hi: int, keyword: str) -> DataFrame:
    return df.where(selection(lo, hi, keyword))
