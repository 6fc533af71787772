"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions only, so it stays inside whole-stage code generation and never
crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a language code is trimmed of at both
# ends (control characters and the space), matching a classic string trim.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# A strict signed 64-bit integer literal: optional minus, ASCII digits only.
STRICT_INTEGER = r"\A-?[0-9]+\z"

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
# The first millisecond of year 1 and the last of year 9999, UTC.
FIRST_DATED_MS = -62_135_596_800_000
LAST_DATED_MS = 253_402_300_799_999

DATE_LAYOUT = "yyyy/MM/dd HH:mm:ss"

ORIENTATIONS = ("negative", "neutral", "positive")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends; keeps case and inner characters."""
    return F.btrim(col_of(c), F.lit(CONTROL_AND_SPACE))


def is_french(lang: Column | str = "lang", code: str = "fr") -> Column:
    """The language gate: the trimmed code equals ``code`` exactly (case-sensitive).

    Null or empty codes fail; the result is never null.
    """
    return F.coalesce(trim_control(lang) == F.lit(code), F.lit(False))


def strict_long(text: Column | str) -> Column:
    """Parse text as a signed 64-bit integer, or null.

    Only an optional minus followed by ASCII digits is accepted; values that
    overflow 64 bits, padding, exponents and any other layout give null.
    """
    t = col_of(text)
    return F.when(t.rlike(STRICT_INTEGER), t.try_cast("long"))


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing white space (space, tab, CR, LF, FF, VT)."""
    return F.regexp_replace(col_of(text), r"\A\s+|\s+\z", "")


def orientation(score: Column | str = "score") -> Column:
    """Sign of the score as a label; there is no threshold."""
    s = col_of(score)
    return (F.when(s > 0, F.lit("positive"))
            .when(s < 0, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def dated(ms: Column | str = "date_ms") -> Column:
    """Whether an epoch-millisecond value lies in the years 1 to 9999; never null.

    Values outside (such as nanoseconds stored by mistake) have no calendar
    date, and reports by date leave them out like missing ones.
    """
    return F.coalesce(col_of(ms).between(FIRST_DATED_MS, LAST_DATED_MS), F.lit(False))


def utc_day(ms: Column | str = "date_ms") -> Column:
    """UTC calendar date of an epoch-millisecond value, independent of the session zone.

    Null where :func:`dated` is false.
    """
    m = col_of(ms)
    return F.when(dated(m), F.date_from_unix_date(F.floor(m / F.lit(MS_PER_DAY)).try_cast("int")))


def utc_hour(ms: Column | str = "date_ms") -> Column:
    """Start of the UTC hour holding an epoch-millisecond value, as a timestamp.

    Null where :func:`dated` is false.
    """
    m = col_of(ms)
    return F.when(dated(m), F.timestamp_millis(m - F.pmod(m, F.lit(MS_PER_HOUR))))


def local_to_epoch_millis(text: Column | str, tz: Column | str,
                          layout: str = DATE_LAYOUT) -> Column:
    """Local date-time text in an IANA zone to epoch milliseconds.

    The calendar is strict (``2017/02/30`` gives null) and any other layout
    gives null. A local time skipped by a clock change moves forward by the
    gap; a repeated one takes the earlier offset.
    """
    stamped = F.concat_ws(" ", col_of(text), col_of(tz))
    return F.unix_millis(F.try_to_timestamp(stamped, F.lit(layout + " VV")))


def decode_utf8(b: Column | str) -> Column:
    """Bytes to text; each ill-formed UTF-8 subsequence becomes one U+FFFD."""
    return F.make_valid_utf8(col_of(b).cast("string"))


def count_char(text: Column | str, ch: str) -> Column:
    """Occurrences of a single character in text (0 for null text)."""
    t = F.coalesce(col_of(text), F.lit(""))
    return (F.length(t) - F.length(F.replace(t, F.lit(ch), F.lit("")))).cast("int")
