"""Parameters of the standard opinion report and their conversion."""

from __future__ import annotations

from datetime import date, datetime
from zoneinfo import ZoneInfo

from avis.functions.columns import DATE_LAYOUT

# The standard report: comments mentioning RUE posted from 9 to 23 April
# 2017, both days included, read in UTC.
REPORT_START = "2017/04/09 00:00:00"
REPORT_END = "2017/04/23 23:59:59"
REPORT_TZ = "UTC"
REPORT_KEYWORD = "RUE"
# The campaign period, which the reports over many days cover.
CAMPAIGN_START = date(2017, 3, 1)
CAMPAIGN_END = date(2017, 5, 31)

_PY_LAYOUT = DATE_LAYOUT.replace("yyyy", "%Y").replace("MM", "%m").replace("dd", "%d") \
    .replace("HH", "%H").replace("mm", "%M").replace("ss", "%S")


def epoch_millis(text: str, tz: str = REPORT_TZ) -> int:
    """A local ``yyyy/MM/dd HH:mm:ss`` date-time in zone ``tz`` as epoch ms.

    Strict: impossible dates raise. A local time skipped by a clock change
    moves forward by the gap; a repeated one takes the earlier offset (the
    same rule as the Column form used on tables of requests).
    """
    local = datetime.strptime(text, _PY_LAYOUT).replace(tzinfo=ZoneInfo(tz), fold=0)
    return int(local.timestamp() * 1000)


def window_bounds(start: str = REPORT_START, end: str = REPORT_END,
                  tz: str = REPORT_TZ) -> tuple[int, int]:
    return epoch_millis(start, tz), epoch_millis(end, tz)
