"""Event instants and local clock hours.

Events carry their instant as epoch milliseconds inside the row key. Local
hours are computed with integer arithmetic on a fixed UTC offset (the
network's zone has no daylight saving), so results never depend on the
session or machine time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_HOURS = 24

#: Default offset of local time from UTC, in minutes (UTC+8).
DEFAULT_OFFSET_MINUTES = 480


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def key_instant_ms(row_key: Column | str) -> Column:
    """Epoch milliseconds stored in the second '-' segment of a salted row
    key (``hbaseNN-<ms>-<seq>``); null when that segment is not a number."""
    return F.split_part(_c(row_key), F.lit("-"), F.lit(2)).try_cast("bigint")


def hour_index(epoch_ms: Column | str, offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> Column:
    """Number of whole local hours since the local epoch: the grouping key
    of an hour. Consecutive hours have consecutive indexes."""
    shifted = _c(epoch_ms) + F.lit(offset_minutes * 60_000)
    return F.floor(shifted / F.lit(HOUR_MS)).cast("long")


def date_label(hour_idx: Column | str) -> Column:
    """``yyyy-MM-dd`` local date of an hour index."""
    day = F.floor(_c(hour_idx) / F.lit(DAY_HOURS)).cast("int")
    return F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd")


def hour_label(hour_idx: Column | str) -> Column:
    """Local hour of an hour index as unpadded text, '0'..'23'."""
    return F.pmod(_c(hour_idx), F.lit(DAY_HOURS)).cast("string")


def hour_end_ms(hour_idx: Column | str, offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> Column:
    """Epoch milliseconds at which a local hour ends (exclusive)."""
    return (_c(hour_idx) + F.lit(1)) * F.lit(HOUR_MS) - F.lit(offset_minutes * 60_000)


def parse_instant_ms(as_of: str | datetime) -> int:
    """Epoch milliseconds of an ISO-8601 instant (``Z`` or an offset)."""
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return int(as_of.timestamp() * 1000)


def last_full_hour(as_of: str | datetime,
                   offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> tuple[int, int, str, str]:
    """The last complete local clock hour before ``as_of``.

    Returns ``(start_ms, end_ms, date_id, hour_id)``: epoch bounds (start
    inclusive, end exclusive) and the hour's local labels.
    """
    offset_ms = offset_minutes * 60_000
    now = parse_instant_ms(as_of)
    idx = (now + offset_ms) // HOUR_MS - 1
    start = idx * HOUR_MS - offset_ms
    day = datetime.fromtimestamp(idx // DAY_HOURS * 86_400, tz=timezone.utc)
    return start, start + HOUR_MS, day.strftime("%Y-%m-%d"), str(idx % DAY_HOURS)
