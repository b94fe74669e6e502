"""Epoch, calendar and date-key column expressions (all JVM-side, codegen friendly).

Times are UTC wall-clock ``TIMESTAMP_NTZ`` values; the session time zone must be
UTC (``starloom.session.use_utc``) when converting from epoch numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_ms(c, whole_seconds: bool = False) -> Column:
    """Epoch milliseconds to a UTC ``TIMESTAMP_NTZ``.

    ``whole_seconds`` drops the milliseconds by integer division first, as a
    seconds-based loader does.
    """
    c = _col(c)
    if whole_seconds:
        ts = F.timestamp_seconds(F.floor(c / 1000))
    else:
        ts = F.timestamp_millis(c)
    return ts.cast("timestamp_ntz")


def to_epoch_ms(c) -> Column:
    """A UTC ``TIMESTAMP_NTZ`` back to epoch milliseconds."""
    return F.unix_millis(_col(c).cast("timestamp"))


# The four weekday numberings that appear in star-schema time dimensions.
WEEKDAY_CONVENTIONS = ("monday0", "sunday0", "sunday1", "iso")


def weekday_number(c, convention: str) -> Column:
    """Weekday under one of the four numberings.

    ``monday0``: Monday = 0 .. Sunday = 6 (pandas); ``sunday0``: Sunday = 0 ..
    Saturday = 6 (SQL ``dow``); ``sunday1``: Sunday = 1 .. Saturday = 7
    (Spark ``dayofweek``); ``iso``: Monday = 1 .. Sunday = 7.
    """
    c = _col(c)
    if convention == "monday0":
        return F.weekday(c)
    if convention == "sunday0":
        return F.dayofweek(c) - 1
    if convention == "sunday1":
        return F.dayofweek(c)
    if convention == "iso":
        return F.weekday(c) + 1
    raise ValueError(f"unknown weekday convention {convention!r}; use one of {WEEKDAY_CONVENTIONS}")


def date_parts(c, weekday: str | None = None, prefix: str = "") -> list[Column]:
    """hour, day (of month), week (ISO week number), month, year (calendar), optional weekday.

    The ISO week sits beside the calendar year, so 2024-12-30 is week 1 of 2024.
    """
    c = _col(c)
    cols = [
        F.hour(c).alias(f"{prefix}hour"),
        F.dayofmonth(c).alias(f"{prefix}day"),
        F.weekofyear(c).alias(f"{prefix}week"),
        F.month(c).alias(f"{prefix}month"),
        F.year(c).alias(f"{prefix}year"),
    ]
    if weekday:
        cols.append(weekday_number(c, weekday).alias(f"{prefix}weekday"))
    return cols


def date_key(c) -> Column:
    """A date or timestamp encoded as the integer yyyymmdd."""
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def is_weekend(c) -> Column:
    """True for Saturday and Sunday."""
    return F.dayofweek(_col(c)).isin(1, 7)


def parse_time(c, fmt: str | None = None, kind: str = "timestamp") -> Column:
    """Text to DATE or TIMESTAMP_NTZ; unparsable text gives NULL."""
    c = _col(c)
    if kind == "date":
        return F.try_to_date(c, F.lit(fmt)) if fmt else F.to_date(F.try_to_timestamp(c))
    ts = F.try_to_timestamp(c, F.lit(fmt)) if fmt else F.try_to_timestamp(c)
    return ts.cast("timestamp_ntz")


def stamp_validity(df, as_of=None):
    """Set ``start_date`` and ``end_date`` to the load date; no history is kept."""
    day = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
    return df.withColumns({"start_date": day, "end_date": day})


def in_months(column: str, first: tuple[int, int], last: tuple[int, int], kind: str = "timestamp_ntz") -> Column:
    """Whether a date or time column lies in the months from ``first`` to ``last``, both (year, month).

    The column itself is compared with the two ends, so the filter reaches the
    scan and skips files and row groups outside the period.
    """
    year, month = last
    after = (year + 1, 1) if month == 12 else (year, month + 1)
    start, end = (F.lit(f"{y:04d}-{m:02d}-01").cast(kind) for y, m in (first, after))
    return (F.col(column) >= start) & (F.col(column) < end)
