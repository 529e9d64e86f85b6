"""Date ranges, reporting periods and the date layouts the screens use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import col_, strip_ws

# Display layouts: day-first with minutes, day-first, ISO.
DAY_FIRST_MINUTES = "dd-MM-yyyy HH:mm"
DAY_FIRST = "dd-MM-yyyy"
ISO_DATE = "yyyy-MM-dd"


def as_date(value: str | dt.date | None) -> dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ntz(value) -> Column:
    """A wall-clock timestamp literal, independent of the session time zone."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def filter_day_range(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Keep rows whose calendar day lies in [start, end], both inclusive.

    An empty bound is ignored. Bounds are applied to the raw column, so a
    timestamp filter stays a pushed-down range on the scan: ``col >= start``
    and ``col < end + 1 day``.
    """
    s, e = as_date(start), as_date(end)
    c = F.col(column)
    is_ts = dict(df.dtypes)[column].startswith("timestamp")
    if s is not None:
        df = df.where(c >= (ntz(s) if is_ts else F.lit(s)))
    if e is not None:
        if is_ts:
            df = df.where(c < ntz(e + dt.timedelta(days=1)))
        else:
            df = df.where(c <= F.lit(e))
    return df


def month_bounds(as_of) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month holding ``as_of``."""
    d = as_date(as_of)
    first = d.replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    return first, nxt - dt.timedelta(days=1)


def reporting_period_columns(day: Column) -> list[Column]:
    """Month start and end, and the default chart range ending on ``day``."""
    return [
        F.trunc(day, "MM").alias("month_start"),
        F.last_day(day).alias("month_end"),
        F.add_months(day, -1).alias("chart_start"),
        day.alias("chart_end"),
    ]


def parse_transfer_date(c: Column | str, day_first: bool = False) -> Column:
    """Read a typed date: ISO (time allowed), else month first, else day first.

    Day-first layouts are tried only when the first number exceeds 12, so an
    ambiguous '03-08-2025' is 8 March. With ``day_first`` the two swap roles and
    it is 3 August.
    """
    s = strip_ws(c)
    iso = F.when(
        s.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$"),
        F.try_to_date(F.regexp_extract(s, r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})", 1), "yyyy-M-d"),
    )

    def read(first: str, second: str) -> Column:
        return F.coalesce(
            *(
                F.when(s.rlike(f"^[0-9]{{1,2}}{mark}[0-9]{{1,2}}{mark}[0-9]{{4}}$"), F.try_to_date(s, f"{first}{mark}{second}{mark}yyyy"))
                for mark in "-/"
            )
        )

    preferred, other = (read("d", "M"), read("M", "d")) if day_first else (read("M", "d"), read("d", "M"))
    month_place = 2 if day_first else 1
    no_month = F.regexp_extract(s, r"^([0-9]{1,2})[-/]([0-9]{1,2})[-/]", month_place).try_cast("int") > 12
    return F.coalesce(iso, preferred, F.when(no_month, other))


def parse_iso_date(c: Column | str) -> Column:
    """A strict yyyy-MM-dd date; NULL when unreadable."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, ISO_DATE))


def epoch_seconds_utc(c: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock time read as UTC."""
    return F.timestamp_diff("SECOND", ntz(dt.datetime(1970, 1, 1)), col_(c))
