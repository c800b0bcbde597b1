"""Conversions from epoch milliseconds to UTC timestamps and calendar fields.

All functions use ``TIMESTAMP_NTZ`` values and dates, so results are independent of the session time zone.
Each function takes a column name or a SQL expression.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# English day names, starting with Monday.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
WEEKEND = ("Saturday", "Sunday")


def to_epoch_seconds(millis: str) -> Column:
    """Convert epoch milliseconds to seconds, truncating toward zero."""
    return F.expr(f"({millis}) div {SECOND_MS}")


def from_seconds(seconds: str) -> Column:
    return F.expr(f"timestampadd(SECOND, {seconds}, {EPOCH})")


def from_millis(millis: str) -> Column:
    return F.expr(f"timestampadd(MILLISECOND, {millis}, {EPOCH})")


def to_millis(timestamp: str) -> Column:
    """Convert to epoch milliseconds. Uses subtraction because ``timestampdiff`` depends on the session time zone."""
    return F.expr(f"({timestamp} - {EPOCH}) div INTERVAL '0.001' SECOND")


def truncate_to_second(millis: str) -> Column:
    """Return the timestamp truncated to the second, the grain of the fact table and the time dimension."""
    return from_seconds(f"({millis}) div {SECOND_MS}")


def truncate_to_hour(millis: str) -> Column:
    """Return the timestamp truncated to the hour."""
    return from_millis(f"({millis}) - pmod({millis}, {HOUR_MS})")


def to_epoch_day(millis: str) -> Column:
    """Return the number of days since 1970-01-01."""
    return F.expr(f"CAST((({millis}) - pmod({millis}, {DAY_MS})) div {DAY_MS} AS INT)")


def millis_to_date(millis: str) -> Column:
    return F.date_from_unix_date(to_epoch_day(millis))


def truncate_to_week(millis: str) -> Column:
    """Return the date of the Monday that starts the week."""
    return F.trunc(millis_to_date(millis), "week")


def weekday_name(timestamp: str) -> Column:
    """Return the English day name of a timestamp or date."""
    names = ", ".join(f"'{name}'" for name in WEEKDAYS)
    return F.expr(f"get(array({names}), weekday(CAST({timestamp} AS DATE)))")


def calendar_fields(timestamp: str) -> dict[str, Column]:
    """Extract the hour, day of month, ISO week, month and calendar year."""
    return {
        "hour": F.expr(f"hour({timestamp})"),
        "day": F.expr(f"dayofmonth({timestamp})"),
        "week": F.expr(f"weekofyear({timestamp})"),
        "month": F.expr(f"month({timestamp})"),
        "year": F.expr(f"year({timestamp})"),
    }


def date_to_millis(day: date) -> int:
    """Return the epoch milliseconds at the start of a UTC date."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def build_day_filter(millis: str, epoch_days: Iterable[int]) -> Column:
    """Build a filter for the given epoch days, expressed as ranges to allow Parquet predicate pushdown."""
    ranges = []
    for _, group in groupby(
        enumerate(sorted(epoch_days)), key=lambda entry: entry[1] - entry[0]
    ):
        range_days = [day for _, day in group]
        ranges.append(
            f"({millis} >= {range_days[0] * DAY_MS} AND {millis} < {(range_days[-1] + 1) * DAY_MS})"
        )
    return F.expr(" OR ".join(ranges) or "false")
