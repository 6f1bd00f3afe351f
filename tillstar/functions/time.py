"""Time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_number_sql(timestamp_col: str, period: timedelta) -> str:
    """Return SQL for the number of whole periods from the Unix epoch to ``timestamp_col``."""
    micros = f"unix_micros({timestamp_col})"
    return f"({micros} - pmod({micros}, {to_microseconds(period)})) div {to_microseconds(period)}"


def period_number(timestamp_col: str, period: timedelta) -> Column:
    return F.expr(period_number_sql(timestamp_col, period))


def utc_date(timestamp_col: str) -> Column:
    return F.date_from_unix_date(period_number(timestamp_col, DAY).cast("int"))
