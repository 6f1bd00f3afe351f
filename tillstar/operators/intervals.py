"""Sessionization: grouping events into sessions by a maximum inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import sums
from tillstar.functions.time import to_microseconds, period_number


def merge_sessions(
    intervals_df: DataFrame, key: str, gap: timedelta, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals that are at most ``gap`` apart, summing their ``sum_cols``.

    An interval has a ``session_start`` and a ``session_end`` and represents a single event or an
    existing session. Intervals that start in the same time bucket of length ``gap`` always share a
    session and are pre-aggregated before the shuffle, so even a hot key has only one row per bucket
    to sort.
    """
    aggregations = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *sums(*sum_cols),
    ]
    key_window = Window.partitionBy(key).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("session_start") - F.unix_micros(max_previous_end)
    return (
        intervals_df.groupBy(key, period_number("session_start", gap).alias("_period"))
        .agg(*aggregations)
        .withColumn("_breaks", idle_micros > to_microseconds(gap))
        .withColumn("_session", F.count_if("_breaks").over(key_window))
        .groupBy(key, "_session")
        .agg(*aggregations)
        .drop("_session")
    )
