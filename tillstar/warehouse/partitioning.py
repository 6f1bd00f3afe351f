"""Table partitioning schemes, so that an update rewrites only the affected partitions."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.time import period_number_sql
from tillstar.operators.joins import SALT_COLUMN, UNSALTED, Salting

Partitioning = Mapping[str, str]
"""Maps each partition column name to the SQL expression for its integer value."""

Partition = tuple[int | None, ...]

BY_MONTH: Partitioning = {"year": "year", "month": "month"}

WHOLE_TABLE: tuple[Partition] = ((),)
"""The single partition of an unpartitioned table."""

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def by_period(timestamp_col: str, interval: timedelta) -> Partitioning:
    """Return a partitioning with one partition per ``interval`` of a timestamp column."""
    return {"period": period_number_sql(timestamp_col, interval)}


def build_partition_columns(partitioning: Partitioning) -> dict[str, Column]:
    return {name: F.expr(sql) for name, sql in partitioning.items()}


def repartition_for_write(
    df: DataFrame, partitioning: Partitioning, salting: Salting = UNSALTED
) -> DataFrame:
    """Rebalance ``df`` by its partition columns to avoid writing small files.

    Spark splits skewed partitions based on compressed size. Identical rows compress too well to
    trigger a split, so pass a ``salting`` on their ID if the data may contain many of them.
    """
    if not partitioning:
        return df
    salted_df = salting.deal(df).withColumns(build_partition_columns(partitioning))
    return salted_df.hint("rebalance", *partitioning, SALT_COLUMN).select(*df.columns)


def parse_partition_values(path: str, partitioning: Partitioning) -> Partition:
    """Parse partition values from the trailing ``name=value`` segments of a Hive-style path."""
    segments = path.split("/")
    values = [
        segment.partition("=")[2]
        for segment in segments[len(segments) - len(partitioning) :]
    ]
    return tuple(
        None if value == _NULL_PARTITION_VALUE else int(value) for value in values
    )
