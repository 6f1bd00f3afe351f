"""Helpers to union, unpivot, replicate and label rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.session import get_shuffle_partitions

_COPIES_PER_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so no Python worker has to start."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def stack(values: Mapping[str, Column], name_column: str, value_column: str) -> Column:
    """Return a generator column that unpivots ``values`` into one (name, value) row per entry."""
    entries = [
        F.struct(F.lit(name).alias(name_column), value.alias(value_column))
        for name, value in values.items()
    ]
    return F.inline(F.array(*entries))


def roll_up(levels: Mapping[str, Sequence[str]], name_column: str) -> Column:
    """Return a generator column with one row per named level, nulling columns not in that level."""
    columns = dict.fromkeys(
        column for level_columns in levels.values() for column in level_columns
    )
    entries = [
        F.struct(
            F.lit(name).alias(name_column),
            *[
                F.expr(column if column in level_columns else f"NULL AS {column}")
                for column in columns
            ],
        )
        for name, level_columns in levels.items()
    ]
    return F.inline(F.array(*entries))


def repeat_rows(df: DataFrame, count_column: str, index_column: str) -> DataFrame:
    """Replicate each row by its positive ``count_column`` value, numbering the copies from 1.

    Rows with very high counts are first split into chunks and repartitioned; other rows are not
    shuffled. ``df`` is read twice.
    """
    chunk_size = _COPIES_PER_CHUNK
    low_count_df = df.where(f"{count_column} <= {chunk_size}").withColumn(
        "_first", F.lit(1).cast("long")
    )
    high_count_df = (
        df.where(f"{count_column} > {chunk_size}")
        .withColumn(
            "_block",
            F.expr(
                f"explode(sequence(1L, {count_column}, {chunk_size * chunk_size}L))"
            ),
        )
        .withColumn(
            "_first",
            F.expr(
                _explode_range_sql(
                    "_block", chunk_size * chunk_size, count_column, chunk_size
                )
            ),
        )
        .drop("_block")
        .repartition(get_shuffle_partitions(df.sparkSession), "_first", *df.columns)
    )
    copy_index = F.expr(_explode_range_sql("_first", chunk_size, count_column, 1))
    return (
        low_count_df.unionByName(high_count_df)
        .withColumn(index_column, copy_index)
        .drop("_first")
    )


def _explode_range_sql(start: str, length: int, end: str, step: int) -> str:
    return f"explode(sequence({start}, least({start} + {length - 1}, {end}), {step}L))"


def fill_null_group(report: DataFrame, column: str, label: str) -> DataFrame:
    """Fill a report's null group key with ``label``, flagging it to tell it from a real value."""
    other_columns = [name for name in report.columns if name != column]
    return report.select(
        F.coalesce(column, F.lit(label)).alias(column),
        F.col(column).isNull().alias("is_filled"),
        *other_columns,
    )
