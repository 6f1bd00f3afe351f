"""Helpers for comparing query results regardless of row order."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillstar.definitions import get_shared_relations, get_sql_definition
from tillstar.schema import SCHEMAS

Result = DataFrame | pa.Table | Iterable[Sequence]


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with views for the source tables and shared SQL relations."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
    for name, sql in get_shared_relations().items():
        connection.execute(f"CREATE VIEW {name} AS {sql}")
    return connection


def query(source_dir: str, sql: str, **views: DataFrame) -> list[tuple]:
    """Run ``sql`` in DuckDB with the given DataFrames registered as views and return its rows."""
    with connect_duckdb(source_dir) as connection:
        for name, df in views.items():
            connection.register(name, df.toArrow())
        return collect_rows(connection.sql(sql).to_arrow_table())


def run_reference_sql(job, source_dir: str) -> pa.Table:
    with connect_duckdb(source_dir) as connection:
        return connection.sql(get_sql_definition(job)).to_arrow_table()


def collect_rows(result: Result) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*[column.to_pylist() for column in result.columns]))
    return [tuple(row) for row in result]


def assert_same_rows(actual: Result, expected: Result) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-14)
        return left == right

    actual = sorted(collect_rows(actual), key=sort_key)
    expected = sorted(collect_rows(expected), key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected):
        assert all(
            values_match(*pair) for pair in zip(left, right, strict=True)
        ), f"{left} is not {right}"


def assert_matches_reference_sql(
    job, spark: SparkSession, source_dir: str, **options: object
) -> None:
    actual = job(spark, source_dir, **options)
    expected = run_reference_sql(job, source_dir)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame written to Parquet inside the block."""

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    plans = []
    original_parquet = DataFrameWriter.parquet
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", parquet_spy)
        yield plans


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
