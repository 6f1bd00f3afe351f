"""Inspect tables and warehouses: relations, schemas and row counts."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.operators.reshape import create_literal_df, union_all
from tillstar.plans.shop import STAR_VIEW
from tillstar.sources import Tables
from tillstar.warehouse.store import Warehouse

PREVIEW_ROWS = 5

_RELATION_SCHEMA = "relation_name string, is_view boolean"


@dataclass(frozen=True)
class InspectionResult:
    """A warehouse summary. ``preview`` is None if its relation is missing or unreadable."""

    relations: DataFrame
    columns: DataFrame
    preview: DataFrame | None


def inspect_location(
    spark: SparkSession, location: str, preview_relation: str = STAR_VIEW
) -> InspectionResult:
    """Open the warehouse at ``location`` read-only and describe it."""
    warehouse = Warehouse(spark, location, read_only=True)
    readable_names = filter(warehouse.is_readable, warehouse)
    previews = {name: warehouse.preview(name, PREVIEW_ROWS) for name in readable_names}
    columns = [
        (name, warehouse.is_view(name), position, column)
        for name, preview_df in previews.items()
        for position, column in enumerate(preview_df.columns, start=1)
    ]
    return InspectionResult(
        relations=relations(warehouse),
        columns=create_literal_df(
            spark, columns, f"{_RELATION_SCHEMA}, position int, column_name string"
        ),
        preview=previews.get(preview_relation),
    )


def relations(warehouse: Warehouse) -> DataFrame:
    """List all tables and views using only catalog metadata."""
    relation_rows = [(name, warehouse.is_view(name)) for name in warehouse]
    return create_literal_df(warehouse.spark, relation_rows, _RELATION_SCHEMA)


def get_row_counts(tables: Tables, names: Iterable[str]) -> DataFrame:
    """Return one row per named table with its ``row_count``."""
    return union_all(
        tables[name].agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in names
    )


def describe_schema(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return each column's position, name and data type, in schema order."""
    columns = [
        (position, field.name, field.dataType.simpleString())
        for position, field in enumerate(schema, 1)
    ]
    return create_literal_df(
        spark, columns, "position int, column_name string, data_type string"
    )


@contextmanager
def sql_names(spark: SparkSession, tables: Tables) -> Iterator[None]:
    """Register ``tables`` as temp views within the block. Queries built there stay valid after it.

    A name that conflicts with an existing temp view raises an error instead of replacing the view.
    """
    registered_views = []
    try:
        for name, df in tables.items():
            df.createTempView(name)
            registered_views.append(name)
        yield
    finally:
        for name in registered_views:
            spark.catalog.dropTempView(name)
