"""Build small shop tables from literal rows. Omitted columns default to null."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.schema import SCHEMAS

Rows = Iterable[Mapping[str, object]]

BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)


def create_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[table_name])
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }

    def cast_value(column: str, value: object) -> object:
        return (
            Decimal(str(value))
            if column in decimal_columns and value is not None
            else value
        )

    records = [
        {column: cast_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_table_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_source_tables(folder: Path, **tables: Rows) -> str:
    """Write every source table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_change_record(
    change_id: int, op: str, minute: float = 0, **values: object
) -> dict:
    changed_at = BASE_TIMESTAMP + timedelta(minutes=minute)
    return {"change_id": change_id, "op": op, "changed_at": changed_at, **values}
