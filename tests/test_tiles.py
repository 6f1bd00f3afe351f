"""Test materializing the wide table when dimensions are too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support.compare import query
from tillstar import loading
from tillstar.loading.views import WIDE_TABLE
from tillstar.sources import open_tables
from tillstar.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_duplicate_purchases_are_split_across_tiles(
    spark, null_shop, location, monkeypatch
):
    monkeypatch.setattr("tillstar.operators.tiles.ROWS_PER_TILE", 1000)
    tables = dict(open_tables(spark, null_shop))
    warehouse = Warehouse(spark, location)
    duplicates_df = (
        tables["fact_sales"].limit(1).crossJoin(spark.range(4000)).drop("id")
    )
    tables["fact_sales"] = warehouse.save("copies", duplicates_df)
    loading.materialize_star(spark, tables, location)
    warehouse.refresh()
    rows_per_file_df = warehouse[WIDE_TABLE].groupBy(F.input_file_name()).count()
    row_counts = [row_count for _, row_count in rows_per_file_df.collect()]
    assert sum(row_counts) == 4000 and max(row_counts) < 2000
