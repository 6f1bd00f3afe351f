"""Ingest the shop's tables into a warehouse and read them back as a later session would."""

import logging
import threading

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.shop import SHOP_STAR, STAR_VIEW
from tillstar.schema import check_columns
from tillstar.scratch import generate_output_path
from tillstar.session import map_concurrently
from tillstar.sources import Source, Tables, open_tables
from tillstar.warehouse import Warehouse, open_warehouse
from tillstar.warehouse.inspection import inspect_location, relations, get_row_counts

CATALOGUE_AND_SALES_SQL = """
    WITH codes AS (
        SELECT category, product_code, max(listed) AS listed, count_if(NOT listed) AS purchases,
            sum(revenue) AS revenue
        FROM (
            SELECT category, product_code, true AS listed, NULL AS revenue FROM dim_product
            UNION ALL
            SELECT category, product_code, false, revenue FROM fact_with_dim
        )
        GROUP BY category, product_code
    )
    SELECT category,
        count(product_code) FILTER (WHERE listed) AS listed_codes,
        count(product_code) FILTER (WHERE purchases > 0) AS sold_codes,
        sum(purchases) AS purchases,
        CAST(sum(revenue) AS DECIMAL(22, 2)) AS total_revenue
    FROM codes
    GROUP BY category
"""

# Serialise jobs that share a session, so that no query resolves another warehouse's views.
_NAMING_LOCK = threading.Lock()

log = logging.getLogger(__name__)


def get_star_tables(spark: SparkSession, tables: Tables) -> dict[str, DataFrame]:
    """Return the fact and dimension tables after validating that they have the view's columns."""
    validated_dfs = map_concurrently(
        spark, lambda name: check_columns(name, tables[name]), SHOP_STAR.tables
    )
    return dict(zip(SHOP_STAR.tables, validated_dfs))


def load_star(
    tables: Tables, warehouse: Warehouse, *, with_view: bool = True
) -> Warehouse:
    """Atomically replace all eight tables and the star view, so readers never see partial loads."""
    star_tables = get_star_tables(warehouse.spark, tables)
    with warehouse.transaction() as txn:
        txn.replace_all(star_tables)
        if with_view:
            txn.define_view(STAR_VIEW, SHOP_STAR)
    return warehouse


def source_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in each of the eight source tables without copying any data."""
    return get_row_counts(
        get_star_tables(spark, open_tables(spark, source)), SHOP_STAR.tables
    )


def ingest_tables(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Copy the eight tables unchanged into the warehouse and return the stored row counts."""
    warehouse = open_warehouse(spark, location)
    load_star(open_tables(spark, source), warehouse, with_view=False)
    return get_row_counts(warehouse, SHOP_STAR.tables)


def replace_table(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    name: str = "fact_sales",
) -> DataFrame:
    """Reload one table from the source, leaving the others unchanged, and return its rows."""
    df = check_columns(name, open_tables(spark, source)[name])
    return open_warehouse(spark, location).save(name, df)


def open_or_load_warehouse(
    spark: SparkSession, source: Source, location: str | None
) -> Warehouse:
    """Open the warehouse at ``location`` read-only, loading ``source`` first if none exists."""
    writer = open_warehouse(spark.newSession(), location or generate_output_path(spark))
    if not writer.catalog.version:
        load_star(open_tables(writer.spark, source), writer)
    return Warehouse(spark, writer.location, read_only=True)


def stored_facts(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Return the stored fact table. An existing warehouse is not modified."""
    return open_or_load_warehouse(spark, source, location)[SHOP_STAR.fact]


def list_tables(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """List the warehouse's tables and views. An existing warehouse is not modified."""
    return relations(open_or_load_warehouse(spark, source, location))


def inspect_warehouse(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Log five star view rows and list every column. An existing warehouse is not modified."""
    inspection = inspect_location(
        spark, open_or_load_warehouse(spark, source, location).location
    )
    for row in inspection.preview.collect() if inspection.preview else ():
        log.info("%s: %s", STAR_VIEW, row)
    return inspection.columns


def query_warehouse(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    sql: str = CATALOGUE_AND_SALES_SQL,
) -> DataFrame:
    """Run SQL against the warehouse's tables and views. An existing warehouse is not modified.

    The tables and views stay registered in the session afterwards. The default query compares each
    category's listed products with those that were sold.
    """
    warehouse = open_or_load_warehouse(spark, source, location)
    with _NAMING_LOCK:
        warehouse.register()
        return spark.sql(sql)
