"""Expose the star view as a query plan, a stored definition or a wide table partitioned by month."""

from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.loading.ingest import get_star_tables
from tillstar.operators.joins import Salting
from tillstar.plans.shop import SHOP_STAR, STAR_VIEW
from tillstar.schema import MONEY_TOTAL
from tillstar.sources import ParquetFolder, Source, Tables, open_tables
from tillstar.warehouse import SqlView, Transaction, Warehouse, open_warehouse
from tillstar.warehouse.inspection import PREVIEW_ROWS, describe_schema, sql_names
from tillstar.warehouse.partitioning import BY_MONTH, Partition, repartition_for_write

WIDE_TABLE = "sales_wide"

REVENUE_BY_COUNTRY = SqlView("""
    SELECT country, count(*) AS purchases, sum(revenue) AS total_revenue
    FROM {fact_with_dim}
    GROUP BY country
    """)

UNITS_BY_CATEGORY_SQL = """
    SELECT category, CAST(sum(quantity) AS BIGINT) AS units
    FROM sales
    GROUP BY category
"""


def define_star_view(tables: Tables, warehouse: Warehouse) -> None:
    """Store the view's definition so that later sessions can use it.

    Parquet tables are attached in place as external tables. Sources that a later session could not
    reopen, such as DataFrames or a password-protected database, are copied.
    """
    star_tables = get_star_tables(warehouse.spark, tables)
    with warehouse.transaction() as txn:
        if isinstance(tables, ParquetFolder):
            for name, df in star_tables.items():
                txn.attach(name, tables.path(name), df.schema)
        elif not (
            isinstance(tables, Warehouse) and tables.location == warehouse.location
        ):
            txn.replace_all(star_tables)
        txn.define_view(STAR_VIEW, SHOP_STAR)


def star_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return purchases joined to all seven dimensions (29 columns) without storing anything."""
    return SHOP_STAR.view(open_tables(spark, source))


def star_view(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Create or replace the stored star view and return its rows.

    The joins are planned for a full scan. To filter rows or prune columns, query the stored view.
    """
    warehouse = open_warehouse(spark, location)
    define_star_view(open_tables(spark, source), warehouse)
    return warehouse.definition(STAR_VIEW).view(warehouse, read_whole=True)


def preview_rows(
    spark: SparkSession,
    source: Source,
    rows: int = PREVIEW_ROWS,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return a few star view rows: the first by the fact columns ``order_by``, else arbitrary."""
    return SHOP_STAR.preview(open_tables(spark, source), rows, order_by)


def describe_columns(spark: SparkSession, source: Source) -> DataFrame:
    """List the view's columns and types in order. See ``star_column_profile`` for null counts."""
    return describe_schema(spark, SHOP_STAR.schema(open_tables(spark, source)))


def create_view(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    name: str = "revenue_by_country",
    view: SqlView = REVENUE_BY_COUNTRY,
) -> DataFrame:
    """Store a user-defined SQL view on top of the star view and return its rows."""
    warehouse = open_warehouse(spark, location)
    define_star_view(open_tables(spark, source), warehouse)
    with warehouse.transaction() as txn:
        txn.define_view(name, view)
    return warehouse[name]


def query_star(
    spark: SparkSession, source: Source, sql: str = UNITS_BY_CATEGORY_SQL
) -> DataFrame:
    """Run a SQL query with the star view registered as ``sales`` for this query only."""
    with sql_names(spark, {"sales": star_rows(spark, source)}):
        return spark.sql(sql)


def store_wide_table(
    tables: Tables, txn: Transaction, months: Collection[Partition] | None = None
) -> None:
    """Write the star view to the wide table, partitioned by month.

    If the table already exists, ``months`` limits the overwrite to those (year, month) partitions.
    """
    if months is None or not txn.definition(WIDE_TABLE):
        with _partition_by_month(tables, F.lit(True)) as df:
            txn.replace(WIDE_TABLE, df, BY_MONTH, shuffle=False)
    elif months:
        month_literals = [
            F.array(*[F.lit(part).cast("int") for part in month]) for month in months
        ]
        with _partition_by_month(tables, F.array(*BY_MONTH).isin(month_literals)) as df:
            txn.replace_partitions(
                WIDE_TABLE, set(map(tuple, months)), df, shuffle=False
            )


def _partition_by_month(
    tables: Tables, month_filter: Column
) -> AbstractContextManager[DataFrame]:
    """Filter the view by ``month_filter`` and repartition it into few, full-size files per month."""
    if SHOP_STAR.large_dimensions(tables):
        return SHOP_STAR.tiled_view(tables, list(BY_MONTH), month_filter)
    salting = Salting.for_rows(tables[SHOP_STAR.fact], ["fact_id"])
    return nullcontext(
        repartition_for_write(
            SHOP_STAR.view(tables).filter(month_filter), BY_MONTH, salting
        )
    )


def materialize_star(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    months: Collection[Partition] | None = None,
) -> DataFrame:
    """Materialize the star view so a period can be read without joins, and summarise each month."""
    warehouse = open_warehouse(spark, location)
    with warehouse.transaction() as txn:
        store_wide_table(open_tables(spark, source), txn, months)
    return (
        warehouse[WIDE_TABLE]
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("fact_id").alias("fact_count"),
            F.sum("revenue").cast(MONEY_TOTAL).alias("total_revenue"),
        )
    )
