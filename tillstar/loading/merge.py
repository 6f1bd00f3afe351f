"""Merge the change log into the stored fact table without a full reload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.loading.tracking import TrackedTable
from tillstar.operators.changes import get_latest_changes
from tillstar.operators.joins import lookup, rows_with_ids
from tillstar.schema import DELETE, FACT_VALUE_COLUMNS, MONEY_TOTAL
from tillstar.scratch import materialize
from tillstar.sources import Source, open_tables
from tillstar.warehouse import Warehouse, open_warehouse


def get_tracked_facts(warehouse: Warehouse) -> TrackedTable:
    """Return the change-tracked fact table used by both batch and streaming merges."""
    return TrackedTable(warehouse, "fact_sales", "fact_id")


def merge_fact_changes(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Merge the change log into the stored fact table, creating it from the snapshot if missing.

    Logs from successive runs may overlap, repeat or arrive out of order.
    """
    tables = open_tables(spark, source)
    warehouse = open_warehouse(spark, location)
    if "fact_sales" not in warehouse:
        warehouse.save("fact_sales", tables["fact_sales"])
    with warehouse.transaction() as txn:
        get_tracked_facts(warehouse).merge(tables["fact_changes"], txn)
    return warehouse["fact_sales"]


def fact_snapshot_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per purchase that the change log would add, remove or change in the snapshot.

    Changes with no net effect are excluded. If an id has several stored rows, a column counts as
    changed if it differs in any of them.
    """
    tables = open_tables(spark, source)
    latest_changes_df = materialize(
        get_latest_changes(tables["fact_changes"], "fact_id").select(
            "fact_id",
            F.when(F.col("op") != DELETE, F.struct(*FACT_VALUE_COLUMNS)).alias(
                "written"
            ),
        )
    )
    # Filter by id first: far more ids than full change rows fit a broadcast, and most facts drop out.
    facts_df = tables["fact_sales"]
    affected_df = rows_with_ids(facts_df, latest_changes_df, "fact_id")
    comparison_df = (
        lookup(affected_df, latest_changes_df, "fact_id", "inner", keys_from=facts_df)
        .groupBy("fact_id")
        .agg(
            F.count("*").alias("old_rows"),
            F.sum("revenue").alias("old_revenue"),
            *[
                F.expr(f"any(NOT {name} <=> written.{name}) {name}")
                for name in FACT_VALUE_COLUMNS
            ],
        )
    )
    column_diffs_sql = ", ".join(
        f"IF({name}, '{name}', NULL)" for name in FACT_VALUE_COLUMNS
    )
    changed_columns_sql = (
        f"IF(written IS NULL, array(), array_compact(array({column_diffs_sql})))"
    )
    change_type_sql = """CASE
        WHEN old_rows IS NULL AND written IS NOT NULL THEN 'added'
        WHEN old_rows IS NOT NULL AND written IS NULL THEN 'removed'
        WHEN size(changed_columns) > 0 THEN 'changed'
    END"""
    revenue_delta = F.zeroifnull("written.revenue") - F.zeroifnull("old_revenue")
    return (
        latest_changes_df.join(comparison_df, "fact_id", "left")
        .withColumn("changed_columns", F.expr(changed_columns_sql))
        .select(
            "fact_id",
            F.expr(change_type_sql).alias("change_type"),
            "changed_columns",
            F.zeroifnull("old_rows").alias("old_rows"),
            revenue_delta.cast(MONEY_TOTAL).alias("revenue_delta"),
        )
        .filter("change_type IS NOT NULL")
    )
