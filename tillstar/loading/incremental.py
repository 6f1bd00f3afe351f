"""Incrementally refresh the warehouse and its wide table from the change logs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillstar.loading.ingest import get_star_tables
from tillstar.loading.tracking import TrackedTable, record_new_changes
from tillstar.loading.views import WIDE_TABLE, store_wide_table
from tillstar.operators.changes import get_latest_changes, filter_upserts
from tillstar.operators.joins import rows_with_ids
from tillstar.plans.shop import DATE, SHOP_STAR, STAR_VIEW
from tillstar.scratch import materialize
from tillstar.sources import Source, Tables, open_tables
from tillstar.warehouse import Warehouse, companion, open_warehouse
from tillstar.warehouse.partitioning import BY_MONTH, Partition

# Each entry is (change log, target table, merge key).
_CHANGE_LOG_SPECS = (
    ("fact_changes", "fact_sales", "fact_id"),
    ("customer_changes", "dim_customer", "customer_id"),
)


def incremental_star_refresh(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Apply both change logs to the stored tables and the wide table, and return the wide table.

    A customer change propagates to all of that customer's purchases, and only the affected monthly
    partitions are rewritten. Logs from successive runs may overlap, repeat or arrive out of order.
    """
    tables = open_tables(spark, source)
    warehouse = open_warehouse(spark, location)
    _initialize_missing_tables(tables, warehouse)
    latest_changes, merged_changes = {}, {}
    with warehouse.transaction() as txn:
        for log_name, table, key in _CHANGE_LOG_SPECS:
            latest_changes[log_name] = materialize(
                get_latest_changes(tables[log_name].drop("changed_at"), key), spark
            )
            tracked_table = TrackedTable(warehouse, table, key)
            merged_changes[table] = tracked_table.merge(
                latest_changes[log_name], txn, reduced=True
            )
    _update_wide_table(latest_changes, warehouse, merged_changes[SHOP_STAR.fact])
    return warehouse[WIDE_TABLE]


def _initialize_missing_tables(snapshot: Tables, warehouse: Warehouse) -> None:
    if not warehouse.is_readable(STAR_VIEW):
        star_tables = get_star_tables(warehouse.spark, snapshot)
        with warehouse.transaction() as txn:
            txn.replace_all(
                {
                    name: star_tables[name]
                    for name in star_tables
                    if name not in warehouse
                }
            )
            txn.define_view(STAR_VIEW, SHOP_STAR)
    if WIDE_TABLE not in warehouse:
        with warehouse.transaction() as txn:
            store_wide_table(warehouse, txn)


def _update_wide_table(
    latest_changes: Tables, warehouse: Warehouse, merged_df: DataFrame
) -> None:
    """Rebuild the old and new partitions of changed purchases, and those with changed customers.

    The wide table tracks its applied changes separately, so it catches up on changes merged into
    the base tables by another job or by an interrupted run.
    """
    with warehouse.transaction() as txn:
        changes_by_key = {}
        for log_name, _, key in _CHANGE_LOG_SPECS:
            columns = (key, "change_id", "op", DATE.key)
            changes_df = latest_changes[log_name].select(
                [name for name in columns if name in latest_changes[log_name].columns]
            )
            ledger_table = companion(WIDE_TABLE, log_name)
            changes_by_key[key] = record_new_changes(
                changes_df, key, ledger_table, txn, reduced=True
            )
        upserts_df = _get_upserted_purchases(
            warehouse, changes_by_key["fact_id"], merged_df
        )
        store_wide_table(
            warehouse, txn, _find_affected_months(warehouse, changes_by_key, upserts_df)
        )


def _get_upserted_purchases(
    warehouse: Warehouse, changes_df: DataFrame, merged_df: DataFrame
) -> DataFrame:
    """Return the purchases in ``changes_df`` with their current dates in the fact table.

    Changes that were just merged (``merged_df``) already carry the current date. Any others may
    have been superseded by changes from another job, so the table is scanned only in that case.
    """
    if changes_df.join(merged_df, "fact_id", "left_anti").isEmpty():
        return filter_upserts(changes_df)
    return rows_with_ids(warehouse[SHOP_STAR.fact], changes_df, "fact_id")


def _find_affected_months(
    warehouse: Warehouse, changes_by_key: Mapping[str, DataFrame], upserts_df: DataFrame
) -> set[Partition]:
    """Return the old and new partitions of changed ids, without rescanning those already found."""
    upsert_months_df = SHOP_STAR.providing(*BY_MONTH).view(
        warehouse, list(BY_MONTH), upserts_df
    )
    months = warehouse.partitions_for(WIDE_TABLE, upsert_months_df)
    for key, ids_df in changes_by_key.items():
        if remaining_months := warehouse.partitions(WIDE_TABLE) - months:
            stored_df = warehouse.read_partitions(WIDE_TABLE, remaining_months)
            months |= warehouse.partitions_for(
                WIDE_TABLE, rows_with_ids(stored_df, ids_df, key)
            )
    return months
