"""Maintain a table of monthly KPIs by applying deltas instead of recomputing it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import (
    TOTAL_COLUMNS,
    avg_spend,
    conversion_rate,
    kpi_totals,
    sums,
)
from tillstar.loading.tracking import TrackedTable
from tillstar.operators.changes import filter_upserts
from tillstar.operators.content import compute_table_digest
from tillstar.operators.joins import rows_with_ids
from tillstar.operators.reshape import union_all
from tillstar.plans.shop import SHOP_STAR, aggregate_kpi_totals
from tillstar.scratch import materialize
from tillstar.sources import Source, Tables, open_tables
from tillstar.warehouse import Warehouse, companion, open_warehouse
from tillstar.warehouse.partitioning import BY_MONTH

MONTHLY_TABLE = "monthly_kpis"
COUNTED_FACTS_TABLE = companion(MONTHLY_TABLE, "facts")
MONTH_COLUMNS = ("year", "month")
MONTHLY_KPI_COLUMNS = (*MONTH_COLUMNS, "purchases", "avg_spend", "conv_rate_percent")

_SNAPSHOT_MARKER_KEY = f"{MONTHLY_TABLE}:snapshot"
_CALENDAR_STAR = SHOP_STAR.providing(*MONTH_COLUMNS)
_COUNTED_FACT_COLUMNS = ("fact_id", "date_id", "spend_per_txn", "visits")


def with_kpis(totals_df: DataFrame) -> DataFrame:
    return totals_df.select("*", avg_spend(), conversion_rate())


def apply_monthly_delta(stored_df: DataFrame, delta_df: DataFrame) -> DataFrame:
    """Add the delta to the monthly totals, drop months with no purchases and recompute the KPIs."""
    totals_df = (
        union_all([stored_df, delta_df])
        .groupBy(*MONTH_COLUMNS)
        .agg(*sums(*TOTAL_COLUMNS))
    )
    return with_kpis(totals_df.filter("purchases > 0"))


def store_monthly_kpis(snapshot: Tables, warehouse: Warehouse) -> None:
    """Build the KPI table from the snapshot and store its four input columns in a companion table."""
    with warehouse.transaction() as txn:
        monthly_kpis_df = with_kpis(
            aggregate_kpi_totals(snapshot, MONTH_COLUMNS, _CALENDAR_STAR)
        )
        txn.replace(MONTHLY_TABLE, monthly_kpis_df, BY_MONTH)
        txn.replace(
            COUNTED_FACTS_TABLE, snapshot["fact_sales"].select(*_COUNTED_FACT_COLUMNS)
        )
        txn.marks[_SNAPSHOT_MARKER_KEY] = _compute_snapshot_digest(snapshot)


def update_monthly_kpis(
    change_log_df: DataFrame, dimensions: Tables, warehouse: Warehouse
) -> None:
    """Subtract each changed purchase's old values from the monthly totals and add its new ones.

    The old values come from the companion table, so the snapshot is not read again. Logs may
    overlap, repeat or arrive out of order.
    """
    tracked_facts = TrackedTable(warehouse, COUNTED_FACTS_TABLE, "fact_id")
    with warehouse.transaction() as txn:
        new_changes_df = tracked_facts.admit(
            change_log_df.select("change_id", "op", *_COUNTED_FACT_COLUMNS), txn
        )
        old_df = rows_with_ids(
            warehouse[COUNTED_FACTS_TABLE], new_changes_df, "fact_id"
        )
        delta_df = materialize(
            _compute_monthly_delta(old_df, filter_upserts(new_changes_df), dimensions)
        )
        txn.rewrite(
            MONTHLY_TABLE,
            delta_df,
            lambda stored_df: apply_monthly_delta(stored_df, delta_df),
        )
        tracked_facts.defer(txn, new_changes_df)


def _compute_monthly_delta(
    old_df: DataFrame, new_df: DataFrame, dimensions: Tables
) -> DataFrame:
    signed_inputs = ((old_df, -1), (new_df, 1))
    signed_df = union_all(
        df.select(*_COUNTED_FACT_COLUMNS, F.lit(sign).alias("sign"))
        for df, sign in signed_inputs
    )
    return (
        _CALENDAR_STAR.weighted(
            dimensions, [*MONTH_COLUMNS, "spend_per_txn", "visits", "sign"], signed_df
        )
        .groupBy(*MONTH_COLUMNS)
        .agg(*kpi_totals("(weight * sign)"))
        .filter(" OR ".join(f"{name} <> 0" for name in TOTAL_COLUMNS))
    )


def _compute_snapshot_digest(snapshot: Tables) -> str:
    facts_df = snapshot["fact_sales"].select(*_COUNTED_FACT_COLUMNS)
    calendar_df = snapshot["dim_date"]
    return f"{compute_table_digest(facts_df)} {compute_table_digest(calendar_df.select('date_id', *MONTH_COLUMNS))}"


def incremental_monthly_kpis(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    check_snapshot: bool = True,
) -> DataFrame:
    """Apply the change log to the stored monthly KPIs, rewriting only the affected months.

    The table is rebuilt if the source's snapshot or date dimension has changed since it was built.
    Detecting this requires a scan of four columns; pass ``check_snapshot=False`` to skip it.
    """
    tables = open_tables(spark, source)
    warehouse = open_warehouse(spark, location)
    if COUNTED_FACTS_TABLE not in warehouse or (
        check_snapshot
        and warehouse.mark(_SNAPSHOT_MARKER_KEY) != _compute_snapshot_digest(tables)
    ):
        store_monthly_kpis(tables, warehouse)
    update_monthly_kpis(tables["fact_changes"], tables, warehouse)
    return warehouse[MONTHLY_TABLE].select(*MONTHLY_KPI_COLUMNS)
