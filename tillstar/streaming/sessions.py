"""Sessionize each customer's incoming purchases."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.time import WEEK, period_number, period_number_sql
from tillstar.operators.intervals import merge_sessions
from tillstar.operators.joins import lookup, measured
from tillstar.schema import MONEY_TOTAL
from tillstar.sources import Source, open_tables
from tillstar.streaming.inputs import (
    REPLAY_BATCHES,
    get_distinct_inserts,
    replay_as_stream,
)
from tillstar.streaming.runner import start_stream
from tillstar.warehouse import Transaction, Warehouse, open_warehouse

SESSIONS_TABLE = "shopping_sessions"

_WEEK_PARTITION_EXPRESSIONS = {
    "first_week": period_number_sql("session_start", WEEK),
    "last_week": period_number_sql("session_end", WEEK),
}


def start_sessions(
    change_log_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Maintain a table of customer sessions that end after more than ``gap`` without a purchase.

    A late purchase can extend a stored session or merge two. Sessions are partitioned by start
    and end week, so a micro-batch rewrites only the partitions its purchases can affect. Within
    those, it sorts only the sessions of customers in the batch.
    """

    def sessionize(intervals_df: DataFrame) -> DataFrame:
        merged_df = merge_sessions(
            intervals_df, "customer_id", gap, ["purchases", "total_revenue"]
        )
        return merged_df.withColumn(
            "total_revenue", F.col("total_revenue").cast(MONEY_TOTAL)
        )

    def merge_batch(batch_df: DataFrame, txn: Transaction) -> None:
        if SESSIONS_TABLE not in warehouse:
            txn.replace(
                SESSIONS_TABLE, sessionize(batch_df), _WEEK_PARTITION_EXPRESSIONS
            )
            return
        affected_weeks = _get_weeks_near_spans(batch_df, gap)
        affected_partitions = {
            (first_week, last_week)
            for first_week, last_week in warehouse.partitions(SESSIONS_TABLE)
            if any(first_week <= week <= last_week for week in affected_weeks)
        }
        existing_df = warehouse.read_partitions(SESSIONS_TABLE, affected_partitions)
        customers_df = measured(batch_df.select("customer_id").distinct())
        merged_df = sessionize(
            batch_df.unionByName(
                lookup(existing_df, customers_df, "customer_id", "left_semi")
            )
        )
        unchanged_df = lookup(existing_df, customers_df, "customer_id", "left_anti")
        txn.replace_partitions(
            SESSIONS_TABLE, affected_partitions, merged_df.unionByName(unchanged_df)
        )

    with_customer_df = change_log_df.filter("customer_id IS NOT NULL")
    purchases_df = get_distinct_inserts(
        with_customer_df, ["customer_id", "changed_at", "revenue"]
    ).selectExpr(
        "customer_id",
        "changed_at AS session_start",
        "changed_at AS session_end",
        "1L AS purchases",
        "revenue AS total_revenue",
    )
    return start_stream(
        purchases_df, warehouse, SESSIONS_TABLE, merge_batch, stateful=True, every=every
    )


def _get_weeks_near_spans(intervals_df: DataFrame, gap: timedelta) -> set[int]:
    """Return the week numbers within ``gap`` of any interval in ``intervals_df``."""
    bounds_df = intervals_df.select(
        F.col("session_start") - gap, F.col("session_end") + gap
    ).toDF("a", "b")
    weeks = F.explode(F.sequence(period_number("a", WEEK), period_number("b", WEEK)))
    return {week for (week,) in bounds_df.select(weeks).distinct().collect()}


def stream_shopping_sessions(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the source's change log into the shopping sessions table and return that table."""
    tables = open_tables(spark, source)
    warehouse = open_warehouse(spark, location)
    start_sessions(
        replay_as_stream(tables, "fact_changes", warehouse, batches), warehouse
    ).awaitTermination()
    return warehouse[SESSIONS_TABLE]
