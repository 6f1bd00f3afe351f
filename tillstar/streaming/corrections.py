"""Flag purchases that are corrected or cancelled soon after they were recorded."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.time import WEEK, to_microseconds, period_number
from tillstar.operators.joins import lookup
from tillstar.schema import DELETE, INSERT, MONEY_TOTAL, UPDATE
from tillstar.scratch import materialize
from tillstar.sources import Source, open_tables
from tillstar.streaming.inputs import REPLAY_BATCHES, replay_as_stream
from tillstar.streaming.runner import start_stream
from tillstar.warehouse import Transaction, Warehouse, open_warehouse
from tillstar.warehouse.partitioning import by_period

CORRECTIONS_TABLE = "quick_corrections"
SEEN_CHANGES_TABLE = "quick_corrections_seen"


def start_quick_corrections(
    change_log_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    max_delay: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Append each pair of an insert and an update or delete that follows within ``max_delay``.

    Events can arrive out of order and arbitrarily late, so previously seen changes are stored in
    a table partitioned by week. Each micro-batch reads only the partitions near its own changes
    and appends the pairs it completes.
    """
    max_week_offset = math.ceil(max_delay / WEEK)

    def union_with_seen_changes(batch_df: DataFrame) -> DataFrame:
        incoming_df = batch_df.withColumn("is_new", F.lit(True))
        if SEEN_CHANGES_TABLE not in warehouse:
            return incoming_df
        nearby_partitions = {
            (week + offset,)
            for (week,) in warehouse.partitions_for(SEEN_CHANGES_TABLE, batch_df)
            for offset in range(-max_week_offset, max_week_offset + 1)
        }
        seen_df = warehouse.read_partitions(SEEN_CHANGES_TABLE, nearby_partitions)
        matched_df = lookup(
            seen_df, batch_df.select("fact_id").distinct(), "fact_id", "left_semi"
        )
        return matched_df.withColumn("is_new", F.lit(False)).unionByName(incoming_df)

    def append_corrections(batch_df: DataFrame, txn: Transaction) -> None:
        combined_df = union_with_seen_changes(batch_df)
        is_new = F.every("is_new").alias("is_new")
        deduplicated_df = materialize(
            combined_df.groupBy(*batch_df.columns).agg(is_new)
        )
        txn.append(
            CORRECTIONS_TABLE, _find_new_correction_pairs(deduplicated_df, max_delay)
        )
        new_changes_df = deduplicated_df.filter("is_new").drop("is_new")
        txn.append(SEEN_CHANGES_TABLE, new_changes_df, by_period("changed_at", WEEK))

    input_df = change_log_df.filter(
        F.col("op").isin(INSERT, UPDATE, DELETE)
    ).selectExpr(
        "change_id",
        "fact_id",
        "op",
        "changed_at",
        f"IF(op = '{DELETE}', NULL, revenue) AS revenue",
    )
    return start_stream(
        input_df,
        warehouse,
        CORRECTIONS_TABLE,
        append_corrections,
        stateful=False,
        every=every,
    )


def _find_new_correction_pairs(
    changes_df: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Return the insert/correction pairs in which at least one change is new.

    With time buckets of length ``max_delay``, a correction falls in its insert's bucket or the
    next. Adding the bucket to the join key avoids comparing against a purchase's entire history.
    """
    time_bucket = period_number("changed_at", max_delay)
    change = F.struct("change_id", "op", "changed_at", "revenue", "is_new")
    inserts_df = changes_df.filter(F.col("op") == INSERT).select(
        "fact_id", time_bucket.alias("period"), change.alias("first")
    )
    corrections_df = changes_df.filter(F.col("op") != INSERT).select(
        "fact_id",
        F.explode(F.array(time_bucket - 1, time_bucket)).alias("period"),
        change.alias("later"),
    )
    delay_micros = F.unix_micros("later.changed_at") - F.unix_micros("first.changed_at")
    revenue_delta = F.zeroifnull("later.revenue") - F.zeroifnull("first.revenue")
    return (
        lookup(corrections_df, inserts_df, ["fact_id", "period"], "inner")
        .filter("later.change_id > first.change_id AND (first.is_new OR later.is_new)")
        .filter(delay_micros.between(0, to_microseconds(max_delay)))
        .select(
            F.col("first.change_id").alias("insert_change_id"),
            F.col("later.change_id").alias("correction_change_id"),
            "fact_id",
            "later.op",
            F.col("first.changed_at").alias("inserted_at"),
            F.col("later.changed_at").alias("corrected_at"),
            revenue_delta.cast(MONEY_TOTAL).alias("revenue_delta"),
        )
    )


def stream_quick_corrections(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the source's change log and return every correction within a day of its insert."""
    tables = open_tables(spark, source)
    warehouse = open_warehouse(spark, location)
    change_log_df = replay_as_stream(tables, "fact_changes", warehouse, batches)
    start_quick_corrections(change_log_df, warehouse).awaitTermination()
    return warehouse[CORRECTIONS_TABLE]
