"""Continuously replicate the source's fact table into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstar.loading.merge import get_tracked_facts
from tillstar.schema import FACT_COLUMNS
from tillstar.sources import Source, open_tables
from tillstar.streaming.inputs import REPLAY_BATCHES, replay_as_stream
from tillstar.streaming.runner import start_stream
from tillstar.warehouse import Transaction, Warehouse, open_warehouse


def start_mirror(
    change_log_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of ``change_log_df`` into the stored ``fact_sales`` table.

    A batch is visible in the table and the star view as soon as it commits. Changes are first
    appended (merge-on-read), then compacted into the table's files once enough have accumulated.
    """
    tracked_facts = get_tracked_facts(warehouse)

    def merge_batch(batch_df: DataFrame, txn: Transaction) -> None:
        tracked_facts.defer(txn, tracked_facts.admit(batch_df, txn))

    return start_stream(
        change_log_df,
        warehouse,
        tracked_facts.ledger,
        merge_batch,
        stateful=False,
        every=every,
    )


def compact_mirror(warehouse: Warehouse) -> None:
    """Compact pending changes into the fact table. Run this while the stream is stopped."""
    with warehouse.transaction() as txn:
        get_tracked_facts(warehouse).fold(txn)


def stream_merge_facts(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the change log into the stored fact table, loading the initial snapshot if needed."""
    tables = open_tables(spark, source)
    warehouse = open_warehouse(spark, location)
    if "fact_sales" not in warehouse:
        warehouse.save("fact_sales", tables["fact_sales"])
    start_mirror(
        replay_as_stream(tables, "fact_changes", warehouse, batches), warehouse
    ).awaitTermination()
    compact_mirror(warehouse)
    return (
        get_tracked_facts(warehouse)
        .with_last_change()
        .select(*FACT_COLUMNS, "last_change_id")
    )
