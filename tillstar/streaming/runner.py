"""Write a stream to a warehouse with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstar.scratch import materialize, scratch_scope
from tillstar.session import default_settings, is_local, get_shuffle_partitions
from tillstar.warehouse import Transaction, Warehouse

# These jobs never drop late rows, so state is never evicted. Store it on disk, not on the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[DataFrame, Transaction], None],
    *,
    stateful: bool,
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of ``stream_df`` to ``apply_batch`` inside a warehouse transaction.

    The transaction also records the batch id, so writes are idempotent if Spark replays a batch
    after a restart. The query stops once all available data is processed, unless ``every`` sets a
    trigger interval such as ``"1 minute"``. If the table ``name`` has been dropped, the stream
    restarts from the beginning.
    """
    stream_id = (
        f"{name}-{generation}" if (generation := warehouse.generation(name)) else name
    )
    checkpoint = f"{warehouse.location}/_checkpoints/{stream_id}"
    progress_key = f"stream:{stream_id}"
    if warehouse.mark(progress_key) is not None and not warehouse.files.exists(
        checkpoint
    ):
        raise RuntimeError(
            f"{name} holds streamed rows, but its checkpoint {checkpoint} is gone"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            if stateful:
                # Evaluating the batch commits its state, so evaluate it once even on a replay.
                batch_df = materialize(batch_df, warehouse.spark)
            last_batch_id = warehouse.mark(progress_key)
            if last_batch_id is None or batch_id > last_batch_id:
                with warehouse.transaction() as txn:
                    apply_batch(batch_df, txn)
                    txn.marks[progress_key] = batch_id

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    # The state partition count is permanent. Allow for cluster growth; locally, use one per core.
    spark = stream_df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        num_cores if is_local(spark) else max(num_cores, get_shuffle_partitions(spark))
    )
    settings = {**STATE_DEFAULTS, "spark.sql.shuffle.partitions": str(num_partitions)}
    with default_settings(spark, settings):
        return writer.option("checkpointLocation", checkpoint).start()
