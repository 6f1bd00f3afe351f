"""Streaming sources and deduplication helpers for the shop's data."""

import math
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.operators.content import compute_table_digest
from tillstar.operators.joins import estimate_size_bytes
from tillstar.schema import INSERT
from tillstar.scratch import materialize, scratch_scope
from tillstar.sources import Tables
from tillstar.warehouse import Warehouse

REPLAY_BATCHES = 3
BATCH_BYTES = 16 << 30


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files as they arrive in ``path``. Each micro-batch has at least one file."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def replay_as_stream(
    tables: Tables,
    name: str,
    warehouse: Warehouse,
    batches: int,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replay a stored table as a stream to backfill a streaming job.

    Produces about ``batches`` micro-batches, or more if they would exceed ``batch_bytes``. Rows are
    first staged in the warehouse so that every source resumes the same way, regardless of file
    layout: new rows are streamed next, and an error is raised if any replayed rows were updated or
    deleted. Use ``read_parquet_stream`` to stream incoming files without staging them.
    """
    spark, source_df = warehouse.spark, tables[name]
    staging_glob = f"{warehouse.location}/_replay/{name}/*"

    def read_staged_rows() -> DataFrame:
        return spark.read.schema(source_df.schema).parquet(staging_glob)

    def stage_rows(df: DataFrame) -> None:
        writer = df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches))
        writer.parquet(staging_glob.removesuffix("*") + uuid.uuid4().hex)

    if not warehouse.files.matches(staging_glob):
        stage_rows(source_df)
    elif compute_table_digest(source_df) != compute_table_digest(
        staged_df := read_staged_rows()
    ):
        with scratch_scope():
            new_rows_df = materialize(source_df.exceptAll(staged_df))
            if staged_df.count() + new_rows_df.count() != source_df.count():
                raise RuntimeError(
                    f"{name} has changed since it was replayed into this warehouse"
                )
            stage_rows(new_rows_df)
    avg_batch_bytes = math.ceil(estimate_size_bytes(read_staged_rows()) / batches)
    return read_parquet_stream(
        spark, staging_glob, source_df.schema, max(min(avg_batch_bytes, batch_bytes), 1)
    )


def get_distinct_inserts(change_log_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each insert's ``change_id`` and ``columns``, dropping duplicates however late."""
    inserts_df = change_log_df.filter(F.col("op") == INSERT).select(
        "change_id", *columns
    )
    return deduplicate_within_blocks(inserts_df).dropDuplicates(["change_id"])


def deduplicate_within_blocks(changes_df: DataFrame) -> DataFrame:
    """Deduplicate by ``change_id`` within each Arrow record batch, without a shuffle.

    Streaming ``dropDuplicates`` does no map-side aggregation, so on its own it would shuffle
    every copy of a heavily duplicated change to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["change_id"], return_index=True)[1])

    return changes_df.mapInArrow(deduplicate_batches, changes_df.schema)
