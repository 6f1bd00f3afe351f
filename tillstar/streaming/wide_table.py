"""Enrich new purchases with all their dimensions and append them to a wide table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstar.plans.shop import SHOP_STAR
from tillstar.schema import SCHEMAS
from tillstar.sources import Source, Tables, open_tables
from tillstar.streaming.dimensions import StreamingStarJoin
from tillstar.streaming.inputs import (
    REPLAY_BATCHES,
    get_distinct_inserts,
    replay_as_stream,
)
from tillstar.streaming.runner import start_stream
from tillstar.warehouse import Transaction, Warehouse, open_warehouse

APPENDED_TABLE = "new_sales_wide"


def start_star_append(
    change_log_df: DataFrame,
    dimensions: Tables,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Join each insert in ``change_log_df`` to the dimensions and append it exactly once."""
    star_join = StreamingStarJoin(
        SHOP_STAR, dimensions, ["change_id", *SHOP_STAR.columns]
    )

    def append_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.append(APPENDED_TABLE, star_join.view(batch_df))

    inserts_df = get_distinct_inserts(change_log_df, SCHEMAS[SHOP_STAR.fact].names)
    return start_stream(
        inserts_df, warehouse, APPENDED_TABLE, append_batch, stateful=True, every=every
    )


def stream_star_append(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the source's change log into the wide table of new purchases and return that table."""
    tables = open_tables(spark, source)
    warehouse = open_warehouse(spark, location)
    change_log_df = replay_as_stream(tables, "fact_changes", warehouse, batches)
    start_star_append(change_log_df, tables, warehouse).awaitTermination()
    return warehouse[APPENDED_TABLE]
