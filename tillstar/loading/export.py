"""Load text exports of purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.schema import FACT_COLUMNS, FACT_SCHEMA
from tillstar.scratch import materialize
from tillstar.sources import Source, open_tables
from tillstar.sources.delimited import STATUS_LOADED, parse_numbers
from tillstar.warehouse import Warehouse, open_warehouse

LOADED_TABLE = "exported_facts"
QUARANTINE_TABLE = "export_quarantine"


def load_export(lines_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append an export's valid lines to the target table and quarantine the rest with a reason.

    Returns every line's status and values. The load is idempotent: the warehouse records a
    checksum of each export's content, so loading the same one again appends nothing.
    """
    is_valid = F.col("status") == STATUS_LOADED
    parsed_df = materialize(
        parse_numbers(lines_df.select("line_id", "raw_line"), "raw_line", FACT_SCHEMA)
        .withColumn(
            "line_hash", F.xxhash64("line_id", "raw_line").cast("decimal(20,0)")
        )
        .withColumn("raw_line", F.when(~is_valid, F.col("raw_line")))
    )
    line_count, checksum = parsed_df.agg(F.count("*"), F.sum("line_hash")).first()
    export_id = f"export:{line_count}:{checksum}"
    if warehouse.mark(export_id) is None:
        rejected_df = parsed_df.filter(~is_valid).select(
            F.lit(export_id).alias("export_id"),
            "line_id",
            "raw_line",
            F.col("status").alias("reason"),
        )
        with warehouse.transaction() as txn:
            txn.append(LOADED_TABLE, parsed_df.filter(is_valid).select(*FACT_COLUMNS))
            txn.append(QUARANTINE_TABLE, rejected_df)
            txn.marks[export_id] = line_count
    return parsed_df.select("line_id", "status", *FACT_COLUMNS)


def load_fact_export(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Load the source's text export using the fact schema and return each line's outcome."""
    return load_export(
        open_tables(spark, source)["fact_export"], open_warehouse(spark, location)
    )
