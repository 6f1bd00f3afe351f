"""Upsert the customer dimension and build its status history (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.operators.changes import get_latest_changes
from tillstar.operators.ordering import range_partition
from tillstar.operators.reshape import union_all
from tillstar.plans.shop import CUSTOMER
from tillstar.schema import DELETE
from tillstar.sources import Source, open_tables
from tillstar.warehouse import open_warehouse

HISTORY_TABLE = "customer_status_history"


def upserted_customers(
    dimension_df: DataFrame, change_log_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Return one row per customer found in the dimension, the change log or the facts.

    ``origin`` records each row's source, in order of precedence: the latest ``change`` (``deleted``
    if it is a delete), the ``snapshot`` (deduplicated by highest transaction count), or an
    ``inferred`` placeholder. The result can be passed back in as ``dimension_df``.
    """
    if "origin" not in dimension_df.columns:
        dimension_df = dimension_df.withColumn("origin", F.lit("snapshot"))
    changes_df = change_log_df.selectExpr(
        "customer_id",
        *[
            f"IF(op = '{DELETE}', NULL, {name}) AS {name}"
            for name in CUSTOMER.attributes
        ],
        f"IF(op = '{DELETE}', 'deleted', 'change') AS origin",
        "change_id AS last_change_id",
    )
    inferred_df = (
        facts_df.select("customer_id")
        .distinct()
        .withColumn("origin", F.lit("inferred"))
    )
    precedence_window = Window.partitionBy("customer_id").orderBy(
        F.desc_nulls_last("last_change_id"),
        F.col("origin") == "inferred",
        F.desc_nulls_last("customer_txn_count"),
        F.asc_nulls_last("customer_status"),
    )
    return (
        union_all([dimension_df, changes_df, inferred_df])
        .filter("customer_id IS NOT NULL")
        .withColumn("choice", F.row_number().over(precedence_window))
        .filter("choice = 1")
        .drop("choice")
    )


def upsert_customers(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Upsert customers into the stored dimension so that every purchase joins to one row."""
    tables = open_tables(spark, source)
    warehouse = open_warehouse(spark, location)
    if CUSTOMER.table not in warehouse:
        warehouse.save(CUSTOMER.table, tables[CUSTOMER.table])
    customers_df = upserted_customers(
        warehouse[CUSTOMER.table], tables["customer_changes"], tables["fact_sales"]
    )
    stored_df = warehouse.save(CUSTOMER.table, customers_df)
    return stored_df.select(CUSTOMER.key, *CUSTOMER.attributes, "origin")


def build_status_history(change_log_df: DataFrame) -> DataFrame:
    """Return one row per period in which a customer existed with an unchanged status.

    If several changes share a timestamp, the last one is used. ``valid_to`` is exclusive, and null
    for the current period.
    """
    states_df = get_latest_changes(change_log_df, "customer_id", "changed_at").select(
        "customer_id",
        F.col("changed_at").alias("valid_from"),
        F.when(F.col("op") != DELETE, F.struct("customer_status")).alias("state"),
    )
    customer_exists = F.col("state").isNotNull()
    transitions = (
        range_partition(states_df, ["valid_from"], group=["customer_id"])
        .annotate(previous={"previous_state": F.col("state")})
        .keep("NOT state <=> previous_state")
        .annotate(
            following={"valid_to": F.col("valid_from")},
            running_totals={"version": customer_exists.cast("int")},
        )
    )
    return transitions.rows.filter(customer_exists).selectExpr(
        "customer_id",
        "int(version) AS version",
        "state.customer_status",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def customer_status_history(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Store each customer's new-or-returning status as versioned validity periods."""
    history_df = build_status_history(open_tables(spark, source)["customer_changes"])
    return open_warehouse(spark, location).save(HISTORY_TABLE, history_df)
