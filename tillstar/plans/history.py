"""Customer purchase history, built without join fan-out from duplicate dimension rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup, measured
from tillstar.operators.ordering import range_partition
from tillstar.sources import Tables


def get_calendar_days(tables: Tables) -> DataFrame:
    """Return the earliest non-null date as ``day`` for each ``date_id`` that has one."""
    valid_dates = tables["dim_date"].filter("full_date IS NOT NULL")
    return measured(valid_dates.groupBy("date_id").agg(F.min("full_date").alias("day")))


def get_dated_purchases(tables: Tables, *required_columns: str) -> DataFrame:
    """Add ``day`` to the facts, dropping those with no date or a null in ``required_columns``."""
    facts = tables["fact_sales"]
    for name in required_columns:
        facts = facts.filter(f"{name} IS NOT NULL")
    return lookup(facts, get_calendar_days(tables), "date_id", "inner")


def aggregate_by_customer_day(tables: Tables, *aggregates: Column) -> DataFrame:
    """Return one row per customer and purchase day, with ``aggregates`` of those purchases.

    A customer has at most one row per calendar day regardless of purchase volume, so windows
    partitioned by customer are safe from skew on the result.
    """
    purchases = get_dated_purchases(tables, "customer_id")
    if not aggregates:
        return purchases.select("customer_id", "day").distinct()
    return purchases.groupBy("customer_id", "day").agg(*aggregates)


def build_purchase_sequences(facts: DataFrame) -> DataFrame:
    """Return each customer's distinct purchases in load order, with ``previous_product_id``."""
    purchases = (
        facts.filter("customer_id IS NOT NULL AND product_id IS NOT NULL")
        .select("customer_id", "fact_id", "product_id")
        .distinct()
    )
    ordered = range_partition(
        purchases, ["fact_id", "product_id"], group=["customer_id"]
    )
    return ordered.annotate(previous={"previous_product_id": F.col("product_id")}).rows


def find_consecutive_product_pairs(facts: DataFrame, min_supporters: int) -> DataFrame:
    """Return consecutively bought product pairs, counting distinct customers as ``supporters``."""
    pair_columns = ["previous_product_id", "product_id"]
    return (
        build_purchase_sequences(facts)
        .filter("previous_product_id <> product_id")
        .groupBy(
            F.least(*pair_columns).alias("product_a"),
            F.greatest(*pair_columns).alias("product_b"),
        )
        .agg(F.count_distinct("customer_id").alias("supporters"))
        .filter(F.col("supporters") >= min_supporters)
    )
