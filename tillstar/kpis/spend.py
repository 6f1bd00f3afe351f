"""Average spend per transaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import (
    TOTAL_COLUMNS,
    avg_spend,
    kpi_totals,
    ratio,
    weighted_sum,
)
from tillstar.functions.text import format_ratio
from tillstar.kpis.breakdowns import aggregate_breakdowns
from tillstar.plans.shop import SHOP_STAR, aggregate_kpi_totals
from tillstar.schema import MONEY_TOTAL
from tillstar.sources import Source, open_tables


def avg_spend_by(spark: SparkSession, source: Source, by: Sequence[str]) -> DataFrame:
    """Return mean stored spend per transaction, grouped by the given star view columns."""
    return aggregate_kpi_totals(open_tables(spark, source), by).select(*by, avg_spend())


def avg_spend_overall(spark: SparkSession, source: Source) -> DataFrame:
    """Return overall mean spend as a number and as a string with two decimals."""
    return aggregate_kpi_totals(open_tables(spark, source), []).select(
        avg_spend().alias("avg_spend_per_transaction"),
        format_ratio("spend_sum", "spend_count").alias("display"),
    )


def avg_spend_by_discount(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean spend with and without a discount."""
    return avg_spend_by(spark, source, ["discount_used"])


def avg_spend_by_customer_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean spend by stored customer status (new or returning)."""
    return avg_spend_by(spark, source, ["customer_status"])


def revenue_per_transaction(
    spark: SparkSession,
    source: Source,
    breakdowns: Sequence[str] = ("discount_used", "customer_status"),
) -> DataFrame:
    """Return revenue per transaction alongside the mean of the stored ``spend_per_txn``.

    Both measure average transaction value, but they come from different columns and may differ.
    """
    columns = [*breakdowns, "revenue", "spend_per_txn", "visits"]
    totals_df = (
        SHOP_STAR.weighted(open_tables(spark, source), columns)
        .groupBy(*breakdowns)
        .agg(*kpi_totals(), weighted_sum("revenue").alias("revenue"))
    )
    labels = {name: F.col(name) for name in breakdowns}
    return aggregate_breakdowns(totals_df, labels, [*TOTAL_COLUMNS, "revenue"]).select(
        "breakdown",
        "group_label",
        F.zeroifnull("purchases").alias("transactions"),
        F.col("revenue").cast(MONEY_TOTAL).alias("total_revenue"),
        ratio("revenue", "purchases").alias("revenue_per_txn"),
        avg_spend(),
    )
