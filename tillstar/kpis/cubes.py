"""KPI cubes and rollups, with subtotals built from pre-aggregated rows instead of raw purchases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import (
    TOTAL_COLUMNS,
    avg_spend,
    conversion_rate,
    kpi_totals,
    sums,
)
from tillstar.operators.reshape import create_literal_df, roll_up, union_all
from tillstar.plans.shop import SHOP_STAR, aggregate_kpi_totals
from tillstar.sources import Source, open_tables

GEOGRAPHY_LEVELS = {"total": (), "country": ("country",), "city": ("country", "city")}


def kpi_cube(
    spark: SparkSession,
    source: Source,
    by: Sequence[str] = ("year", "month", "discount_used", "customer_status"),
) -> DataFrame:
    """Return spend and conversion for every subset of the ``by`` columns.

    ``grouping_id`` has a bit set for each rolled-up attribute, which distinguishes a subtotal from
    a group whose attribute is null.
    """
    return (
        aggregate_kpi_totals(open_tables(spark, source), by)
        .cube(*by)
        .agg(F.grouping_id().alias("grouping_id"), *sums(*TOTAL_COLUMNS))
        .select(*by, "grouping_id", "purchases", avg_spend(), conversion_rate())
    )


def kpi_rollup_geography(spark: SparkSession, source: Source) -> DataFrame:
    """Return spend, conversion and exact customer counts overall, per country and per city."""
    group_cols = ["country", "city", "customer_id"]
    totals_df = (
        SHOP_STAR.weighted(
            open_tables(spark, source), [*group_cols, "spend_per_txn", "visits"]
        )
        .groupBy(*group_cols)
        .agg(*kpi_totals())
        .select(roll_up(GEOGRAPHY_LEVELS, "level"), "customer_id", *TOTAL_COLUMNS)
    )
    rollup_cols = ["level", "country", "city"]
    return (
        union_all(
            [
                totals_df,
                create_literal_df(
                    spark, [("total", 0)], "level string, purchases bigint"
                ),
            ]
        )
        .groupBy(*rollup_cols)
        .agg(F.count_distinct("customer_id").alias("customers"), *sums(*TOTAL_COLUMNS))
        .select(*rollup_cols, "purchases", "customers", avg_spend(), conversion_rate())
    )
