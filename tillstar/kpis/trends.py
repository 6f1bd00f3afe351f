"""KPI time series. Window functions run after aggregation, over one row per month or day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import (
    TOTAL_COLUMNS,
    avg_spend,
    conversion_rate,
    kpi_totals,
    percentage,
    sums,
)
from tillstar.plans.shop import SHOP_STAR, aggregate_kpi_totals
from tillstar.sources import Source, open_tables


def conversion_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly conversion rates with previous-month, previous-year and year-to-date rates.

    Lags use calendar months, not row offsets, so a prior month without purchases yields null.
    """
    month_window = Window.orderBy(F.expr("12L * year + month"))
    ytd_window = Window.partitionBy("year").orderBy("month")

    def get_lagged_rate(months: int) -> Column:
        return F.max("conv_rate_percent").over(
            month_window.rangeBetween(-months, -months)
        )

    ytd_totals = [F.sum(name).over(ytd_window) for name in ("purchases", "visits_sum")]
    return (
        aggregate_kpi_totals(open_tables(spark, source), ["year", "month"])
        .filter("year IS NOT NULL AND month BETWEEN 1 AND 12")
        .select("*", conversion_rate())
        .select(
            "year",
            "month",
            "conv_rate_percent",
            get_lagged_rate(1).alias("previous_month_rate"),
            get_lagged_rate(12).alias("previous_year_rate"),
            percentage(*ytd_totals).alias("year_to_date_rate"),
        )
    )


def rolling_daily_kpis(
    spark: SparkSession, source: Source, days: int = 28
) -> DataFrame:
    """Return rolling spend, conversion and exact active customers for each day with sales.

    Each window covers the trailing ``days``. Instead of exploding purchases into every window, each
    customer purchase date emits a +1 delta, then a -1 on the next purchase date or at window
    expiry, whichever comes first. The running sum of deltas is the active customer count.
    """
    columns = ["full_date", "customer_id", "spend_per_txn", "visits"]
    next_purchase_date = F.lead("full_date").over(
        Window.partitionBy("customer_id").orderBy("full_date")
    )
    expiry_date = F.least(F.date_add("full_date", days), next_purchase_date)
    intervals_df = (
        SHOP_STAR.weighted(open_tables(spark, source), columns)
        .filter("full_date IS NOT NULL")
        .groupBy("customer_id", "full_date")
        .agg(*kpi_totals())
        .withColumn("lapses_on", expiry_date)
        .groupBy("full_date", "lapses_on")
        .agg(F.count("customer_id").alias("customers"), *sums(*TOTAL_COLUMNS))
    )
    deltas_df = intervals_df.selectExpr(
        "stack(2, full_date, 1, lapses_on, -1) AS (full_date, direction)",
        "customers",
        *TOTAL_COLUMNS,
    )
    daily_df = deltas_df.groupBy("full_date").agg(
        F.expr("sum(direction * customers) AS gained"),
        *[
            F.expr(f"sum({name}) FILTER (WHERE direction = 1) AS {name}")
            for name in TOTAL_COLUMNS
        ],
    )
    date_window = Window.orderBy(F.unix_date("full_date"))
    trailing_window = date_window.rangeBetween(1 - days, 0)
    return (
        daily_df.withColumn("active_customers", F.sum("gained").over(date_window))
        .filter("purchases IS NOT NULL")
        .withColumns(
            {name: F.sum(name).over(trailing_window) for name in TOTAL_COLUMNS}
        )
        .select(
            "full_date", "purchases", "active_customers", avg_spend(), conversion_rate()
        )
    )
