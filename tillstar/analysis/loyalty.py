"""Customer retention and repeat purchase analysis.

These jobs count each fact row once and exclude purchases with no date or no customer.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import (
    TOTAL_COLUMNS,
    avg_spend,
    conversion_rate,
    kpi_totals,
    percentage,
    sums,
)
from tillstar.functions.time import utc_date
from tillstar.operators.reshape import union_all
from tillstar.plans.history import aggregate_by_customer_day, get_dated_purchases
from tillstar.schema import DELETE, MONEY_TOTAL
from tillstar.sources import Source, open_tables


def new_vs_returning_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly KPIs for new (first purchase day) and returning (later days) customers."""
    first_day = F.min("day").over(Window.partitionBy("customer_id"))
    group_cols = ["month_start", "buyer_type"]
    return (
        aggregate_by_customer_day(open_tables(spark, source), *kpi_totals("1"))
        .withColumn("month_start", F.trunc("day", "month"))
        .withColumn(
            "buyer_type",
            F.when(F.col("day") == first_day, "new").otherwise("returning"),
        )
        .groupBy("customer_id", *group_cols)
        .agg(*sums(*TOTAL_COLUMNS))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("customers"), *sums(*TOTAL_COLUMNS))
        .select(*group_cols, "purchases", "customers", avg_spend(), conversion_rate())
    )


def spend_by_status_at_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Compute yearly mean spend by customer status as of the end of the purchase's UTC day.

    The as-of join is implemented as a union and a window: purchases and status changes are each
    aggregated to one row per customer and day, then the latest change is forward-filled.
    """
    tables = open_tables(spark, source)
    status = F.when(F.col("op") != DELETE, F.col("customer_status")).alias("status")
    changes_df = (
        tables["customer_changes"]
        .groupBy("customer_id", utc_date("changed_at").alias("day"))
        .agg(F.max(F.struct("changed_at", "change_id", status)).alias("change"))
    )
    latest_change = F.max("change").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    return (
        union_all([aggregate_by_customer_day(tables, *kpi_totals("1")), changes_df])
        .withColumn("status_at_purchase", latest_change["status"])
        .filter("purchases IS NOT NULL")
        .groupBy(F.year("day").alias("year"), "status_at_purchase")
        .agg(*sums(*TOTAL_COLUMNS))
        .select("year", "status_at_purchase", "purchases", avg_spend())
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    months_since = F.months_between("month_start", "cohort_month").cast("int")
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        get_dated_purchases(open_tables(spark, source), "customer_id")
        .groupBy("customer_id", F.trunc("day", "month").alias("month_start"))
        .agg(*sums("revenue"))
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), *sums("revenue"))
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            percentage("active_customers", "cohort_size").alias("retention_percent"),
            F.col("revenue").cast(MONEY_TOTAL).alias("total_revenue"),
        )
    )


def repurchase_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Kaplan-Meier curve of days between a customer's consecutive purchase dates.

    Each customer's final interval is right-censored at the last date in the data. It counts as at
    risk only while it was observed, so recent buyers do not bias the repurchase rate downward.
    """
    next_day = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    at_risk_window = Window.orderBy(F.desc("wait_days"))
    # Group censored intervals by start date and completed ones by length, so the row count is
    # bounded by the date range.
    intervals_df = (
        aggregate_by_customer_day(open_tables(spark, source))
        .withColumn("gap", F.datediff(next_day, "day"))
        .groupBy("gap", F.expr("IF(gap IS NULL, day, NULL) AS open_since"))
        .count()
    )
    observed_days = F.datediff(
        F.max("open_since").over(Window.partitionBy()), "open_since"
    )
    survival_prob = F.product(F.expr("1 - returned / at_risk")).over(
        Window.orderBy("wait_days")
    )
    return (
        intervals_df.withColumn("wait_days", F.coalesce("gap", observed_days))
        .groupBy("wait_days")
        .agg(
            F.expr("sum(IF(gap IS NOT NULL, count, 0)) AS returned"),
            F.expr("sum(IF(gap IS NULL, count, 0)) AS censored"),
        )
        .withColumn(
            "at_risk", F.sum(F.expr("returned + censored")).over(at_risk_window)
        )
        .select(
            "wait_days",
            "at_risk",
            "returned",
            "censored",
            survival_prob.alias("still_away"),
        )
    )
