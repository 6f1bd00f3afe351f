"""Audit of late-arriving facts, which shows how long a month's KPIs keep changing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup
from tillstar.plans.history import get_dated_purchases
from tillstar.scratch import materialize
from tillstar.sources import Source, open_tables


def late_fact_audit(
    spark: SparkSession, source: Source, grace_days: int = 7
) -> DataFrame:
    """Return each month's purchase count, count more than ``grace_days`` late, and maximum delay.

    Ids increase in load order, so a purchase's delay is how far its date lags the high-water mark,
    the latest date loaded up to its id. The mark can only advance at a day's first id, so each
    day's minimum and maximum ids are sufficient and the purchases need no global sort.
    """
    purchases = get_dated_purchases(open_tables(spark, source)).select("day", "fact_id")
    after_grace_window = Window.orderBy(F.unix_date("day").desc()).rangeBetween(
        Window.unboundedPreceding, -(grace_days + 1)
    )
    high_water_mark = F.max("day").over(Window.orderBy("fact_id"))
    daily_lateness = materialize(
        purchases.groupBy("day")
        .agg(F.min("fact_id").alias("first_id"), F.max("fact_id").alias("last_id"))
        .withColumn("late_from_id", F.min("first_id").over(after_grace_window))
        .withColumn("fact_id", F.explode(F.array("first_id", "last_id")))
        .withColumn("delay", F.datediff(high_water_mark, "day"))
        .groupBy("day", "late_from_id")
        .agg(F.max("delay").alias("longest_delay"))
    )
    return (
        lookup(purchases, daily_lateness, "day")
        .groupBy(F.trunc("day", "month").alias("month_start"))
        .agg(
            F.count("*").alias("purchases"),
            F.expr("count_if(fact_id >= late_from_id) AS late_purchases"),
            F.max("longest_delay").alias("max_delay_days"),
        )
    )
