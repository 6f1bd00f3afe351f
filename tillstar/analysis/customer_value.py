"""Customer value rankings that avoid a single-partition global sort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import WEIGHT_COLUMN, percentage, sums
from tillstar.operators.ordering import range_partition
from tillstar.operators.quantiles import VALUE_COUNT_COLUMN, get_values_at_ranks
from tillstar.operators.reshape import stack
from tillstar.plans.history import aggregate_by_customer_day
from tillstar.schema import MONEY_TOTAL
from tillstar.scratch import materialize
from tillstar.sources import Source, open_tables


def customer_rfm(spark: SparkSession, source: Source, grades: int = 5) -> DataFrame:
    """Score each customer's recency, frequency and monetary value (RFM) from 1 to ``grades``.

    A score is 1 plus the number of full quantile buckets (quintiles by default) of customers who
    rank strictly lower, so ties get the same score. Only the bucket boundaries are needed, and
    they are computed exactly.
    """
    customers_df = materialize(
        aggregate_by_customer_day(open_tables(spark, source), *sums("revenue"))
        .groupBy("customer_id")
        .agg(
            F.max("day").alias("last_day"),
            F.count("*").alias("frequency"),
            F.zeroifnull(F.sum("revenue")).cast(MONEY_TOTAL).alias("monetary"),
        )
    )
    metrics = {
        "r_score": F.unix_date("last_day"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    boundary_ranks = {
        f"step_{step}": F.expr(f"({step} * {VALUE_COUNT_COLUMN} - 1) div {grades}")
        for step in range(1, grades)
    }
    long_df = customers_df.select(
        stack(metrics, "score", "merit"), F.lit(1).alias(WEIGHT_COLUMN)
    )
    scores = {score: F.lit(1) for score in metrics}
    for boundaries in get_values_at_ranks(
        long_df, ["score"], "merit", boundary_ranks
    ).collect():
        for name in boundary_ranks:
            scores[boundaries.score] += (
                metrics[boundaries.score] > boundaries[name]
            ).cast("int")

    as_of_date = customers_df.agg(F.max("last_day")).scalar()
    return customers_df.select(
        "customer_id",
        F.datediff(as_of_date, "last_day").alias("recency_days"),
        "frequency",
        "monetary",
        *[value.alias(score) for score, value in scores.items()],
    )


def revenue_concentration(
    spark: SparkSession, source: Source, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank customers by descending revenue, with cumulative revenue share and ABC class.

    Only customers with positive revenue are included. A customer is in class A if higher-ranked
    customers account for less than ``a_percent`` of revenue, in B if they account for less than
    ``b_percent``, and otherwise in C.
    """
    customers_df = (
        open_tables(spark, source)["fact_sales"]
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.sum("revenue").cast(MONEY_TOTAL).alias("total_revenue"))
        .filter("total_revenue > 0")
        .withColumn("largest_first", -F.col("total_revenue"))
    )
    ordered = range_partition(customers_df, ["largest_first", "customer_id"])
    grand_total = ordered.rows.agg(F.sum("total_revenue")).scalar()
    ranked = ordered.annotate(
        running_totals={"position": F.lit(1), "held": F.col("total_revenue")}
    )
    preceding_revenue_x100 = F.expr("(held - total_revenue) * 100")
    abc_class = (
        F.when(preceding_revenue_x100 < grand_total * a_percent, "A")
        .when(preceding_revenue_x100 < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.rows.select(
        "customer_id",
        "total_revenue",
        "position",
        percentage("held", grand_total).alias("cumulative_percent"),
        abc_class.alias("abc_class"),
    )
