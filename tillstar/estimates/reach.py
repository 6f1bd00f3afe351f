"""Distinct customer counts from mergeable sketches, which avoid shuffling customer IDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import percentage
from tillstar.operators.ordering import with_row_numbers
from tillstar.operators.reshape import roll_up, stack
from tillstar.plans.shop import SHOP_STAR
from tillstar.scratch import materialize
from tillstar.session import SKETCH_DEFAULTS, default_settings, get_shuffle_partitions
from tillstar.sources import Source, Tables, open_tables
from tillstar.warehouse import open_warehouse

SKETCH_TABLE = "customer_reach_sketches"

# 2^14 entries per sketch: a standard error of about 0.8%.
SKETCH_BITS = 14

REACH_LEVELS = {
    "month": ("country", "year", "month"),
    "year": ("country", "year"),
    "all": ("country",),
}


def build_monthly_sketches(tables: Tables) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of customer IDs (at most 16 KiB) per country and month."""
    group_cols = REACH_LEVELS["month"]
    return (
        SHOP_STAR.providing(*group_cols)
        .weighted(tables, [*group_cols, "customer_id"])
        .filter("customer_id IS NOT NULL")
        .groupBy(*group_cols)
        .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
    )


def estimate_reach_from_sketches(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers per country by month, by year and over all time."""
    return (
        sketches_df.select(roll_up(REACH_LEVELS, "level"), "sketch")
        .groupBy("level", *REACH_LEVELS["month"])
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"))
    )


def approx_customer_reach(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Save monthly customer sketches per country and merge them to estimate each period's reach."""
    sketches_df = build_monthly_sketches(open_tables(spark, source))
    with default_settings(spark, SKETCH_DEFAULTS):
        saved_df = open_warehouse(spark, location).save(SKETCH_TABLE, sketches_df)
    return estimate_reach_from_sketches(saved_df)


def approx_customer_share(
    spark: SparkSession,
    source: Source,
    attributes: Sequence[str] = (
        "education",
        "employment_status",
        "gender",
        "age_group",
    ),
) -> DataFrame:
    """Estimate the share of customers for each value of ``attributes`` in a single pass."""
    unpivot_expr = stack(
        {name: F.col(name) for name in attributes}, "attribute", "label"
    )
    merged_sketch = F.hll_union_agg("sketch").over(Window.partitionBy("attribute"))
    group_size = F.least(F.hll_sketch_estimate("sketch"), "total") + F.col("anonymous")
    return (
        SHOP_STAR.providing(*attributes)
        .weighted(open_tables(spark, source), ["customer_id", *attributes])
        .select("customer_id", unpivot_expr)
        .groupBy("attribute", "label")
        .agg(
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
            F.expr("max(int(customer_id IS NULL)) AS anonymous"),
        )
        .withColumn("total", F.hll_sketch_estimate(merged_sketch))
        .select(
            "attribute",
            "label",
            percentage(group_size, "total").alias("pct_of_customers"),
        )
    )


def approx_category_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the customer intersection and union sizes for each pair of categories.

    Each category is aggregated into one theta sketch, and each output row compares two sketches.
    """
    sketches_df = (
        SHOP_STAR.providing("category")
        .weighted(open_tables(spark, source), ["category", "customer_id"])
        .filter("category IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy("category")
        .agg(F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
    )
    sketches_df = materialize(with_row_numbers(sketches_df, "category"))
    left_df = sketches_df.selectExpr(
        "position", "category AS category_a", "sketch AS sketch_a"
    )
    right_df = sketches_df.filter("position > 1").selectExpr(
        "explode(sequence(1, position - 1)) AS position",
        "category AS category_b",
        "sketch AS sketch_b",
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", SKETCH_BITS)
    )
    return (
        right_df.repartition(get_shuffle_partitions(spark), "position")
        .join(left_df, "position")
        .withColumn("either_customers", union_size)
        .withColumn("shared_customers", F.least(intersection_size, "either_customers"))
        .select("category_a", "category_b", "shared_customers", "either_customers")
    )
