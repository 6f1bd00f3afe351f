"""Exact spend percentiles and outlier detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import WEIGHT_COLUMN, sums
from tillstar.operators.joins import lookup
from tillstar.operators.quantiles import compute_lower_medians, compute_percentiles
from tillstar.plans.shop import SHOP_STAR, get_spend_rows
from tillstar.schema import MONEY
from tillstar.scratch import materialize
from tillstar.sources import Source, open_tables


def spend_percentiles(
    spark: SparkSession,
    source: Source,
    by: Sequence[str] = ("discount_used", "customer_status"),
    percents: Sequence[int] = (25, 50, 75, 99),
) -> DataFrame:
    """Compute exact spend percentiles per group, interpolating between adjacent values."""
    return compute_percentiles(
        get_spend_rows(open_tables(spark, source), by), by, "spend_per_txn", percents
    )


def spend_outliers(
    spark: SparkSession, source: Source, deviations: int = 8
) -> DataFrame:
    """Find purchases more than ``deviations`` MADs from their category's median spend.

    Both the median and the median absolute deviation (MAD) are exact. A category in which most
    purchases cost the same has a MAD of zero and yields no outliers.
    """
    tables = open_tables(spark, source)
    star = SHOP_STAR.providing("category")
    # A null category is its own group. Wrapping it in a struct makes the join null-safe.
    join_key = F.struct("category").alias("group")
    abs_deviation = F.abs(F.col("spend_per_txn") - F.col("category_median"))

    histogram_df = materialize(
        get_spend_rows(tables, ["category"], star)
        .groupBy(join_key, "spend_per_txn")
        .agg(*sums(WEIGHT_COLUMN))
    )
    medians_df = materialize(
        compute_lower_medians(
            histogram_df, ["group"], "spend_per_txn", "category_median"
        )
    )
    deviations_df = lookup(histogram_df, medians_df, "group").withColumn(
        "distance", abs_deviation
    )
    mad_df = compute_lower_medians(
        deviations_df, ["group", "category_median"], "distance", "category_mad"
    )
    mad_df = materialize(mad_df.filter("category_mad > 0"))

    purchases_df = star.view(tables, ["fact_id", "category", "spend_per_txn"]).select(
        "*", join_key
    )
    return (
        lookup(purchases_df, mad_df, "group", "inner")
        .filter(abs_deviation > F.col("category_mad") * deviations)
        .withColumn("category_mad", F.col("category_mad").cast(MONEY))
        .drop("group")
    )
