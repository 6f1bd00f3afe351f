"""Stratified sampling of purchases and bootstrap confidence intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import conversion_rate, weighted_sum
from tillstar.operators.content import row_hash
from tillstar.operators.sampling import (
    STRATUM_ROWS_COLUMN,
    poisson_draws,
    stratified_sample,
)
from tillstar.plans.shop import aggregate_kpi_totals
from tillstar.session import get_shuffle_partitions
from tillstar.sources import Source, open_tables
from tillstar.warehouse import open_warehouse

SAMPLE_TABLE = "fact_sample"


def stratified_fact_sample(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    one_in: int = 100,
    at_least: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Save a weighted sample of one in ``one_in`` purchases, stratified by demographic profile.

    Small strata contribute ``at_least`` purchases, or all of them if they have fewer, so that they
    can still be estimated. The weights in a stratum sum to its total purchase count.
    """
    base_size = f"({STRATUM_ROWS_COLUMN} + {one_in - 1}) div {one_in}"
    size = F.expr(f"least(greatest({base_size}, {at_least}), {STRATUM_ROWS_COLUMN})")
    sample_df = stratified_sample(
        open_tables(spark, source)["fact_sales"], ["demo_id"], size, seed
    )
    return open_warehouse(spark, location).save(SAMPLE_TABLE, sample_df)


def conversion_bootstrap(
    spark: SparkSession,
    source: Source,
    by: Sequence[str] = ("discount_used",),
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute conversion rate per group with bootstrap standard error and 95% confidence interval.

    A customer's purchases are not independent, so the resampling unit is the customer: each gets a
    Poisson weight in each resample (Chamandy et al., 2012). Customers with equal totals are
    interchangeable, and a sum of Poisson variables is also Poisson. They are therefore pooled into
    one exact draw per resample, so the cost barely grows with the number of customers.
    """
    pool_cols = [*by, "purchases", "visits_sum"]
    pools_df = (
        aggregate_kpi_totals(open_tables(spark, source), [*by, "customer_id"])
        .groupBy(*pool_cols)
        .agg(F.count("*").alias("units"))
        .repartition(get_shuffle_partitions(spark), *pool_cols)
    )
    draws = poisson_draws(F.col("units"), row_hash(pool_cols, seed), resamples)
    # Resample 0 is the observed data.
    weights = F.posexplode(F.concat(F.array("units"), "drawn")).alias(
        "resample", "times"
    )
    resample_totals_df = (
        pools_df.withColumn("drawn", draws)
        .select(*pool_cols, "units", weights)
        .groupBy(*by, "resample")
        .agg(
            F.sum("units").alias("units"),
            weighted_sum("purchases", "times").alias("purchases"),
            weighted_sum("visits_sum", "times").alias("visits_sum"),
        )
    )
    observed_rate = F.max(F.when(F.col("resample") == 0, conversion_rate()))
    resampled_rate = F.when(F.col("resample") > 0, conversion_rate())
    stats = {
        "std_error": F.stddev(resampled_rate),
        "lower_percent": F.percentile(resampled_rate, 0.025),
        "upper_percent": F.percentile(resampled_rate, 0.975),
    }
    return resample_totals_df.groupBy(*by, "units").agg(
        observed_rate.alias("conv_rate_percent"),
        *[
            F.when(observed_rate.isNotNull(), value).alias(name)
            for name, value in stats.items()
        ],
    )
