"""Approximate quantiles and frequent items from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.operators.reshape import stack
from tillstar.plans.shop import FOREIGN_KEYS, SHOP_STAR
from tillstar.session import get_shuffle_partitions
from tillstar.sources import Source, open_tables


def approx_spend_quantiles(
    spark: SparkSession,
    source: Source,
    by: Sequence[str] = ("year", "category"),
    percents: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate spend percentiles per group.

    Each estimate is an observed value whose rank is within ``rank_error`` of the percentile.
    """
    probabilities = [percent / 100 for percent in percents]
    estimates = F.percentile_approx("spend_per_txn", probabilities, int(1 / rank_error))
    percentile_cols = [
        F.col("estimates")[i].alias(f"p{pct}") for i, pct in enumerate(percents)
    ]
    return (
        SHOP_STAR.view(open_tables(spark, source), [*by, "spend_per_txn"])
        .filter("spend_per_txn IS NOT NULL")
        .groupBy(*by)
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select(*by, "value_count", *percentile_cols)
    )


def approx_hot_keys(
    spark: SparkSession,
    source: Source,
    columns: Sequence[str] = FOREIGN_KEYS,
    min_percent: float = 1,
) -> DataFrame:
    """Find key values, including null, that occur in at least ``min_percent`` of all purchases.

    A Misra-Gries summary gives a bounded candidate list per column that is guaranteed to contain
    every hot key. A second pass counts only the candidates, so neither pass shuffles the long tail.
    """
    keys_df = open_tables(spark, source)["fact_sales"].select(*columns)
    # A single task merges all summaries, so use only enough partitions to keep every core busy.
    num_partitions = max(
        get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
    )
    freq_items_df = keys_df.coalesce(num_partitions).freqItems(
        list(columns), min_percent / 100
    )
    candidate_conditions = {
        name: F.col(name).isNull()
        | F.col(name).isin([key for key in freq_keys if key is not None])
        for name, freq_keys in zip(columns, freq_items_df.first())
    }
    # Non-candidate keys collapse into one null entry, which still counts towards the total.
    entries = {
        name: F.when(is_candidate, F.struct(F.col(name).alias("key_value")))
        for name, is_candidate in candidate_conditions.items()
    }
    total_rows = F.sum("estimated_rows").over(Window.partitionBy("column_name"))
    return (
        keys_df.select(stack(entries, "column_name", "entry"))
        .groupBy(
            "column_name",
            F.expr("entry IS NOT NULL AS is_candidate"),
            "entry.key_value",
        )
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("is_hot", F.col("estimated_rows") * 100 >= total_rows * min_percent)
        .filter("is_candidate AND is_hot")
        .select("column_name", "key_value", "estimated_rows")
    )
