"""Frequent itemset mining over the categories that each customer buys from."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import ratio
from tillstar.operators.joins import lookup, measured
from tillstar.plans.shop import SHOP_STAR
from tillstar.scratch import materialize
from tillstar.session import get_shuffle_partitions
from tillstar.sources import Source, open_tables


def frequent_category_sets(
    spark: SparkSession, source: Source, min_percent: int = 5
) -> DataFrame:
    """Return the category sets supported by at least ``min_percent`` percent of customers.

    A customer supports a set if they bought from every category in it.
    """
    customer_categories = materialize(
        SHOP_STAR.combinations(
            open_tables(spark, source), ["customer_id", "category"]
        ).dropna()
    )
    customer_count = customer_categories.select("customer_id").distinct().count()
    min_count = max(-(-customer_count * min_percent // 100), 1)

    # Prune infrequent categories first to keep itemsets small, even for the most active customers.
    frequent_categories = measured(
        customer_categories.groupBy("category")
        .count()
        .filter(F.col("count") >= min_count)
    )
    itemsets = (
        lookup(customer_categories, frequent_categories, "category")
        .groupBy("customer_id")
        .agg(F.expr("collect_list(category) FILTER (WHERE count IS NOT NULL) AS items"))
    )
    # Subtract 0.5 so that floating-point rounding cannot raise the support threshold.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(customer_count, 1),
        numPartitions=get_shuffle_partitions(spark),
    )
    return fp_growth.fit(itemsets).freqItemsets.select(
        F.sort_array("items").alias("categories"),
        F.col("freq").alias("customers"),
        ratio("freq", F.lit(customer_count)).alias("support"),
    )
