"""Sales by product category and year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import WEIGHT_COLUMN, percentage, weighted_sum
from tillstar.plans.shop import SHOP_STAR
from tillstar.schema import MONEY_TOTAL
from tillstar.sources import Source, open_tables


def category_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute funnel metrics per year and category, from visits to revenue net of returns."""
    measures = [
        "visits",
        "views_before_purchase",
        "quantity",
        "revenue",
        "discount_amount",
        "return_rate",
    ]
    net_revenue = weighted_sum("revenue * (1 - coalesce(return_rate, 0.0))")
    return (
        SHOP_STAR.weighted(open_tables(spark, source), ["year", "category", *measures])
        .groupBy("year", "category")
        .agg(
            F.sum(WEIGHT_COLUMN).alias("purchases"),
            weighted_sum("visits").alias("total_visits"),
            weighted_sum("views_before_purchase").alias("total_views"),
            weighted_sum("quantity").alias("total_quantity"),
            weighted_sum("revenue").cast(MONEY_TOTAL).alias("total_revenue"),
            weighted_sum("discount_amount").cast(MONEY_TOTAL).alias("total_discount"),
            percentage(F.sum(WEIGHT_COLUMN), weighted_sum("visits")).alias(
                "conv_rate_percent"
            ),
            net_revenue.cast("double").alias("net_revenue"),
        )
    )


def top_products_by_category(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return the ``top`` products by revenue for each year and category.

    Ties are broken by ascending product ID. Spark applies the limit within each task before the
    final shuffle, so a skewed category does not send all of its products to a single task.
    """
    group_cols = ["year", "category", "product_id"]
    category_window = Window.partitionBy("year", "category")
    rank_window = category_window.orderBy(F.desc("total_revenue"), "product_id")
    return (
        SHOP_STAR.providing("year", "category")
        .weighted(open_tables(spark, source), [*group_cols, "revenue"])
        .filter("product_id IS NOT NULL AND revenue IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            F.sum(WEIGHT_COLUMN).alias("purchases"),
            weighted_sum("revenue").cast(MONEY_TOTAL).alias("total_revenue"),
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .select(
            "year", "category", "position", "product_id", "purchases", "total_revenue"
        )
    )
