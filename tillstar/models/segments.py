"""Customer segmentation by purchasing behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import avg_spend, kpi_totals, ratio
from tillstar.operators.joins import lookup, measured
from tillstar.schema import DISCOUNTED
from tillstar.scratch import materialize
from tillstar.sources import Source, Tables, open_tables
from tillstar.warehouse import open_warehouse

CENTROIDS_TABLE = "segment_centres"

_FEATURE_EXPRESSIONS = {
    "log_purchases": "ln(purchases)",
    "avg_spend": "avg_spend",
    "discount_share": "discount_share",
}


def _build_customer_features(tables: Tables) -> DataFrame:
    discounts_df = tables["dim_discount"].filter(F.col("discount_used") == DISCOUNTED)
    discounts_df = measured(
        discounts_df.select("discount_id", "discount_used").distinct()
    )
    facts_df = tables["fact_sales"].filter("customer_id IS NOT NULL")
    return (
        lookup(facts_df, discounts_df, "discount_id")
        .groupBy("customer_id")
        .agg(*kpi_totals("1"), F.count("discount_used").alias("discounted"))
        .withColumn("discount_share", ratio("discounted", "purchases"))
        .select("customer_id", "purchases", avg_spend(), "discount_share")
    )


def _compute_feature_stats(customers_df: DataFrame) -> dict[str, Row]:
    """Compute each feature's ``mean`` and standard ``deviation`` across all customers."""
    stat_exprs = [
        f"struct(avg({sql}) AS mean, stddev_pop({sql}) AS deviation) AS {name}"
        for name, sql in _FEATURE_EXPRESSIONS.items()
    ]
    return customers_df.selectExpr(*stat_exprs).first().asDict()


def _z_score(feature: str, stats: Row) -> Column:
    return (
        (F.expr(_FEATURE_EXPRESSIONS[feature]) - stats.mean) / stats.deviation
        if stats.deviation
        else F.lit(0.0)
    )


def customer_segments(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Assign each customer to a k-means segment by purchase count, mean spend and discount use.

    Each segment's size and centroid, in original and standardized units, are saved to the warehouse.
    """
    customers_df = materialize(
        _build_customer_features(open_tables(spark, source)).filter(
            "avg_spend IS NOT NULL"
        )
    )
    feature_stats = _compute_feature_stats(customers_df)
    z_scores = {
        feature: _z_score(feature, stats) for feature, stats in feature_stats.items()
    }
    if not any(stats.deviation for stats in feature_stats.values()):
        segmented_df = customers_df.withColumn("segment", F.lit(0))
    else:
        features_df = customers_df.withColumn(
            "features", array_to_vector(F.array(*z_scores.values()))
        )
        kmeans = KMeans(
            k=segments, predictionCol="segment", seed=seed, maxIter=100, tol=0.01
        )
        segmented_df = kmeans.fit(features_df).transform(features_df).drop("features")
    centroids_df = segmented_df.groupBy("segment").agg(
        F.count("*").alias("customers"),
        *[
            F.expr(f"avg({sql}) AS {name}")
            for name, sql in _FEATURE_EXPRESSIONS.items()
        ],
        *[
            F.avg(z_score).alias(f"standard_{name}")
            for name, z_score in z_scores.items()
        ],
    )
    open_warehouse(spark, location).save(CENTROIDS_TABLE, centroids_df)
    return segmented_df
