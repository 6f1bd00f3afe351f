"""Graph analysis of products that customers buy consecutively."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import sums
from tillstar.operators.graph import connected_components, page_rank
from tillstar.operators.pairs import enrich_pairs
from tillstar.plans.history import (
    find_consecutive_product_pairs,
    build_purchase_sequences,
)
from tillstar.scratch import materialize, materialize_all
from tillstar.sources import Source, open_tables


def product_rank(
    spark: SparkSession, source: Source, damping: float = 0.85
) -> DataFrame:
    """Compute product PageRank, weighting edges by purchase transitions between distinct products."""
    edges = materialize(
        build_purchase_sequences(open_tables(spark, source)["fact_sales"])
        .selectExpr(
            "coalesce(previous_product_id, product_id) AS source",
            "product_id AS target",
            "IF(previous_product_id <> product_id, 1, 0) AS weight",
        )
        .groupBy("source", "target")
        .agg(*sums("weight"))
    )
    return page_rank(edges, damping).selectExpr(
        "node AS product_id", "incoming AS in_weight", "score"
    )


def product_families(
    spark: SparkSession, source: Source, min_supporters: int = 2, min_percent: int = 5
) -> DataFrame:
    """Assign each product to a family, defined as its connected component in the product graph.

    Two products share an edge if at least ``min_supporters`` customers bought them consecutively,
    and those customers are at least ``min_percent`` percent of each product's buyers. The second
    condition prevents best sellers from merging the whole catalogue into one component.
    """
    facts = open_tables(spark, source)["fact_sales"]
    purchases = facts.selectExpr("customer_id", "product_id AS product").dropna()
    products, consecutive_pairs = materialize_all(
        purchases.groupBy("product").agg(
            F.count_distinct("customer_id").alias("buyers")
        ),
        find_consecutive_product_pairs(facts, min_supporters),
    )
    edges = (
        enrich_pairs(consecutive_pairs, products, "product")
        .filter(
            F.col("supporters") * 100
            >= F.greatest("buyers_a", "buyers_b") * min_percent
        )
        .selectExpr("product_a AS source", "product_b AS target")
    )
    components = connected_components(edges).withColumnRenamed("node", "product")
    return products.join(components, "product", "left").selectExpr(
        "product AS product_id",
        "coalesce(component, product) AS family_id",
        "coalesce(size, 1) AS family_size",
    )
