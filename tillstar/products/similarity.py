"""Jaccard similarity between products, based on their sets of buyers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import ratio, sums
from tillstar.operators.joins import lookup, measured
from tillstar.operators.pairs import generate_candidate_pairs
from tillstar.scratch import materialize
from tillstar.sources import Source, open_tables

_PAIR_COLUMNS = ["product_a", "product_b", "buyers_a", "buyers_b"]


def similar_products(
    spark: SparkSession, source: Source, min_jaccard: float = 0.25, min_buyers: int = 5
) -> DataFrame:
    """Return all product pairs whose buyer sets have a Jaccard index of at least ``min_jaccard``.

    This is an exact prefix-filter join (Bayardo, Ma and Srikant, 2007). Each product's most active
    buyers form a suffix that is too small to reach the threshold by itself. A qualifying pair must
    then share a prefix buyer, so accounts that buy nearly everything skip candidate generation.
    Suffix buyers are only verified for candidates that could still reach the threshold.

    The product with fewer buyers in a pair can use a longer suffix. High-volume accounts therefore
    generate pairs only for products where they alone could satisfy the threshold.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    facts = open_tables(spark, source)["fact_sales"]
    purchases = facts.selectExpr("customer_id", "product_id AS product").dropna()
    product_buyers = _with_prefixes(
        materialize(purchases.distinct()), min_jaccard, min_buyers
    )
    candidates = _find_candidates(product_buyers, min_jaccard)

    suffix_buyers = product_buyers.filter("load >= as_smaller.cutoff")
    suffix_buyers = suffix_buyers.selectExpr("product AS probe", "customer_id", "load")
    suffix_matches = (
        lookup(suffix_buyers, candidates, "probe", "inner")
        .filter("load >= cutoff")
        .withColumn("product", F.expr("IF(probe = product_a, product_b, product_a)"))
        .join(product_buyers, ["customer_id", "product"], "left_semi")
        .select(*_PAIR_COLUMNS, F.lit(1).alias("shared_buyers"))
    )
    return (
        suffix_matches.unionByName(candidates.drop("probe", "cutoff"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(*sums("shared_buyers"))
        .withColumn("jaccard", _jaccard(F.col("shared_buyers")))
        .filter(F.col("jaccard") >= min_jaccard)
        .selectExpr(
            "least(product_a, product_b) AS product_a",
            "greatest(product_a, product_b) AS product_b",
            "shared_buyers",
            "jaccard",
        )
    )


def _jaccard(intersection_size: Column) -> Column:
    return ratio(
        intersection_size, F.col("buyers_a") + F.col("buyers_b") - intersection_size
    )


def _with_prefixes(
    purchases: DataFrame, min_jaccard: float, min_buyers: int
) -> DataFrame:
    """Add each customer's product count (``load``) and each product's ``buyers`` and cutoffs.

    ``as_smaller`` and ``as_larger`` describe the product's suffix for each role in a pair: ``held``
    counts the buyers whose load is at least ``cutoff``. Cutoffs are computed from a histogram to
    avoid sorting a best seller's buyers.
    """

    def build_suffix_stats(min_union_sql: str) -> Column:
        below_threshold = F.expr(f"busier / ({min_union_sql})") < min_jaccard
        return F.struct(
            (F.max(F.when(~below_threshold, F.col("load"))) + 1).alias("cutoff"),
            F.sum(F.when(below_threshold, F.col("count")).otherwise(0)).alias("held"),
        )

    customer_loads = measured(
        purchases.groupBy("customer_id").agg(F.count("*").alias("load"))
    )
    purchases_with_load = materialize(lookup(purchases, customer_loads, "customer_id"))
    product_window = Window.partitionBy("product")
    product_cutoffs = materialize(
        purchases_with_load.groupBy("product", "load")
        .count()
        .withColumn(
            "busier", F.sum("count").over(product_window.orderBy(F.desc("load")))
        )
        .withColumn("buyers", F.sum("count").over(product_window))
        .filter(F.col("buyers") >= min_buyers)
        .groupBy("product", "buyers")
        .agg(
            build_suffix_stats("2 * buyers - busier").alias("as_smaller"),
            build_suffix_stats("buyers").alias("as_larger"),
        )
    )
    return materialize(lookup(purchases_with_load, product_cutoffs, "product", "inner"))


def _find_candidates(product_buyers: DataFrame, min_jaccard: float) -> DataFrame:
    """Return pairs that can still qualify, with their prefix overlap and the product to ``probe``.

    Any remaining shared buyer is in the suffix of the product with the lower cutoff.
    """

    def select_prefixes(role: str) -> DataFrame:
        columns = [
            "customer_id",
            "load",
            "product",
            "buyers",
            "struct(buyers, product) AS rank",
        ]
        return product_buyers.selectExpr(*columns, f"{role}.*").filter("load < cutoff")

    smaller = select_prefixes("as_smaller")
    larger = select_prefixes("as_larger")
    max_overlap = F.col("buyers_a")
    cutoff = F.expr("least(cutoff_a, cutoff_b) AS cutoff")
    probe = F.expr("IF(cutoff_a <= cutoff_b, product_a, product_b) AS probe")
    suffix_size = F.expr("IF(cutoff_a <= cutoff_b, held_a, held_b) AS unchecked")
    return materialize(
        generate_candidate_pairs(
            smaller, ["customer_id"], "rank", F.col("load"), larger
        )
        .filter(_jaccard(max_overlap) >= min_jaccard)
        .groupBy(*_PAIR_COLUMNS, probe, cutoff, suffix_size)
        .agg(F.count("*").alias("shared_buyers"))
        .filter(
            _jaccard(F.least(max_overlap, F.expr("shared_buyers + unchecked")))
            >= min_jaccard
        )
        .drop("unchecked")
    )
