"""Market basket analysis of products that customers buy on the same day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import ratio, sums
from tillstar.operators.joins import lookup, measured
from tillstar.operators.pairs import generate_candidate_pairs, enrich_pairs
from tillstar.operators.reshape import union_all
from tillstar.plans.history import get_dated_purchases
from tillstar.scratch import materialize, materialize_all
from tillstar.sources import Source, open_tables

_BASKET_KEY = ["customer_id", "day"]
_CUSTOMER_PRODUCT_KEY = ["customer_id", "product"]
_PAIR_KEY = ["product_a", "product_b"]
_NOT_DEFERRED_PREDICATE = "load IS NULL OR held IS NULL"
_MAX_DEFERRED_BUYERS = 64


def products_bought_together(
    spark: SparkSession, source: Source, min_customers: int = 3, bulk_size: int = 16
) -> DataFrame:
    """Return product pairs bought together by at least ``min_customers`` customers, with lift.

    A basket is one customer's purchases on one day. A shared account's basket can cover much of the
    catalogue, so bulk baskets are not fully expanded into pairs. Instead, each product's largest
    bulk buyers are deferred and only verified against candidates generated from other buyers. Pairs
    supported only by deferred buyers are found by intersecting ``min_customers`` of their baskets.
    The result is exact; ``bulk_size`` only selects the counting strategy for each basket.
    """
    purchases = get_dated_purchases(
        open_tables(spark, source), "customer_id", "product_id"
    )
    items = materialize(
        purchases.selectExpr(*_BASKET_KEY, "product_id AS product").distinct()
    )
    baskets, products = materialize_all(
        items.groupBy(*_BASKET_KEY).agg(F.count("*").alias("size")),
        items.groupBy("product")
        .agg(
            F.count("*").alias("baskets"),
            F.count_distinct("customer_id").alias("buyers"),
        )
        .filter(F.col("buyers") >= min_customers),
    )
    max_size = F.max("size").over(Window.partitionBy("customer_id"))
    bulk_baskets = measured(
        baskets.filter(F.col("size") > bulk_size).withColumn("load", max_size)
    )
    eligible = lookup(items, products.select("product"), "product", "left_semi")
    eligible = materialize(lookup(eligible, bulk_baskets, _BASKET_KEY, keys_from=items))

    support = materialize(
        _count_support_by_customer(eligible, min_customers)
        .groupBy(*_PAIR_KEY)
        .agg(F.count_distinct("customer_id").alias("customers"), *sums("baskets"))
        .filter(F.col("customers") >= min_customers)
    )
    expected_baskets = ratio(
        F.expr("double(baskets_a) * baskets_b"), baskets.groupBy().count().scalar()
    )
    return enrich_pairs(support, products, "product").select(
        *_PAIR_KEY,
        "customers",
        "baskets",
        ratio("baskets", expected_baskets).alias("lift"),
    )


def _count_support_by_customer(items: DataFrame, min_customers: int) -> DataFrame:
    """Count ``baskets`` by pair and customer. Counts are complete for pairs that can qualify."""
    # The collected list is bounded by the number of calendar days.
    bulk_purchases = materialize(
        items.filter("load IS NOT NULL")
        .groupBy(*_CUSTOMER_PRODUCT_KEY, "load")
        .agg(F.collect_list("day").alias("days"))
    )
    deferred_buyers = _select_deferred_buyers(bulk_purchases, min_customers)
    items = lookup(items, deferred_buyers, _CUSTOMER_PRODUCT_KEY).withColumn(
        "is_open", F.expr(_NOT_DEFERRED_PREDICATE)
    )
    direct_support, deferred_pairs = materialize_all(
        generate_candidate_pairs(
            items.filter("is_open"), _BASKET_KEY, "product", F.expr("coalesce(size, 1)")
        )
        .groupBy(*_PAIR_KEY, "customer_id")
        .agg(F.count("*").alias("baskets")),
        _generate_deferred_pairs(items.filter("load IS NOT NULL"), min_customers),
    )
    unverified = _find_customers_to_verify(
        union_all([direct_support, deferred_pairs]), deferred_buyers, min_customers
    )
    verified_support = (
        enrich_pairs(
            unverified, bulk_purchases.drop("load"), "product", "inner", ["customer_id"]
        )
        .selectExpr(
            *_PAIR_KEY,
            "customer_id",
            "size(array_intersect(days_a, days_b)) AS baskets",
        )
        .filter("baskets > 0")
    )
    return direct_support.unionByName(verified_support)


def _select_deferred_buyers(bulk_purchases: DataFrame, min_customers: int) -> DataFrame:
    """Select each product's largest bulk buyers to defer from pair expansion.

    ``held`` is the buyer's rank and ``ahead`` lists the baskets of higher-ranked buyers. A buyer is
    deferred if there are fewer intersections with those baskets than pairs to expand.
    """
    rank_window = Window.partitionBy("product").orderBy(F.desc("load"), "customer_id")
    preceding_window = rank_window.rowsBetween(Window.unboundedPreceding, -1)
    baskets = F.expr(
        "transform(days, day -> struct(held, xxhash64(customer_id, day) AS basket))"
    )
    return materialize(
        bulk_purchases.withColumn("held", F.row_number().over(rank_window))
        .filter(F.col("held") <= _MAX_DEFERRED_BUYERS)
        .withColumn("ahead", F.flatten(F.collect_list(baskets).over(preceding_window)))
        .filter(
            f"held < {min_customers} OR pow(size(ahead), {min_customers - 1}) < load"
        )
        .select(*_CUSTOMER_PRODUCT_KEY, "held", "ahead")
    )


def _generate_deferred_pairs(bulk_items: DataFrame, min_customers: int) -> DataFrame:
    """Generate candidates covering every qualifying pair whose lowest-ranked buyer is deferred.

    The pair's other buyers all rank higher. A deferred item is therefore paired with its basket's
    non-deferred items, and with the deferred ones that share enough higher-ranked baskets with it.
    """
    deferred = bulk_items.filter(F.col("held") >= min_customers)
    non_deferred = bulk_items.filter("is_open")
    mixed_pairs = generate_candidate_pairs(
        non_deferred, _BASKET_KEY, "product", F.col("size"), deferred, "<>"
    )
    intersections = deferred.withColumn("part", F.xxhash64(*_BASKET_KEY))
    for _ in range(min_customers - 1):
        intersections = intersections.withColumn(
            "other", F.expr("explode(filter(ahead, b -> b.held < held))")
        )
        updated_columns = {
            "part": F.xxhash64("part", "other.basket"),
            "held": F.col("other.held"),
        }
        intersections = intersections.withColumns(updated_columns)
    intersections = materialize(intersections.select("part", "product"))
    multi_item_groups = measured(
        intersections.groupBy("part").count().filter("count > 1")
    )
    group_items = lookup(intersections, multi_item_groups, "part", "inner")
    intersection_pairs = generate_candidate_pairs(
        group_items, ["part"], "product", F.col("count")
    )
    sorted_pair = [
        F.least(*_PAIR_KEY).alias("product_a"),
        F.greatest(*_PAIR_KEY).alias("product_b"),
    ]
    return (
        mixed_pairs.select(sorted_pair)
        .union(intersection_pairs.select(*_PAIR_KEY))
        .distinct()
    )


def _find_customers_to_verify(
    pairs: DataFrame, deferred_buyers: DataFrame, min_customers: int
) -> DataFrame:
    """Return the deferred buyers of each pair whose support could reach ``min_customers``."""
    deferred_by_product = measured(
        deferred_buyers.groupBy("product").agg(
            F.collect_list("customer_id").alias("held")
        )
    )
    candidates = pairs.groupBy(*_PAIR_KEY).agg(
        F.count("customer_id").alias("customers")
    )
    deferred_ids = F.expr(
        "array_union(coalesce(held_a, array()), coalesce(held_b, array()))"
    )
    return materialize(
        enrich_pairs(candidates, deferred_by_product, "product", keys_from=pairs)
        .filter(F.col("customers") + F.size(deferred_ids) >= min_customers)
        .select(*_PAIR_KEY, F.explode(deferred_ids).alias("customer_id"))
    )
