"""Recommendations for products that a customer has not yet purchased."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import sums
from tillstar.operators.joins import (
    SALT_COLUMN,
    Salting,
    fits_broadcast,
    lookup,
    measured,
)
from tillstar.operators.ordering import range_partition
from tillstar.operators.reshape import repeat_rows, union_all
from tillstar.plans.history import get_dated_purchases, find_consecutive_product_pairs
from tillstar.scratch import materialize, materialize_all
from tillstar.sources import Source, open_tables
from tillstar.warehouse import open_warehouse

RECOMMENDATIONS_TABLE = "recommendations"
EVIDENCE_PER_TASK = 1_000_000


def product_recommendations(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    cutoff: date = date(2024, 7, 1),
    top: int = 10,
    min_confidence: float = 0.02,
) -> DataFrame:
    """Compute and save each customer's ``top`` new products, based on purchases before ``cutoff``.

    A product's score is its popularity (share of all customers) plus a boost from each association
    rule whose antecedent the customer has purchased. Rules are mined from consecutive purchases, and
    the boost grows with the rule's confidence and the antecedent's purchase count. Without a matching
    rule only popularity counts, so the only candidates that need scoring are rule consequents and
    the most popular products that the customer has not purchased.
    """
    history_df = get_dated_purchases(
        open_tables(spark, source), "customer_id", "product_id"
    )
    history_df = history_df.filter(F.col("day") < F.lit(cutoff))
    purchased_df, pairs_df = materialize_all(
        history_df.groupBy("customer_id", "product_id").agg(
            F.count("*").alias("times_bought")
        ),
        find_consecutive_product_pairs(history_df, min_supporters=2),
    )
    # The ``depth`` most popular products include at least ``top`` that the customer has not bought.
    customers_df = materialize(
        purchased_df.groupBy("customer_id").agg((F.count("*") + top).alias("depth"))
    )
    popularity_df = _rank_by_popularity(purchased_df, customers_df)
    rules_df = _build_association_rules(pairs_df, min_confidence)
    rules_df = materialize(lookup(rules_df, popularity_df.drop("place"), "product_id"))

    # Candidate generation fans out, so size partitions by estimated output rows, not input rows.
    num_rule_rows, num_popularity_rows = _estimate_evidence_rows(
        customers_df, popularity_df, rules_df
    )
    rule_candidates_df = _repartition_and_lookup(
        purchased_df.withColumnRenamed("product_id", "given"),
        rules_df,
        "given",
        num_rule_rows,
    )
    ranks_df = repeat_rows(
        _repartition_for_evidence(customers_df, num_popularity_rows, "customer_id"),
        "depth",
        "place",
    )
    popular_candidates_df = _repartition_and_lookup(
        ranks_df, popularity_df, "place", num_popularity_rows
    )
    rule_boost = F.expr("confidence * ln(1 + times_bought) AS pull")
    evidence_df = union_all(
        [
            rule_candidates_df.select(
                "customer_id", "product_id", "popularity", rule_boost
            ),
            popular_candidates_df.select("customer_id", "product_id", "popularity"),
            purchased_df,
        ]
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    recommendations_df = (
        _repartition_for_evidence(
            evidence_df,
            num_rule_rows + 2 * num_popularity_rows,
            "customer_id",
            "product_id",
        )
        .groupBy("customer_id", "product_id")
        .agg(
            F.expr("max(popularity) + zeroifnull(sum(pull)) AS score"),
            *sums("times_bought"),
        )
        .filter("times_bought IS NULL")
        .withColumn("position", F.row_number().over(rank_window))
        .select("customer_id", "position", "product_id", "score")
        .filter(F.col("position") <= top)
    )
    return open_warehouse(spark, location).save(
        RECOMMENDATIONS_TABLE, recommendations_df
    )


def _estimate_evidence_rows(
    customers_df: DataFrame, popularity_df: DataFrame, rules_df: DataFrame
) -> tuple[int, int]:
    """Estimate the number of rule-based and of popularity-based candidate rows."""
    customer_count, total_depth = customers_df.agg(F.count("*"), F.sum("depth")).first()
    antecedents_df = (
        rules_df.groupBy(F.expr("given AS product_id"))
        .count()
        .join(popularity_df, "product_id")
    )
    (rules_per_customer,) = antecedents_df.selectExpr("sum(count * popularity)").first()
    return round((rules_per_customer or 0) * customer_count), total_depth or 0


def _repartition_for_evidence(
    df: DataFrame, estimated_rows: int, *keys: str
) -> DataFrame:
    """Repartition ``df`` for the estimated output size, with at least one partition per core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(parallelism, estimated_rows // EVIDENCE_PER_TASK + 1), *keys
    )


def _repartition_and_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, estimated_rows: int
) -> DataFrame:
    """Inner join customer rows to ``lookup_df``, with partitions sized for the estimated output."""
    if fits_broadcast(lookup_df):
        return lookup(
            _repartition_for_evidence(df, estimated_rows, "customer_id", join_key),
            lookup_df,
            join_key,
            "inner",
        )
    salting = Salting.for_rows(df, [join_key])
    salted_df = _repartition_for_evidence(
        salting.deal(df, F.xxhash64("customer_id")),
        estimated_rows,
        join_key,
        SALT_COLUMN,
    )
    return salted_df.join(salting.copy(lookup_df), [join_key, SALT_COLUMN]).drop(
        SALT_COLUMN
    )


def _rank_by_popularity(purchased_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return each product's popularity (share of all customers) and its rank as ``place``."""
    products_df = purchased_df.groupBy("product_id").agg(
        (-F.count("*")).alias("most_buyers_first")
    )
    partitioned = range_partition(products_df, ["most_buyers_first", "product_id"])
    popularity = -F.col("most_buyers_first") / customers_df.groupBy().count().scalar()
    return materialize(
        partitioned.annotate(running_totals={"place": F.lit(1)}).rows.select(
            "place", "product_id", popularity.alias("popularity")
        )
    )


def _build_association_rules(pairs_df: DataFrame, min_confidence: float) -> DataFrame:
    """Build ``given`` -> ``product_id`` rules that meet ``min_confidence`` from product pairs."""
    directed_pairs_df = pairs_df.selectExpr(
        "stack(2, product_a, product_b, product_b, product_a) AS (given, product_id)",
        "supporters",
    )
    total_support_df = measured(
        directed_pairs_df.groupBy("given").agg(
            F.sum("supporters").alias("all_supporters")
        )
    )
    return (
        lookup(directed_pairs_df, total_support_df, "given")
        .selectExpr("given", "product_id", "supporters / all_supporters AS confidence")
        .filter(F.col("confidence") >= min_confidence)
    )
