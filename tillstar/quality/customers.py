"""Audits that reconcile stored customer data with purchase history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.reshape import union_all
from tillstar.plans.shop import SHOP_STAR
from tillstar.sources import Source, open_tables


def customer_counter_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers whose stored transaction count differs from their distinct purchase count."""
    tables = open_tables(spark, source)
    purchases = tables["fact_sales"].select("customer_id", "fact_id").distinct()
    customers = tables["dim_customer"].selectExpr(
        "customer_id", "customer_txn_count", "1 AS listed"
    )
    return (
        union_all([purchases, customers])
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.expr("count(listed) > 0 AS in_dimension"),
            F.expr("max(customer_txn_count) AS stored_count"),
            F.expr("count(fact_id) AS counted"),
        )
        .withColumn("difference", F.expr("counted - zeroifnull(stored_count)"))
        .filter("difference <> 0")
    )


def customer_profile_conflicts(
    spark: SparkSession,
    source: Source,
    attributes: Sequence[str] = ("education", "gender", "age_group"),
) -> DataFrame:
    """Return customers whose purchases have conflicting attribute values, counting null as a value.

    These conflicts cause customer shares to sum to more than 100%. ``latest_label`` is the most
    recently loaded non-null value.
    """
    return (
        SHOP_STAR.providing(*attributes)
        .weighted(open_tables(spark, source), ["customer_id", "fact_id", *attributes])
        .filter("customer_id IS NOT NULL")
        # Reduce to one row per profile, so label cardinality bounds what is collected below.
        .groupBy("customer_id", *attributes)
        .agg(F.max("fact_id").alias("last_id"))
        .groupBy("customer_id")
        .agg(F.array(*map(_summarize_attribute, attributes)).alias("summaries"))
        .select("customer_id", F.inline("summaries"))
        .filter("group_count > 1")
        .select("attribute", "customer_id", "group_count", "labels", "latest_label")
    )


def _summarize_attribute(attribute: str) -> Column:
    """Build an aggregate expression that summarizes one attribute across a customer's profiles."""
    labels = F.sort_array(F.collect_set(attribute))
    has_null = F.max(F.col(attribute).isNull().cast("int"))
    # Bitwise NOT reverses the id order, so min picks the latest id, then the smallest label on ties.
    latest = F.expr(
        f"min(struct(~last_id, {attribute})) FILTER (WHERE {attribute} IS NOT NULL)"
    )
    return F.struct(
        F.lit(attribute).alias("attribute"),
        (F.size(labels) + has_null).alias("group_count"),
        labels.alias("labels"),
        latest[attribute].alias("latest_label"),
    )
