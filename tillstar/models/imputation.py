"""Imputation of missing customer education levels."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import WEIGHT_COLUMN
from tillstar.operators.joins import lookup
from tillstar.plans.shop import SHOP_STAR
from tillstar.scratch import materialize
from tillstar.sources import Source, Tables, open_tables

# Grouping columns and vote weight of each peer group, from most to least specific.
_PEER_GROUP_WEIGHTS = {
    ("age_group", "employment_status", "spend_band"): 4.0,
    ("age_group", "spend_band"): 2.0,
    ("age_group", "employment_status"): 1.0,
    (): 0.1,
}
_PROFILE_COLUMNS = ("age_group", "employment_status", "spend_band")
_HALF_WEIGHT_PEER_COUNT = 30


def impute_education(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's known education level, if any, and the level predicted from peers.

    The prediction is a weighted vote of peers grouped by age, employment status and spend band.
    Voting is leave-one-out, so rows with a known value can measure accuracy without target leakage.
    """
    customers_df = materialize(_build_profiles(open_tables(spark, source)))
    predictions_df = materialize(
        _predict_leave_one_out(customers_df.groupBy("profile").count())
    )
    return lookup(customers_df, predictions_df, "profile").selectExpr(
        "customer_id", "profile.education AS known_education", "predicted_education"
    )


def _weighted_mode(value_col: str, weight_col: str) -> Column:
    """Return an aggregate for the highest-weighted non-null value; ties go to the smallest value."""
    mode_expr = f"min(struct(-{weight_col}, {value_col})) FILTER (WHERE {value_col} IS NOT NULL)"
    return F.expr(mode_expr)[value_col].alias(value_col)


def _build_profiles(tables: Tables) -> DataFrame:
    """Build a ``profile`` struct per customer with their features and most frequent education."""
    purchase_stats_df = materialize(
        tables["fact_sales"]
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "socio_id", "demo_id")
        .agg(
            F.count("*").alias("rows"),
            F.count("spend_per_txn").alias("spend_count"),
            F.sum("spend_per_txn").alias("spend_sum"),
        )
    )
    spend_band_expr = (
        "floor(4 * ln(try_divide(sum(spend_sum), sum(spend_count)))) AS spend_band"
    )
    customers_df = purchase_stats_df.groupBy("customer_id").agg(F.expr(spend_band_expr))
    # Every join match counts towards the education mode. Features ignore how often a dimension key
    # is duplicated, because that could leak the target (education) into them.
    for attribute in ("education", "employment_status", "age_group"):
        weight_expr = f"rows * {WEIGHT_COLUMN}" if attribute == "education" else "rows"
        join_attributes = (
            ["education", "age_group"] if attribute == "education" else [attribute]
        )
        mode_df = (
            SHOP_STAR.providing(*join_attributes)
            .weighted(tables, ["customer_id", attribute, "rows"], purchase_stats_df)
            .groupBy("customer_id", attribute)
            .agg(F.expr(f"sum({weight_expr}) AS votes"))
            .groupBy("customer_id")
            .agg(_weighted_mode(attribute, "votes"))
        )
        customers_df = customers_df.join(mode_df, "customer_id")
    return customers_df.select(
        "customer_id", F.struct(*_PROFILE_COLUMNS, "education").alias("profile")
    )


def _predict_leave_one_out(profile_counts_df: DataFrame) -> DataFrame:
    """Predict each profile's education by weighted vote, excluding one customer with that profile."""
    peer_groups = []
    for level, (group_cols, weight) in enumerate(_PEER_GROUP_WEIGHTS.items()):
        group_key = F.to_json(
            F.struct(F.lit(level), *[f"profile.{name}" for name in group_cols])
        )
        peer_groups.append(
            F.struct(group_key.alias("peers"), F.lit(weight).alias("say"))
        )
    memberships_df = profile_counts_df.select(
        "profile", "count", F.inline(F.array(*peer_groups))
    )
    vote_counts_df = (
        memberships_df.filter("profile.education IS NOT NULL")
        .groupBy("peers", F.col("profile.education").alias("predicted_education"))
        .agg(F.sum("count").alias("voters"))
        .withColumn("turnout", F.sum("voters").over(Window.partitionBy("peers")))
    )
    votes_expr = "voters - int(predicted_education <=> profile.education)"
    total_votes_expr = "turnout - int(profile.education IS NOT NULL)"
    # Sum as decimals so that ties do not depend on the order of addition.
    score_expr = f"CAST(say * ({votes_expr}) / ({total_votes_expr} + {_HALF_WEIGHT_PEER_COUNT}) AS DECIMAL(20, 18))"
    return (
        memberships_df.join(vote_counts_df, "peers")
        .groupBy("profile", "predicted_education")
        .agg(F.expr(f"sum({score_expr}) AS score"))
        .groupBy("profile")
        .agg(_weighted_mode("predicted_education", "score"))
    )
