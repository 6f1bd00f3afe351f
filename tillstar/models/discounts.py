"""Discount propensity scoring and estimation of the causal effect of discounts on spend."""

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import WEIGHT_COLUMN, sums
from tillstar.models.classifiers import (
    FEATURES_COLUMN,
    LABEL_COLUMN,
    fit_classifier,
    load_model,
    save_model,
    with_probability,
)
from tillstar.operators.joins import lookup, measured
from tillstar.plans.shop import SHOP_STAR
from tillstar.schema import DISCOUNTED, NOT_DISCOUNTED
from tillstar.scratch import materialize
from tillstar.sources import Source, Tables, open_tables
from tillstar.warehouse import open_warehouse

PROPENSITY_MODEL = "discount_propensity"

_CATEGORICAL_FEATURES = ("month", "category", "age_group", "employment_status")
_PRICE_BAND = "floor(4 * ln(1 + product_price))"


def _with_known_discount(df: DataFrame) -> DataFrame:
    known_df = df.filter(F.col("discount_used").isin(DISCOUNTED, NOT_DISCOUNTED))
    return known_df.withColumn("discounted", F.col("discount_used") == DISCOUNTED)


def _with_propensity_features(df: DataFrame) -> DataFrame:
    """Keep rows with known discount use and add their features as a ``situation`` struct."""
    categorical_cols = [
        F.col(name).cast("string").alias(name) for name in _CATEGORICAL_FEATURES
    ]
    price_band = F.expr(f"string({_PRICE_BAND}) AS price_band")
    return _with_known_discount(df).withColumn(
        "situation", F.struct(*categorical_cols, price_band)
    )


def discount_propensity(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    from_year: int = 2024,
) -> DataFrame:
    """Predict the probability of discount use for each purchase from ``from_year`` onwards.

    The model is trained on earlier years, using only season, product and customer profile features.
    It is saved to the warehouse and reloaded for scoring.
    """
    tables = open_tables(spark, source)
    warehouse = open_warehouse(spark, location)
    columns = ["year", "discount_used", "product_price", *_CATEGORICAL_FEATURES]
    is_recent = F.col("year") >= from_year

    examples_df = materialize(
        _with_propensity_features(SHOP_STAR.weighted(tables, columns))
        .groupBy(
            is_recent.alias("is_recent"),
            "situation",
            F.col("discounted").alias(LABEL_COLUMN),
        )
        .agg(*sums(WEIGHT_COLUMN))
    )
    training_df = examples_df.filter("NOT is_recent").select(
        "situation.*", LABEL_COLUMN, WEIGHT_COLUMN
    )
    encoder = FeatureHasher(
        inputCols=[*_CATEGORICAL_FEATURES, "price_band"],
        outputCol=FEATURES_COLUMN,
        numFeatures=1 << 12,
    )
    save_model(warehouse, PROPENSITY_MODEL, fit_classifier(training_df, encoder))

    # Purchases with identical features get the same score, so score each combination only once.
    features_df = (
        examples_df.filter("is_recent")
        .select("situation")
        .distinct()
        .select("*", "situation.*")
    )
    scored_df = with_probability(load_model(warehouse, PROPENSITY_MODEL), features_df)
    score_lookup_df = materialize(scored_df.select("situation", "probability"))
    recent_df = _with_propensity_features(
        SHOP_STAR.view(tables, ["fact_id", *columns]).filter(is_recent)
    )
    return lookup(recent_df, score_lookup_df, "situation").select(
        "fact_id", "discounted", "probability"
    )


def discount_uplift(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the causal effect of a discount on each customer's spend, with its standard error.

    Discount use correlates with expensive products, sale months and certain customers. This
    confounds ``naive_difference``, the raw difference between a customer's mean spend with and
    without a discount. Instead, discount use and spend are residualized against comparable purchases
    and the customer's own mean, and the effect is the regression slope of the residuals. Each slope
    is then shrunk towards ``pooled_uplift`` according to its variance (empirical Bayes). Customers
    without both discounted and undiscounted purchases get the pooled estimate.
    """
    tables = open_tables(spark, source)
    return _estimate_uplift(
        tables, tables["fact_sales"].withColumn("randomized", F.lit(False))
    )


def campaign_uplift(
    spark: SparkSession, source: Source, trial_only: bool = False
) -> DataFrame:
    """Estimate ``discount_uplift`` for a campaign in which some discounts were randomly assigned.

    Randomized purchases are compared only with each other. ``trial_only`` excludes all other
    purchases, which reduces precision but rules out unobserved confounding.
    """
    tables = open_tables(spark, source)
    sales_df = tables["campaign_sales"].withColumnRenamed("sale_id", "fact_id")
    return _estimate_uplift(
        tables, sales_df.filter("randomized") if trial_only else sales_df
    )


def _estimate_uplift(tables: Tables, facts_df: DataFrame) -> DataFrame:
    attributes = ["discount_used", "month", "category", "product_price"]
    columns = ["fact_id", "customer_id", "randomized", "spend_per_txn", *attributes]
    enriched_df = SHOP_STAR.providing(*attributes).weighted(tables, columns, facts_df)
    stratum_expr = f"xxhash64(randomized IS TRUE, month, category, {_PRICE_BAND})"
    # Deduplicate purchases, since repeated rows are not independent observations.
    purchases_df = materialize(
        _with_known_discount(enriched_df)
        .filter("customer_id IS NOT NULL AND spend_per_txn IS NOT NULL")
        .groupBy("fact_id", "customer_id", "discounted", "spend_per_txn")
        .agg(F.expr(f"min({stratum_expr}) AS kind"))
        .withColumns(
            {
                "used": F.expr("int(discounted)"),
                "spend": F.expr("double(spend_per_txn)"),
            }
        )
        .select("customer_id", "kind", "used", "spend")
    )
    return _shrink_effects(materialize(_compute_residual_moments(purchases_df)))


def _compute_residual_moments(purchases_df: DataFrame) -> DataFrame:
    """Compute per-customer centred sums of products of residual discount use (x) and spend (y)."""
    stratum_means_df = measured(
        purchases_df.groupBy("kind").agg(
            F.avg("used").alias("usual_use"), F.avg("spend").alias("usual_spend")
        )
    )
    mean_diff_expr = (
        "avg(spend) FILTER (WHERE used = 1) - avg(spend) FILTER (WHERE used = 0)"
    )
    return (
        lookup(purchases_df, stratum_means_df, "kind")
        .withColumns(
            {"x": F.expr("used - usual_use"), "y": F.expr("spend - usual_spend")}
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchases"),
            F.sum("used").alias("discounted_purchases"),
            F.expr(mean_diff_expr).alias("naive_difference"),
            *[
                F.expr(f"count(*) * covar_pop({a}, {b}) AS {a}{b}")
                for a, b in ("xx", "xy", "yy")
            ],
        )
        .withColumn("informative", F.expr("naive_difference IS NOT NULL AND xx > 1e-9"))
    )


def _shrink_effects(moments_df: DataFrame) -> DataFrame:
    """Shrink per-customer slopes using a random-effects model (DerSimonian and Laird, 1986)."""
    stats = (
        moments_df.filter("informative")
        .selectExpr(
            "count(*) AS customers",
            "sum(xx) AS information",
            "sum(xx) - sum(xx * xx) / sum(xx) AS leverage",
            "sum(xy) / sum(xx) AS pooled",
            "sum(xy * xy / xx) - pow(sum(xy), 2) / sum(xx) AS disagreement",
            "greatest(try_divide(sum(yy - xy * xy / xx), sum(purchases - 2)), 0) AS noise",
        )
        .selectExpr(
            "*",
            "IF(customers > 1, greatest((disagreement - (customers - 1) * noise) / leverage, 0), 0)"
            " AS spread",
        )
        .first()
    )
    pooled_slope = F.lit(stats.pooled).cast("double")
    signal = F.when(F.col("informative"), F.col("xx") * stats.spread)
    reliability = F.zeroifnull(F.try_divide(signal, signal + stats.noise))
    customer_slope = F.coalesce(F.expr("IF(informative, xy / xx, NULL)"), pooled_slope)
    pooled_variance = stats.noise / stats.information if stats.information else None
    return moments_df.select(
        "customer_id",
        "purchases",
        "discounted_purchases",
        "naive_difference",
        pooled_slope.alias("pooled_uplift"),
        (pooled_slope + reliability * (customer_slope - pooled_slope)).alias("uplift"),
        F.sqrt(
            (1 - reliability) * stats.spread + (1 - reliability) ** 2 * pooled_variance
        ).alias("std_error"),
    )
