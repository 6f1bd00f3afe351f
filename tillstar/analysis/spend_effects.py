"""Drivers of average spend."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import (
    MOMENT_COLUMNS,
    mean_from_moments,
    ratio,
    spend_moments,
    sum_squared_deviations,
    sums,
)
from tillstar.operators.reshape import create_literal_df, stack, union_all
from tillstar.plans.shop import get_spend_rows
from tillstar.schema import DISCOUNTED, NOT_DISCOUNTED
from tillstar.sources import Source, open_tables

DESCRIPTIVE_ATTRIBUTES = (
    ("year", "month", "day_of_week"),
    ("country", "customer_status", "category", "discount_used"),
    ("education", "employment_status", "gender", "age_group"),
)


def spend_drivers(
    spark: SparkSession,
    source: Source,
    families: Sequence[Sequence[str]] = DESCRIPTIVE_ATTRIBUTES,
) -> DataFrame:
    """Compute each attribute's range of group means and the share of spend variance it explains.

    Each entry in ``families`` is a grouping set. Purchases are aggregated once per grouping set
    rather than once per attribute, so choose sets with low combined cardinality.
    """
    attributes = [name for grouping_set in families for name in grouping_set]
    group_labels = {
        name: F.expr(f"IF(grouping({name}) = 0, struct(string({name}) AS label), NULL)")
        for name in attributes
    }
    moments_df = (
        get_spend_rows(open_tables(spark, source), attributes)
        .groupingSets([list(grouping_set) for grouping_set in families], *attributes)
        .agg(
            *spend_moments(),
            *[label.alias(f"_{name}") for name, label in group_labels.items()],
        )
    )
    unpivot_expr = stack(
        {name: F.col(f"_{name}") for name in attributes}, "attribute", "group"
    )
    window = Window.partitionBy("attribute")
    overall_mean = ratio(F.sum("cents").over(window), F.sum("n").over(window) * 100.0)
    means_df = (
        moments_df.select(unpivot_expr, *MOMENT_COLUMNS)
        .filter("group IS NOT NULL")
        .groupBy("attribute", "group")
        .agg(*sums(*MOMENT_COLUMNS))
        .withColumn("mean", mean_from_moments())
        .withColumn("explained", F.col("n") * (F.col("mean") - overall_mean) ** 2)
    )
    attributes_df = create_literal_df(
        spark, [(name,) for name in attributes], "attribute string"
    )
    explained_share = ratio("explained", sum_squared_deviations())
    return (
        union_all([means_df, attributes_df])
        .groupBy("attribute")
        .agg(
            F.count("mean").alias("group_count"),
            F.min("mean").alias("lowest_mean"),
            F.max("mean").alias("highest_mean"),
            *sums("explained", *MOMENT_COLUMNS),
        )
        .withColumn(
            "explained_share",
            F.when(explained_share > 1, 1.0).otherwise(explained_share),
        )
        .drop("explained", *MOMENT_COLUMNS)
    )


def discount_effect_by_category(
    spark: SparkSession,
    source: Source,
    by: Sequence[str] = ("category", "customer_status"),
) -> DataFrame:
    """Run Welch's t-test on discounted versus non-discounted spend for each ``by`` group.

    The statistic is null if either sample has fewer than two purchases or both have zero variance.
    """
    samples = {"yes": DISCOUNTED, "no": NOT_DISCOUNTED}
    pivot_exprs = [
        F.max(F.when(F.col("discount_used") == label, F.col(stat))).alias(
            f"{stat}_{suffix}"
        )
        for stat in ("n", "mean", "error")
        for suffix, label in samples.items()
    ]
    return (
        get_spend_rows(open_tables(spark, source), [*by, "discount_used"])
        .filter(F.col("discount_used").isin(*samples.values()))
        .groupBy(*by, "discount_used")
        .agg(*spend_moments())
        .withColumn("mean", mean_from_moments())
        .withColumn("error", ratio(sum_squared_deviations(), F.expr("(n - 1D) * n")))
        .groupBy(*by)
        .agg(*pivot_exprs)
        .selectExpr(
            *by,
            "zeroifnull(n_yes) AS n_yes",
            "zeroifnull(n_no) AS n_no",
            "mean_yes",
            "mean_no",
            "try_divide(mean_yes - mean_no, sqrt(error_yes + error_no)) AS t_statistic",
        )
    )


def spend_change_decomposition(
    spark: SparkSession,
    source: Source,
    segment: Sequence[str] = ("category", "discount_used"),
) -> DataFrame:
    """Decompose the year-over-year change in mean spend into additive mix and rate effects.

    ``mix_effect`` comes from purchases shifting between segments, ``rate_effect`` from spend
    changing within them. A segment present in only one of the two years has no rate effect.
    """
    segments_df = (
        get_spend_rows(open_tables(spark, source), ["year", *segment])
        .filter("year IS NOT NULL")
        .groupBy("year", *segment)
        .agg(*spend_moments())
        .withColumn("mean", mean_from_moments())
        .withColumn("share", ratio("n", F.sum("n").over(Window.partitionBy("year"))))
        .withColumn("figures", F.struct("share", "mean"))
    )
    yoy_stack_expr = "stack(2, bigint(year), figures, NULL, year + 1L, NULL, figures) AS (year, now, before)"
    yoy_df = (
        segments_df.selectExpr(*segment, yoy_stack_expr)
        .groupBy("year", *segment)
        .agg(
            F.expr("zeroifnull(max(now.share)) AS share"),
            F.expr("zeroifnull(max(before.share)) AS share_before"),
            F.expr("coalesce(max(now.mean), max(before.mean)) AS mean"),
            F.expr("coalesce(max(before.mean), max(now.mean)) AS mean_before"),
        )
    )
    return (
        yoy_df.groupBy("year")
        .agg(
            F.expr("sum(share * mean) AS avg_spend"),
            F.expr("sum(share_before * mean_before) AS previous_avg_spend"),
            F.expr(
                "sum((share - share_before) * (mean + mean_before) / 2) AS mix_effect"
            ),
            F.expr(
                "sum((mean - mean_before) * (share + share_before) / 2) AS rate_effect"
            ),
            F.expr("max(share) > 0 AND max(share_before) > 0 AS has_both_years"),
        )
        .filter("has_both_years")
        .withColumn("year", F.col("year").cast("int"))
        .drop("has_both_years")
    )
