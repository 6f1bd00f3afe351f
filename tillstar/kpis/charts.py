"""Data series for the KPI charts, usable with any plotting tool."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import TOTAL_COLUMNS, avg_spend, conversion_rate, sums
from tillstar.functions.text import as_label
from tillstar.kpis.report import KpiSummary
from tillstar.kpis.share import customer_shares
from tillstar.operators.reshape import union_all
from tillstar.plans.shop import aggregate_kpi_totals
from tillstar.scratch import materialize
from tillstar.sources import Source, Tables, open_tables

CHARTS = ("spend_by_discount", "conversion_by_year", "share_by_education")


def build_spend_series(totals_df: DataFrame, attribute: str) -> DataFrame:
    """Build a bar series of mean spend by ``attribute``, including a bar for the null group."""
    grouped_df = totals_df.groupBy(attribute).agg(*sums(*TOTAL_COLUMNS))
    return grouped_df.select(
        as_label(attribute).alias("label"), avg_spend().alias("value")
    )


def build_conversion_series(totals_df: DataFrame) -> DataFrame:
    """Build a monthly conversion series per non-null year, omitting months without purchases."""
    monthly_df = (
        totals_df.filter("year IS NOT NULL")
        .groupBy("year", "month")
        .agg(*sums(*TOTAL_COLUMNS))
    )
    series = as_label("year").alias("series")
    return monthly_df.select(series, "month", conversion_rate().alias("value"))


def build_share_series(shares_df: DataFrame, attribute: str) -> DataFrame:
    """Build a bar series of shares by ``attribute``, dropping the null group without rescaling."""
    return shares_df.selectExpr(
        f"string({attribute}) AS label", "pct_of_customers AS value"
    ).dropna()


def build_published_charts(summary: KpiSummary) -> dict[str, DataFrame]:
    """Build the series for the three published charts, keyed by chart name."""
    series = (
        build_spend_series(summary.totals, "discount_used"),
        build_conversion_series(summary.totals),
        build_share_series(summary.education_shares, "education"),
    )
    return dict(zip(CHARTS, series))


def union_chart_series(charts: Tables) -> DataFrame:
    """Union the three charts into one table of ``chart``, ``series``, ``label`` and ``value``."""
    points_df = union_all(
        charts[name].withColumn("chart", F.lit(name)) for name in CHARTS
    )
    return points_df.selectExpr(
        "chart", "series", "coalesce(label, string(month)) AS label", "value"
    )


def chart_spend_by_discount(spark: SparkSession, source: Source) -> DataFrame:
    """Return a bar series of mean spend by discount use."""
    return build_spend_series(
        aggregate_kpi_totals(open_tables(spark, source), ["discount_used"]),
        "discount_used",
    )


def chart_spend_by_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Return a bar series of mean spend by day of week (1 = Monday, 7 = Sunday)."""
    return build_spend_series(
        aggregate_kpi_totals(open_tables(spark, source), ["day_of_week"]), "day_of_week"
    )


def chart_conversion_by_year(
    spark: SparkSession, source: Source, wide: bool = False
) -> DataFrame:
    """Return each year's monthly conversion series. If ``wide``, pivot to one column per year."""
    series_df = build_conversion_series(
        aggregate_kpi_totals(open_tables(spark, source), ["year", "month"])
    )
    return (
        materialize(series_df).groupBy("month").pivot("series").max("value")
        if wide
        else series_df
    )


def chart_share_by_education(spark: SparkSession, source: Source) -> DataFrame:
    """Return a bar series of customer share by non-null education level."""
    return build_share_series(
        customer_shares(open_tables(spark, source), ["education"]), "education"
    )
