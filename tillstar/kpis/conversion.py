"""Conversion rate: purchases per 100 visits, always computed as a ratio of totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import conversion_rate
from tillstar.functions.text import format_ratio
from tillstar.operators.ordering import with_row_numbers
from tillstar.plans.shop import SHOP_STAR, aggregate_kpi_totals
from tillstar.sources import Source, open_tables


def conversion_by(spark: SparkSession, source: Source, by: Sequence[str]) -> DataFrame:
    """Return the conversion rate grouped by the given star view columns."""
    return aggregate_kpi_totals(open_tables(spark, source), by).select(
        *by, conversion_rate()
    )


def conversion_overall(spark: SparkSession, source: Source) -> DataFrame:
    """Return the overall conversion rate as a number and as a string such as ``7.50%``."""
    return aggregate_kpi_totals(open_tables(spark, source), []).select(
        conversion_rate().alias("conversion_rate_percent"),
        format_ratio(F.col("purchases") * 100, "visits_sum", "%").alias("display"),
    )


def conversion_by_discount(spark: SparkSession, source: Source) -> DataFrame:
    """Return the conversion rate with and without a discount."""
    return conversion_by(spark, source, ["discount_used"])


def conversion_by_city(spark: SparkSession, source: Source) -> DataFrame:
    """Return the conversion rate per city, or null for a city with no recorded visits."""
    return conversion_by(spark, source, ["country", "city"])


def conversion_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return the conversion rate per month with purchases, in chronological order, nulls last."""
    return with_row_numbers(
        conversion_by(spark, source, ["year", "month"]), "year", "month"
    )


def conversion_in_year(
    spark: SparkSession, source: Source, year: int = 2024
) -> DataFrame:
    """Return monthly conversion rates for ``year``. The filter is pushed down to the first join."""
    return conversion_by(spark, source, ["year", "month"]).filter(F.col("year") == year)


def years_with_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct years in the monthly series, including null."""
    return SHOP_STAR.combinations(open_tables(spark, source), ["year"])
