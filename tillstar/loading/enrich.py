"""Join the fact table to a single dimension, for extracts that do not need the full star."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans import shop
from tillstar.plans.star import Dimension
from tillstar.schema import FACT_COLUMNS
from tillstar.sources import Source, open_tables


def enrich_facts(
    spark: SparkSession, source: Source, dimension: Dimension
) -> DataFrame:
    """Return all fact columns followed by the attributes of ``dimension`` (null if unmatched)."""
    star = shop.SHOP_STAR.providing(*dimension.attributes)
    return star.view(open_tables(spark, source), [*FACT_COLUMNS, *dimension.attributes])


def facts_with_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return purchases with their date, weekday, week, month and year."""
    return enrich_facts(spark, source, shop.DATE)


def facts_with_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return purchases with their country and city."""
    return enrich_facts(spark, source, shop.LOCATION)


def facts_with_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return purchases with the customer's status and transaction count."""
    return enrich_facts(spark, source, shop.CUSTOMER)


def facts_with_product(spark: SparkSession, source: Source) -> DataFrame:
    """Return purchases with the product's code, name, category and list price."""
    return enrich_facts(spark, source, shop.PRODUCT)


def facts_with_discount(spark: SparkSession, source: Source) -> DataFrame:
    """Return purchases with an indicator of whether a discount was used."""
    return enrich_facts(spark, source, shop.DISCOUNT)


def facts_with_socio(spark: SparkSession, source: Source) -> DataFrame:
    """Return purchases with the customer's education and employment status."""
    return enrich_facts(spark, source, shop.SOCIO)


def facts_with_demo(spark: SparkSession, source: Source) -> DataFrame:
    """Return purchases with the customer's gender and age group."""
    return enrich_facts(spark, source, shop.DEMO)
