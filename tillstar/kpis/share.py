"""Customer share: the percentage of all customers who purchased under each demographic profile.

Profiles are recorded per purchase, so a customer can appear in several groups and shares can sum
to more than 100%. Purchases with a null customer ID count as one customer within their group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.ordering import with_row_numbers
from tillstar.operators.reshape import fill_null_group
from tillstar.operators.shares import compute_entity_shares
from tillstar.plans.shop import SHOP_STAR
from tillstar.plans.star import Star
from tillstar.sources import Source, Tables, open_tables

# Chart labels for customers with an unknown demographic profile.
UNKNOWN_EDUCATION = "Nepojasnjena izobrazba"
UNKNOWN_AGE = "Unknown"


def customer_shares(
    tables: Tables,
    by: Sequence[str],
    *,
    subtotals: bool = False,
    star: Star = SHOP_STAR
) -> DataFrame:
    """Return ``customers`` and ``pct_of_customers`` grouped by the given dimension attributes."""
    weighted_df = star.providing(*by).weighted(tables, ["customer_id", *by])
    shares_df = compute_entity_shares(
        weighted_df, "customer_id", by, subtotals=subtotals
    )
    return shares_df.withColumnsRenamed(
        {"entities": "customers", "percent": "pct_of_customers"}
    )


def _share_by(spark: SparkSession, source: Source, attribute: str) -> DataFrame:
    return customer_shares(open_tables(spark, source), [attribute]).drop(
        "known", "customers"
    )


def distinct_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact distinct count of purchasing customers, the denominator of every share."""
    facts_df = open_tables(spark, source)["fact_sales"]
    return facts_df.agg(F.count_distinct("customer_id").alias("total_customers"))


def customer_education_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct (customer, education) pairs counted in the education shares."""
    return SHOP_STAR.combinations(
        open_tables(spark, source), ["customer_id", "education"]
    )


def customer_share_by_education(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer share by education level, ordered by label."""
    return with_row_numbers(_share_by(spark, source, "education"), "education")


def customer_share_by_employment(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer share by employment status, ordered by label."""
    return with_row_numbers(
        _share_by(spark, source, "employment_status"), "employment_status"
    )


def customer_share_by_age(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer share by age group, ordered by label."""
    return with_row_numbers(_share_by(spark, source, "age_group"), "age_group")


def customer_share_by_gender(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer share by gender, ordered by label. No label is treated as a subtotal."""
    return with_row_numbers(_share_by(spark, source, "gender"), "gender")


def share_by_known_education(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer share by education, dropping the null group without rescaling."""
    return _share_by(spark, source, "education").dropna()


def share_by_education_filled(
    spark: SparkSession, source: Source, label: str = UNKNOWN_EDUCATION
) -> DataFrame:
    """Return customer share by education for charts, showing the null group as ``label``."""
    return fill_null_group(_share_by(spark, source, "education"), "education", label)


def share_by_age_filled(
    spark: SparkSession, source: Source, label: str = UNKNOWN_AGE
) -> DataFrame:
    """Return customer share by age group for charts, showing the null group as ``label``."""
    return fill_null_group(_share_by(spark, source, "age_group"), "age_group", label)


def customer_share_cube(
    spark: SparkSession,
    source: Source,
    by: Sequence[str] = ("education", "gender", "age_group"),
) -> DataFrame:
    """Return a customer share cube over ``by``. Each subtotal counts distinct customers."""
    return customer_shares(open_tables(spark, source), by, subtotals=True).drop("known")
