"""Data profiling for the star schema's columns and labels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillstar.functions.measures import WEIGHT_COLUMN
from tillstar.functions.text import normalize_label
from tillstar.operators.joins import lookup
from tillstar.operators.reshape import create_literal_df, stack, union_all
from tillstar.plans.shop import ATTRIBUTES, DIMENSIONS, FOREIGN_KEYS, SHOP_STAR
from tillstar.quality.keys import MEMBER_KEY, count_key_usage, get_dimension_members
from tillstar.scratch import materialize
from tillstar.sources import Source, Tables, open_tables

LABEL_ATTRIBUTES = (
    "country",
    "city",
    "customer_status",
    "category",
    "discount_used",
    "education",
    "employment_status",
    "gender",
    "age_group",
)


def _unpivot_attributes(tables: Tables, attributes: tuple[str, ...]) -> DataFrame:
    """Unpivot to one row per dimension row and attribute, with the value in ``label``."""
    unpivoted_dfs = []
    for dimension in DIMENSIONS:
        if columns := {
            name: F.expr(f"string({name})") for name in dimension.provides(attributes)
        }:
            members = get_dimension_members(tables, dimension)
            unpivoted_dfs.append(
                members.select(*MEMBER_KEY, stack(columns, "attribute", "label"))
            )
    return union_all(unpivoted_dfs)


def _count_fact_values(tables: Tables) -> DataFrame:
    fact_columns = [name for name in SHOP_STAR.columns if name not in ATTRIBUTES]
    weighted_facts = SHOP_STAR.weighted(tables, fact_columns)
    stack_args = [
        (
            f"'{name}', bigint({name}), string(NULL)"
            if isinstance(weighted_facts.schema[name].dataType, IntegralType)
            else f"'{name}', bigint(NULL), string({name})"
        )
        for name in fact_columns
    ]
    stack_sql = f"stack({len(fact_columns)}, {', '.join(stack_args)}) AS (column_name, number, text)"
    return (
        weighted_facts.selectExpr(stack_sql, WEIGHT_COLUMN)
        .groupBy("column_name", "number", "text")
        .agg(F.sum(WEIGHT_COLUMN).alias("rows"))
        .selectExpr(
            "column_name", "number IS NOT NULL OR text IS NOT NULL AS filled", "rows"
        )
    )


def _count_attribute_values(tables: Tables) -> DataFrame:
    key_usage = count_key_usage(
        tables, facts=SHOP_STAR.weighted(tables, FOREIGN_KEYS), weight=WEIGHT_COLUMN
    )
    rows_per_copy = materialize(
        key_usage.filter("fact_rows > 0 AND copies > 0").selectExpr(
            *MEMBER_KEY, "fact_rows div copies rows"
        )
    )
    return (
        lookup(
            _unpivot_attributes(tables, ATTRIBUTES), rows_per_copy, MEMBER_KEY, "inner"
        )
        .groupBy("attribute", "label")
        .agg(F.sum("rows").alias("rows"))
        .selectExpr("attribute AS column_name", "label IS NOT NULL AS filled", "rows")
    )


def star_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each star view column's null count, exact distinct count and top value frequency.

    Facts are counted by key before dimension attributes are joined, so a long product name is
    processed once per product rather than once per purchase.
    """
    tables = open_tables(spark, source)
    all_columns = create_literal_df(
        spark,
        [(name, False, 0) for name in SHOP_STAR.columns],
        "column_name string, filled boolean, rows bigint",
    )
    return (
        union_all(
            [_count_fact_values(tables), _count_attribute_values(tables), all_columns]
        )
        .groupBy("column_name")
        .agg(
            F.expr("sum(rows) AS rows"),
            F.expr("sum(IF(filled, rows, 0)) AS filled_rows"),
            F.expr("count_if(filled) AS distinct_count"),
            F.expr("max(IF(filled, rows, 0)) AS top_count"),
        )
        .withColumn("row_count", F.max("rows").over(Window.partitionBy()))
        .withColumn("null_count", F.expr("row_count - filled_rows"))
        .select("column_name", "row_count", "null_count", "distinct_count", "top_count")
    )


def label_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find labels that differ only in case, leading or trailing spaces, or Unicode normalization.

    Such variants split a KPI group. ``preferred_label`` is the variant with the most purchases.
    """
    tables = open_tables(spark, source)
    key_usage = count_key_usage(
        tables, SHOP_STAR.providing(*LABEL_ATTRIBUTES).dimensions
    )
    key_usage = materialize(key_usage.filter("copies > 0").drop("copies"))
    labels = _unpivot_attributes(tables, LABEL_ATTRIBUTES).filter("label IS NOT NULL")
    variant_window = Window.partitionBy("attribute", "normal_form")
    frequency_window = variant_window.orderBy(F.desc("purchases"), "label")
    return (
        lookup(labels.distinct(), key_usage, MEMBER_KEY, keys_from=labels)
        .groupBy("attribute", "label")
        .agg(F.sum("fact_rows").alias("purchases"))
        .withColumn("normal_form", normalize_label("label"))
        .withColumn("preferred_label", F.first("label").over(frequency_window))
        .withColumn("spellings", F.count("*").over(variant_window))
        .filter("spellings > 1")
        .select("attribute", "label", "normal_form", "purchases", "preferred_label")
    )
