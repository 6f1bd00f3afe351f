"""Build a conformed copy of the star schema and compare its KPIs with the raw data."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import (
    TOTAL_COLUMNS,
    WEIGHT_COLUMN,
    avg_spend,
    conversion_rate,
    percentage,
    sums,
)
from tillstar.operators.joins import lookup
from tillstar.operators.reshape import stack
from tillstar.plans.shop import DIMENSIONS, SHOP_STAR, STAR_VIEW, aggregate_kpi_totals
from tillstar.plans.star import Dimension, Star
from tillstar.quality.cleaning import deduplicate_purchases
from tillstar.quality.profile import LABEL_ATTRIBUTES, label_variants
from tillstar.scratch import materialize
from tillstar.session import get_shuffle_partitions
from tillstar.sources import Source, Tables, open_tables
from tillstar.warehouse import open_warehouse
from tillstar.warehouse.inspection import get_row_counts

PREFIX = "clean_"
CLEAN_VIEW = PREFIX + STAR_VIEW
REMOVED_ROWS_TABLE = PREFIX + "removed_rows"
CLEAN_STAR = Star(
    PREFIX + SHOP_STAR.fact,
    tuple(replace(dim, table=PREFIX + dim.table) for dim in SHOP_STAR.dimensions),
    SHOP_STAR.columns,
)

_COMPARISON_ATTRIBUTES = (
    "discount_used",
    "customer_status",
    "education",
    "gender",
    "age_group",
)

log = logging.getLogger(__name__)


def conform_star(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Publish a star schema with deduplicated facts, unique dimension keys and standardized labels.

    Its tables and view are prefixed with ``clean_`` so they can share a warehouse with the raw
    ones, and ``clean_removed_rows`` counts the rows removed from each table. Nothing is published
    unless the view has exactly one row per purchase. Returns the three KPIs per label for both the
    raw and the clean data.
    """
    raw = open_tables(spark, source)
    warehouse = open_warehouse(spark, location)
    label_mapping = materialize(
        label_variants(spark, raw).filter("label <> preferred_label")
    )
    cleaned = {
        dim.table: _conformed(raw[dim.table], dim, label_mapping) for dim in DIMENSIONS
    }
    cleaned[SHOP_STAR.fact] = deduplicate_purchases(raw[SHOP_STAR.fact]).drop("copies")
    with warehouse.transaction() as txn:
        txn.replace_all({PREFIX + name: rows for name, rows in cleaned.items()})
        staged = {
            name: warehouse.scan(txn.definition(PREFIX + name)) for name in cleaned
        }
        _check_grain(staged)
        txn.replace(REMOVED_ROWS_TABLE, _count_removed_rows(raw, staged))
        txn.define_view(CLEAN_VIEW, CLEAN_STAR)
    for row in warehouse[REMOVED_ROWS_TABLE].collect():
        log.info(
            "%s: removed %d of %d rows", row.table_name, row.removed_rows, row.raw_rows
        )
    return _compute_kpis_by_label("raw", raw, SHOP_STAR).union(
        _compute_kpis_by_label("clean", warehouse, CLEAN_STAR)
    )


def _conformed(
    rows: DataFrame, dimension: Dimension, label_mapping: DataFrame
) -> DataFrame:
    """Standardize a dimension's labels and deduplicate by key, keeping the row that sorts last."""
    for name in dimension.provides(LABEL_ATTRIBUTES):
        attribute_mapping = label_mapping.filter(F.col("attribute") == name)
        joined = lookup(
            rows,
            attribute_mapping.selectExpr(f"label AS {name}", "preferred_label"),
            name,
        )
        rows = joined.withColumn(name, F.coalesce("preferred_label", name)).select(
            rows.columns
        )
    max_row = F.max(F.struct(*dimension.attributes)).alias("greatest")
    return rows.groupBy(dimension.key).agg(max_row).select(dimension.key, "greatest.*")


def _check_grain(tables: Tables) -> None:
    if not SHOP_STAR.weighted(tables, []).filter(F.col(WEIGHT_COLUMN) != 1).isEmpty():
        raise RuntimeError(
            "the cleaned star would still show a purchase more than once"
        )


def _count_removed_rows(raw: Tables, clean: Tables) -> DataFrame:
    raw_counts = get_row_counts(raw, SHOP_STAR.tables).withColumnRenamed(
        "row_count", "raw_rows"
    )
    counts = raw_counts.join(get_row_counts(clean, SHOP_STAR.tables), "table_name")
    return counts.selectExpr(
        "table_name", "raw_rows", "raw_rows - row_count AS removed_rows"
    )


def _aggregate_by_customer(tables: Tables, star: Star) -> DataFrame:
    """Aggregate the view's totals by customer and comparison labels, partitioned by customer.

    Purchases are pre-aggregated before the join to the customer dimension, so only totals are
    shuffled and even the most active account has just one row per combination of labels.
    """
    (customer_dim,) = star.providing("customer_status").dimensions
    star_without_customer = replace(
        star, dimensions=tuple(dim for dim in star.dimensions if dim != customer_dim)
    )
    label_columns = [
        name for name in _COMPARISON_ATTRIBUTES if name not in customer_dim.attributes
    ]
    statuses = customer_dim.counted_rows(tables, _COMPARISON_ATTRIBUTES)
    # The next groupBy needs no shuffle, so each task holds both the partial and final aggregation.
    num_partitions = 2 * get_shuffle_partitions(statuses.sparkSession)
    return (
        aggregate_kpi_totals(
            tables, [*label_columns, customer_dim.key], star_without_customer
        )
        .repartition(num_partitions, customer_dim.key)
        .join(statuses, customer_dim.key, "left")
        .withColumns(
            {
                name: F.expr(f"{name} * coalesce({customer_dim.copies}, 1)")
                for name in TOTAL_COLUMNS
            }
        )
    )


def _compute_kpis_by_label(stage: str, tables: Tables, star: Star) -> DataFrame:
    """Compute the KPIs per label for all attributes in a single pass.

    An extra attribute with a constant label provides the total count of non-null customers.
    """
    labels = {name: F.col(name) for name in _COMPARISON_ATTRIBUTES} | {
        "everyone": F.lit("")
    }
    total_customers = F.max("known").over(Window.partitionBy())
    return (
        _aggregate_by_customer(tables, star)
        .select(stack(labels, "attribute", "label"), "customer_id", *TOTAL_COLUMNS)
        .groupBy("attribute", "label", "customer_id")
        .agg(*sums(*TOTAL_COLUMNS))
        .groupBy("attribute", "label")
        .agg(
            *sums(*TOTAL_COLUMNS),
            F.count("*").alias("customers"),
            F.count("customer_id").alias("known"),
        )
        .select(
            F.lit(stage).alias("stage"),
            "attribute",
            "label",
            "purchases",
            avg_spend(),
            conversion_rate(),
            percentage("customers", total_customers).alias("pct_of_customers"),
        )
        .filter("attribute <> 'everyone'")
    )
