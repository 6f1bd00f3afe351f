"""Audits of referential integrity and key uniqueness, which the source does not enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import sums
from tillstar.operators.joins import lookup
from tillstar.operators.reshape import create_literal_df, union_all
from tillstar.plans.shop import DIMENSIONS
from tillstar.plans.star import Dimension
from tillstar.scratch import materialize
from tillstar.session import map_concurrently
from tillstar.sources import Source, Tables, open_tables

MEMBER_KEY = ["dimension", "member_id"]


def get_dimension_members(tables: Tables, dimension: Dimension) -> DataFrame:
    """Return a dimension's rows keyed by ``MEMBER_KEY``, so that dimensions can be unioned."""
    return tables[dimension.table].selectExpr(
        f"'{dimension.table}' AS dimension",
        f"{dimension.key} AS member_id",
        *dimension.attributes,
    )


def count_key_usage(
    tables: Tables,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    facts: DataFrame | None = None,
    weight: str = "1L",
) -> DataFrame:
    """Count ``fact_rows`` and dimension rows (``copies``) per dimension and key on either side.

    All dimensions share one scan of the facts and one aggregation, which avoids join skew from hot
    keys.
    """
    facts = tables["fact_sales"] if facts is None else facts
    keys_sql = ", ".join(dim.key for dim in dimensions)
    fact_keys = facts.selectExpr(
        f"posexplode(array({keys_sql})) AS (index, member_id)",
        f"{weight} AS fact_rows",
        "0 AS copies",
    )

    def get_dimension_keys(index: int) -> DataFrame:
        members = get_dimension_members(tables, dimensions[index])
        return members.selectExpr(
            f"{index} AS index", "member_id", "0L AS fact_rows", "1 AS copies"
        )

    dimension_name = F.lit([dim.table for dim in dimensions])[F.col("index")]
    return (
        union_all(
            [
                fact_keys,
                *map_concurrently(
                    facts.sparkSession, get_dimension_keys, range(len(dimensions))
                ),
            ]
        )
        .groupBy("index", "member_id")
        .agg(*sums("fact_rows", "copies"))
        .select(dimension_name.alias("dimension"), "member_id", "fact_rows", "copies")
    )


def foreign_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count facts with null, orphan or matched keys, plus orphan and unused ids, per dimension."""
    names = [(dim.table,) for dim in DIMENSIONS]
    all_dimensions = create_literal_df(spark, names, "dimension string")
    is_orphan = "member_id IS NOT NULL AND copies = 0"
    return (
        union_all([count_key_usage(open_tables(spark, source)), all_dimensions])
        .groupBy("dimension")
        .agg(
            F.expr("sum(IF(member_id IS NULL, zeroifnull(fact_rows), 0)) AS null_rows"),
            F.expr(f"sum(IF({is_orphan}, fact_rows, 0)) AS orphan_rows"),
            F.expr(
                "sum(IF(member_id IS NOT NULL AND copies > 0, fact_rows, 0)) AS matched_rows"
            ),
            F.expr(f"count_if({is_orphan}) AS orphan_ids"),
            F.expr("count_if(fact_rows = 0) AS unused_ids"),
        )
    )


def dimension_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return each duplicate dimension key with the rows its fan-out alone adds to the star view."""
    tables = open_tables(spark, source)
    duplicate_keys = materialize(count_key_usage(tables).filter("copies > 1"))
    duplicate_rows = union_all(
        lookup(
            get_dimension_members(tables, dim),
            duplicate_keys.select(*MEMBER_KEY),
            MEMBER_KEY,
            "left_semi",
        ).select(*MEMBER_KEY, F.to_json(F.struct(*dim.attributes)).alias("content"))
        for dim in DIMENSIONS
    )
    version_counts = duplicate_rows.groupBy(*MEMBER_KEY).agg(
        F.count_distinct("content").alias("versions")
    )
    return duplicate_keys.join(version_counts, MEMBER_KEY).selectExpr(
        *MEMBER_KEY,
        "copies",
        "versions",
        "fact_rows",
        "fact_rows * (copies - 1) AS extra_rows",
    )
