"""Jobs that exclude duplicate and invalid purchases from the KPIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup, measured
from tillstar.plans.shop import DIMENSIONS, SHOP_STAR
from tillstar.quality.keys import MEMBER_KEY, count_key_usage
from tillstar.schema import FACT_COLUMNS, FACT_VALUE_COLUMNS, check_columns
from tillstar.scratch import materialize
from tillstar.session import map_concurrently
from tillstar.sources import Source, Tables, open_tables
from tillstar.warehouse import SqlView, open_warehouse

DEDUPED_TABLE = "facts_deduped"
CHECKED_TABLE = "facts_checked"
CLEAN_TABLE = "facts_clean"
QUARANTINE_TABLE = "facts_quarantine"

MEASURE_RULES = {
    "negative_visits": "visits < 0",
    "zero_quantity": "quantity = 0",
    "bad_return_rate": "return_rate NOT BETWEEN 0 AND 1",
}

_PASSED_VIEW = SqlView(
    f"SELECT * EXCEPT (failed, reasons) FROM {{{CHECKED_TABLE}}} WHERE failed = 0"
)
_FAILED_VIEW = SqlView(
    f"SELECT * EXCEPT (failed) FROM {{{CHECKED_TABLE}}} WHERE failed = 1"
)


def deduplicate_purchases(facts: DataFrame) -> DataFrame:
    """Deduplicate purchases, keeping the lowest id and the original row count as ``copies``."""
    return (
        facts.groupBy(*FACT_VALUE_COLUMNS)
        .agg(F.min("fact_id").alias("fact_id"), F.count("*").alias("copies"))
        .select(*FACT_COLUMNS, "copies")
    )


def dedupe_facts(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Write deduplicated purchases, each with its lowest id and original row count (``copies``).

    Rows are duplicates if they match on every column except the id, which also catches purchases
    that were re-entered under a new id.
    """
    purchases = deduplicate_purchases(open_tables(spark, source)["fact_sales"])
    return open_warehouse(spark, location).save(DEDUPED_TABLE, purchases)


def with_rule_violations(tables: Tables) -> DataFrame:
    """Return each fact row once, with its violated rules in ``reasons``. Nulls violate no rule.

    Facts are joined to the small set of orphan keys rather than to the full dimensions, which
    avoids shuffling the wide fact rows even when a dimension is large.
    """
    facts = tables["fact_sales"]
    orphans = materialize(
        count_key_usage(tables)
        .filter("member_id IS NOT NULL AND copies = 0")
        .select(*MEMBER_KEY)
    )
    # Size each dimension's orphans separately so one large set does not inflate all seven estimates.
    orphan_dfs = [orphans.filter(F.col("dimension") == dim.table) for dim in DIMENSIONS]
    flagged, conditions = facts, {}
    for dimension, orphan_ids in zip(
        DIMENSIONS, map_concurrently(facts.sparkSession, measured, orphan_dfs)
    ):
        rule = f"orphan_{dimension.table.removeprefix('dim_')}"
        orphan_flags = orphan_ids.selectExpr(
            f"member_id AS {dimension.key}", f"true AS {rule}"
        )
        flagged = lookup(flagged, orphan_flags, dimension.key, keys_from=facts)
        conditions[rule] = rule
    violations_sql = ", ".join(
        f"IF({condition}, array('{rule}'), array())"
        for rule, condition in (conditions | MEASURE_RULES).items()
    )
    return flagged.select(
        *facts.columns, F.expr(f"concat({violations_sql}) AS reasons")
    )


def validate_facts(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Split purchases into clean and quarantined rows, and return the quarantined ids and reasons.

    Both sets are written in one pass as partitions of one table, and each is exposed as a view.
    Raises SchemaError before anything is written if a column is missing or has the wrong type.
    """
    tables = open_tables(spark, source)
    map_concurrently(
        spark,
        lambda name: check_columns(name, tables[name], exact_types=True),
        SHOP_STAR.tables,
    )
    validated = with_rule_violations(tables).withColumn(
        "failed", F.expr("int(size(reasons) > 0)")
    )
    warehouse = open_warehouse(spark, location)
    with warehouse.transaction() as txn:
        txn.replace(CHECKED_TABLE, validated, {"failed": "failed"}, shuffle=False)
        txn.define_view(CLEAN_TABLE, _PASSED_VIEW)
        txn.define_view(QUARANTINE_TABLE, _FAILED_VIEW)
    return warehouse[QUARANTINE_TABLE].select("fact_id", "reasons")
