"""Drop tables and views, and report row counts before and after."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.reshape import create_literal_df, union_all
from tillstar.warehouse.inspection import get_row_counts
from tillstar.warehouse.store import Warehouse


def drop_relations(
    spark: SparkSession, location: str, names: Collection[str]
) -> DataFrame:
    """Permanently drop the named relations, if they exist, from the warehouse at ``location``.

    Returns every relation that existed before the drop, with its row count before the drop and in
    the reopened warehouse. A count is null if the relation is unreadable. Counts are evaluated
    lazily, and only once for relations unaffected by the drop.
    """
    before = Warehouse(spark, location, read_only=True)
    Warehouse(spark, location).drop(*names)
    after = Warehouse(spark, location, read_only=True)

    readable_before = set(filter(before.is_readable, before))
    readable_after = set(filter(after.is_readable, before))
    unchanged = {
        name
        for name in readable_before & readable_after
        if before.version(name) == after.version(name)
    }
    relation_rows = [(name, before.is_view(name), None, None) for name in before]
    schema = "relation_name string, is_view boolean, rows_before long, rows_after long"
    report_dfs = [create_literal_df(spark, relation_rows, schema)]
    for warehouse, names_to_count, columns in (
        (after, unchanged, ("rows_before", "rows_after")),
        (before, readable_before - unchanged, ("rows_before",)),
        (after, readable_after - unchanged, ("rows_after",)),
    ):
        if names_to_count:
            exprs = [
                "table_name AS relation_name",
                *(f"row_count AS {column}" for column in columns),
            ]
            report_dfs.append(
                get_row_counts(warehouse, sorted(names_to_count)).selectExpr(*exprs)
            )
    exprs = [F.max(name).alias(name) for name in report_dfs[0].columns[1:]]
    return union_all(report_dfs).groupBy("relation_name").agg(*exprs)
