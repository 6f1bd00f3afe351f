"""Distinct entity counts and percentages per group."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import percentage


def all_subsets(columns: Sequence[str]) -> list[tuple[str, ...]]:
    return [
        subset
        for size in range(len(columns) + 1)
        for subset in combinations(columns, size)
    ]


def compute_entity_shares(
    df: DataFrame, entity_column: str, by: Sequence[str], *, subtotals: bool = False
) -> DataFrame:
    """Count distinct ``entities`` per ``by`` group, and their ``percent`` of all non-null entities.

    An entity counts in every group where it appears, so percentages can add up to more than 100.
    Rows with a null entity count as one entity in their group, but are excluded from ``known``.
    ``subtotals`` adds rows for every subset of ``by``, identified by ``grouping_id``.

    The grand total is another grouping set in the same aggregation, so the input is read once.
    """
    grouping_sets = all_subsets(by) if subtotals else [by, ()]
    if subtotals:
        df = df.select(entity_column, *by).distinct()
    counts = df.groupingSets([list(columns) for columns in grouping_sets], *by).agg(
        F.grouping_id().alias("grouping_id"),
        F.count_distinct(entity_column).alias("known"),
        F.max(F.col(entity_column).isNull().cast("int")).alias("anonymous"),
    )
    # The maximum is the grand total, since no group's distinct count can exceed it.
    total = F.max("known").over(Window.partitionBy())
    shares = counts.withColumn("entities", F.expr("known + anonymous")).select(
        *by,
        "grouping_id",
        "known",
        "entities",
        percentage("entities", total).alias("percent")
    )
    return shares if subtotals else shares.filter("grouping_id = 0").drop("grouping_id")
