"""Exact order statistics per group, without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import WEIGHT_COLUMN
from tillstar.operators.joins import lookup, measured
from tillstar.operators.ordering import range_partition

VALUE_COUNT_COLUMN = "value_count"
_GROUP_COLUMN = "_quantile_group"


def get_values_at_ranks(
    df: DataFrame, group: Sequence[str], value_column: str, ranks: Mapping[str, Column]
) -> DataFrame:
    """Return one row per group with its ``value_count`` and the value at each named rank.

    Each row counts ``weight`` times, and nulls are ignored. Ranks are zero-based, ascending, and
    given as expressions over ``value_count``. Only distinct values are sorted.
    """
    histogram = (
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*group, value_column)
        .agg(F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN))
    )
    ordered = range_partition(histogram, [value_column], group)
    group_key = F.struct(*group).alias(_GROUP_COLUMN)
    keyed = ordered.rows.select(group_key, WEIGHT_COLUMN)
    counts = keyed.groupBy(_GROUP_COLUMN).agg(
        F.sum(WEIGHT_COLUMN).alias(VALUE_COUNT_COLUMN)
    )
    cumulative = ordered.annotate(
        running_totals={"_through": F.col(WEIGHT_COLUMN)}
    ).rows
    min_rank = F.col("_through") - F.col(WEIGHT_COLUMN)
    max_rank = F.col("_through") - 1
    aggregates = [
        F.max(F.when(rank.between(min_rank, max_rank), F.col(value_column))).alias(name)
        for name, rank in ranks.items()
    ]
    return (
        lookup(
            cumulative.select("*", group_key),
            measured(counts),
            _GROUP_COLUMN,
            keys_from=keyed,
        )
        .groupBy(*group, VALUE_COUNT_COLUMN)
        .agg(*aggregates)
    )


def compute_lower_medians(
    df: DataFrame, group: Sequence[str], value_column: str, alias: str
) -> DataFrame:
    """Return each group's median as ``alias``, using the lower middle value for even counts."""
    median_rank = F.expr(f"({VALUE_COUNT_COLUMN} - 1) div 2")
    return get_values_at_ranks(df, group, value_column, {alias: median_rank}).drop(
        VALUE_COUNT_COLUMN
    )


def compute_percentiles(
    df: DataFrame, group: Sequence[str], value_column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's ``value_count`` and interpolated percentiles, named ``p50`` and so on."""
    ranks, percentile_exprs = {}, []
    for percentile in percentiles:
        position = f"({VALUE_COUNT_COLUMN} - 1) * {percentile}"
        lower = f"_below_{percentile}"
        upper = f"_above_{percentile}"
        ranks[lower] = F.expr(f"{position} div 100")
        ranks[upper] = F.expr(f"({position} + 99) div 100")
        percentile_exprs.append(
            f"double({lower} + ({upper} - {lower}) * ({position} % 100) / 100) AS p{percentile}"
        )
    return get_values_at_ranks(df, group, value_column, ranks).selectExpr(
        *group, VALUE_COUNT_COLUMN, *percentile_exprs
    )
