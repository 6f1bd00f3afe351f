"""Building blocks for finding co-occurring items."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup
from tillstar.session import get_shuffle_partitions

SIDES = ("a", "b")
_ITEMS_PER_TILE = 256


def _add_side_suffix(
    df: DataFrame, side: str, shared_columns: Sequence[str]
) -> DataFrame:
    side_columns = [name for name in df.columns if name not in shared_columns]
    return df.withColumnsRenamed({name: f"{name}_{side}" for name in side_columns})


def generate_candidate_pairs(
    df: DataFrame,
    group: Sequence[str],
    item_column: str,
    group_size: Column,
    right_df: DataFrame | None = None,
    comparison_op: str = "<",
) -> DataFrame:
    """Self-join ``df`` within each group to build item pairs, with columns suffixed _a and _b.

    Apply a prefix filter to ``df`` first. Groups that are still large are split into tiles by their
    (estimated) ``group_size`` and joined across many tasks. Pass ``right_df`` to take the second
    item from another DataFrame. The default ``comparison_op`` puts the smaller item first.
    """
    num_tiles = F.ceil(group_size / _ITEMS_PER_TILE).cast("int")
    join_keys = [*group, "_tile"]
    replicated = df.withColumn("_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
    tiled = (right_df or df).withColumn("_tile", F.pmod(F.hash(item_column), num_tiles))
    # The output is larger than the input, so partitions must not be coalesced by input size.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    left, right = (
        _add_side_suffix(side_df, side, join_keys).repartition(
            num_partitions, *join_keys
        )
        for side_df, side in zip((replicated, tiled), SIDES)
    )
    pairs = left.join(right.hint("merge"), join_keys).drop("_tile")
    return pairs.filter(f"{item_column}_a {comparison_op} {item_column}_b")


def enrich_pairs(
    pairs: DataFrame,
    table: DataFrame,
    item_column: str,
    how: str = "left",
    extra_keys: Sequence[str] = (),
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join both items of each pair to ``table``, adding its columns suffixed _a and _b."""
    keys_from = pairs if keys_from is None else keys_from
    for side in SIDES:
        join_keys = [*extra_keys, f"{item_column}_{side}"]
        pairs = lookup(
            pairs,
            _add_side_suffix(table, side, extra_keys),
            join_keys,
            how,
            keys_from=keys_from,
        )
    return pairs
