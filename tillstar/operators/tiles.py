"""Bucketed joins of wide rows to large tables, without shuffling the wide rows.

Every shuffle join moves all columns again, at several times their size in Parquet. Here the rows
are materialized once into similarly sized buckets (tiles), and each tile receives only the lookup
rows that match its keys.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tillstar.operators.reshape import create_literal_df
from tillstar.scratch import materialize_buckets
from tillstar.session import default_settings

ROWS_PER_TILE = 400_000

_TILE_COLUMN = "_tile"
_SETTINGS = {
    # Sides co-partitioned by tile can be joined on the tile and a key without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Each task sorts its input by tile, and rows take ten times their Parquet size in the sort.
    "spark.sql.files.maxPartitionBytes": "16m",
}


@dataclass(frozen=True)
class Tiles:
    """Bucketed ``rows`` that are read by one task per tile. Create with ``in_tiles``."""

    rows: DataFrame
    count: int

    def join(
        self, rows: DataFrame, table: DataFrame, key: str, how: str = "left"
    ) -> DataFrame:
        """Join ``table``, as in ``lookup``, to the tiled rows or to an earlier join of them.

        Keys are deduplicated per tile before the lookup, which avoids skew.
        """
        tile_keys = self.rows.select(_TILE_COLUMN, key).distinct()
        matches = tile_keys.join(table, key).repartition(self.count, _TILE_COLUMN)
        return rows.join(matches.hint("shuffle_hash"), [_TILE_COLUMN, key], how)


def count_required_tiles(rows: DataFrame, group: Sequence[str]) -> dict[tuple, int]:
    """Return the number of tiles each ``group`` needs.

    Groups are collected to the driver, so they must be as few as a table's directories or files.
    """
    sizes = rows.groupBy(*group).count().collect()
    return {tuple(values): math.ceil(size / ROWS_PER_TILE) for *values, size in sizes}


@contextmanager
def in_tiles(
    rows: DataFrame, group: Sequence[str], spread_by: str, needed: Mapping[tuple, int]
) -> Iterator[Tiles]:
    """Materialize ``rows`` into tiles of one ``group`` each. Run their joins inside the block.

    ``needed`` maps each group to its tile count. A group with several tiles is split by the integer
    column ``spread_by``, which is dropped before writing.
    """
    spark = rows.sparkSession
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_buckets = min(sum(needed.values()) or 1, max_buckets)
    bucket_keys = cycle(_find_distinct_bucket_keys(spark, num_buckets))
    fields = [
        StructField(f"_tiled_{name}", rows.schema[name].dataType) for name in group
    ]
    group_buckets = create_literal_df(
        spark,
        [
            (*values, list(islice(bucket_keys, num_tiles)))
            for values, num_tiles in needed.items()
        ],
        StructType([*fields, StructField("_labels", ArrayType(LongType()))]),
    )
    same_group = [F.col(name).eqNullSafe(F.col(f"_tiled_{name}")) for name in group]
    bucket_key = F.get(
        "_labels", F.pmod(spread_by, F.array_size("_labels")).cast("int")
    )
    keyed = rows.join(F.broadcast(group_buckets), same_group, "left").select(
        *rows.drop(spread_by).columns, F.zeroifnull(bucket_key).alias(_TILE_COLUMN)
    )
    with default_settings(spark, _SETTINGS):
        yield Tiles(materialize_buckets(keyed, _TILE_COLUMN, num_buckets), num_buckets)


def _find_distinct_bucket_keys(spark: SparkSession, num_buckets: int) -> list[int]:
    """Return integers that hash to distinct buckets. Consecutive integers would collide."""
    candidates = spark.range(20 * num_buckets, numPartitions=1)
    min_keys = candidates.groupBy(F.pmod(F.hash("id"), num_buckets)).agg(F.min("id"))
    return sorted(key for _, key in min_keys.collect())
