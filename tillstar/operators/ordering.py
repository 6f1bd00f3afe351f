"""Window functions over groups of any size.

A standard window sends a whole group to one task. Here the sorted rows are split into partitions
of bounded size, so a large group spans many. Windows run within a partition, one task each, and
one summary row per partition carries state across partition boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstar.scratch import materialize

ROWS_PER_SLICE = 500_000

_PARTITION_COLUMN = "_slice"
_GROUP_COLUMN = "_ordered_group"
# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


@dataclass(frozen=True)
class OrderedRows:
    """Rows sorted ascending by ``order`` within each ``group``. Create with ``range_partition``."""

    sliced: DataFrame
    group: tuple[str, ...]
    order: tuple[str, ...]
    slices: int

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_PARTITION_COLUMN)

    def keep(self, condition: Column | str) -> "OrderedRows":
        """Filter by ``condition`` and materialize, preserving the order without another sort."""
        return replace(self, sliced=materialize(self.sliced.filter(condition)))

    def annotate(
        self,
        *,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
        running_totals: Mapping[str, Column] | None = None,
    ) -> "OrderedRows":
        """Add lag (``previous``), lead (``following``) and inclusive running total columns.

        The lag is null for the first row of a group, and the lead is null for the last.
        """
        # Assign partitions round-robin. Hashing would give some tasks several and others none.
        df = self.sliced.repartitionById(self.slices, _PARTITION_COLUMN)
        for name, value in (previous or {}).items():
            df = self._with_neighbour(df, name, value, F.lag, F.max_by)
        for name, value in (following or {}).items():
            df = self._with_neighbour(df, name, value, F.lead, F.min_by)
        if running_totals:
            df = self._with_running_totals(df, running_totals)
        return replace(self, sliced=df)

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(_PARTITION_COLUMN, *self.group).orderBy(*self.order)

    def _group_key(self) -> Column:
        # Wrapping the columns in a struct makes comparisons null-safe.
        return F.struct(*self.group) if self.group else F.lit(0)

    def _with_neighbour(
        self, df: DataFrame, name: str, value: Column, offset_fn, boundary_fn
    ) -> DataFrame:
        entry = F.struct(self._group_key().alias("group"), value.alias("value"))
        boundaries = (
            self.sliced.groupBy(_PARTITION_COLUMN)
            .agg(boundary_fn(entry, F.struct(*self.group, *self.order)).alias("_edge"))
            .withColumn(
                "_edge", offset_fn("_edge").over(Window.orderBy(_PARTITION_COLUMN))
            )
        )
        adjacent_entry = F.coalesce(
            offset_fn(entry).over(self._within_slice()), F.col("_edge")
        )
        same_group = F.col("_edge.group") == self._group_key()
        return (
            df.join(F.broadcast(boundaries), _PARTITION_COLUMN, "left")
            .withColumn("_edge", adjacent_entry)
            .withColumn(name, F.when(same_group, F.col("_edge.value")))
            .drop("_edge")
        )

    def _with_running_totals(
        self, df: DataFrame, values: Mapping[str, Column]
    ) -> DataFrame:
        group_window = Window.partitionBy(*self.group).orderBy(_PARTITION_COLUMN)
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        offsets = F.struct(
            *[F.sum(name).over(preceding_window).alias(name) for name in values]
        )
        # One row per partition: only its first group can continue from an earlier partition.
        partition_offsets = (
            self.sliced.groupBy(_PARTITION_COLUMN, *self.group)
            .agg(*[F.sum(value).alias(name) for name, value in values.items()])
            .withColumns(
                {
                    "_carried": offsets,
                    "_continues": F.row_number().over(group_window) > 1,
                }
            )
            .filter("_continues")
            .select(
                _PARTITION_COLUMN, self._group_key().alias(_GROUP_COLUMN), "_carried"
            )
        )
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {
            name: F.zeroifnull(F.sum(value).over(running_window))
            + F.zeroifnull(f"_carried.{name}")
            for name, value in values.items()
        }
        return (
            df.withColumn(_GROUP_COLUMN, self._group_key())
            .join(
                F.broadcast(partition_offsets),
                [_PARTITION_COLUMN, _GROUP_COLUMN],
                "left",
            )
            .withColumns(totals)
            .drop(_GROUP_COLUMN, "_carried")
        )


def range_partition(
    df: DataFrame, order_by: Sequence[str], group: Sequence[str] = ()
) -> OrderedRows:
    """Range-partition and sort ``df``, which must be unique on ``group`` plus ``order_by``.

    Spark resamples range bounds on each evaluation, so the result is materialized. It sizes ranges
    by compressed bytes, which can mean millions of rows, so each is split further by row count.
    """
    sorted_df = df.repartitionByRange(*group, *order_by).sortWithinPartitions(
        *group, *order_by
    )
    chunk_id = F.expr(
        f"monotonically_increasing_id() % {_IDS_PER_PARTITION} DIV {ROWS_PER_SLICE}"
    )
    chunked = materialize(
        sorted_df.withColumns({"_range": F.spark_partition_id(), "_piece": chunk_id})
    )
    max_ids = chunked.agg(F.max("_range"), F.max("_piece")).first()
    num_ranges, num_chunks = [(max_id or 0) + 1 for max_id in max_ids]
    partitioned = chunked.withColumn(
        _PARTITION_COLUMN, F.expr(f"int(_range * {num_chunks} + _piece)")
    )
    return OrderedRows(
        partitioned.drop("_range", "_piece"),
        tuple(group),
        tuple(order_by),
        num_ranges * num_chunks,
    )


def with_row_numbers(report: DataFrame, *order_by: str) -> DataFrame:
    """Sort a report with one row per label or period, nulls last, and number its rows from 1.

    This sorts in a single task. If the row count grows with the data, use ``range_partition``.
    """
    position = F.row_number().over(
        Window.orderBy(*[F.asc_nulls_last(name) for name in order_by])
    )
    return report.select(position.alias("position"), "*").orderBy("position")
