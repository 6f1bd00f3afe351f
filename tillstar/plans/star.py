"""A declarative star schema definition and its join strategies."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.functions.measures import WEIGHT_COLUMN
from tillstar.operators.joins import (
    SALT_COLUMN,
    UNSALTED,
    Salting,
    estimate_size_bytes,
    fits_broadcast,
    lookup,
    measured,
    row_salt_source,
)
from tillstar.operators.tiles import in_tiles, count_required_tiles
from tillstar.session import map_concurrently
from tillstar.sources import Tables

# Fact table size at which skipping a key column saves more than the pruning check costs.
PRUNE_JOINS_FROM_BYTES = 1 << 30

_SALT_SOURCE_COLUMN = "_origin"
_SPREAD_COLUMN = "_spread"


@dataclass(frozen=True)
class Dimension:
    """A dimension table of ``attributes``, joined to the facts on a shared ``key`` column."""

    table: str
    key: str
    attributes: tuple[str, ...]

    @property
    def copies(self) -> str:
        return f"_{self.table}_copies"

    def provides(self, columns: Sequence[str]) -> list[str]:
        return [name for name in self.attributes if name in columns]

    def rows(self, tables: Tables, columns: Sequence[str]) -> DataFrame:
        """Select the join key and any of ``columns`` that this dimension provides."""
        return tables[self.table].select(self.key, *self.provides(columns))

    def counted_rows(self, tables: Tables, columns: Sequence[str]) -> DataFrame:
        """Return the distinct ``rows`` with their counts in the column named by ``copies``.

        If no attributes are requested, unique keys are omitted, as they cannot affect a left join.
        """
        df = self.rows(tables, columns)
        counts = df.groupBy(*df.columns).agg(F.expr(f"count(*) AS {self.copies}"))
        return measured(
            counts if self.provides(columns) else counts.filter(f"{self.copies} > 1")
        )


@dataclass(frozen=True)
class Star:
    """A fact table left-joined to ``dimensions`` in the given order and projected to ``columns``.

    No fact is ever dropped: a null or unmatched key gives null attributes. Keys are not assumed to
    be unique, so a key that occurs k times in a dimension fans out each of its facts to k rows.
    """

    fact: str
    dimensions: tuple[Dimension, ...]
    columns: tuple[str, ...]

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.fact, *(dimension.table for dimension in self.dimensions))

    def providing(self, *attributes: str) -> "Star":
        """Return a star with only the dimensions that provide any of ``attributes``.

        It gives the same distinct rows as the full star, without fan-out from other dimensions.
        """
        selected_dims = tuple(
            dimension for dimension in self.dimensions if dimension.provides(attributes)
        )
        dropped_columns = {
            name
            for dim in self.dimensions
            if dim not in selected_dims
            for name in dim.attributes
        }
        columns = tuple(name for name in self.columns if name not in dropped_columns)
        return replace(self, dimensions=selected_dims, columns=columns)

    def view(
        self,
        tables: Tables,
        columns: Sequence[str] | None = None,
        facts: DataFrame | None = None,
        *,
        read_whole: bool = False,
    ) -> DataFrame:
        """Return one row per fact and combination of matching dimension rows.

        ``facts`` overrides the fact table, for example with a micro-batch or a filtered subset.

        Small dimensions are joined first, so that filters on them apply before any shuffle. For a
        full scan (``read_whole``) they are joined last, so that their attributes are not shuffled.
        """
        columns = self.columns if columns is None else columns
        facts = tables[self.fact] if facts is None else facts

        def get_required_rows(dimension: Dimension) -> DataFrame:
            dim_df = dimension.rows(tables, columns)
            if dimension.provides(columns) or fits_broadcast(dim_df):
                return dim_df
            duplicate_keys = dimension.counted_rows(tables, columns)
            return measured(lookup(dim_df, duplicate_keys, dimension.key, "left_semi"))

        if not read_whole:
            return self._join(facts, get_required_rows).select(*columns)
        large_dims = tuple(self.large_dimensions(tables))
        small_dims = tuple(dim for dim in self.dimensions if dim not in large_dims)
        shuffled = replace(self, dimensions=large_dims)._join(facts, get_required_rows)
        return (
            replace(self, dimensions=small_dims)
            ._join(shuffled, get_required_rows)
            .select(*columns)
        )

    def large_dimensions(self, tables: Tables) -> list[Dimension]:
        """Return the dimensions that are too large to broadcast after column pruning."""
        return [
            dim
            for dim in self.dimensions
            if not fits_broadcast(dim.rows(tables, self.columns))
        ]

    @contextmanager
    def tiled_view(
        self, tables: Tables, by: Sequence[str], condition: Column
    ) -> Iterator[DataFrame]:
        """Yield the view clustered by the ``by`` columns and filtered by a ``condition`` on them.

        Write the result inside the block. The facts are never shuffled, and their remaining
        attributes are joined only after bucketing.
        """
        facts = tables[self.fact]
        large_dims = self.large_dimensions(tables)
        grouping_star = self.providing(*by)
        remaining_dims = [
            dim for dim in self.dimensions if dim not in grouping_star.dimensions
        ]
        # Co-locate facts on the last large dimension's key, so its rows go only to that key's tile.
        key = (large_dims or self.dimensions)[-1].key
        fact_columns = dict.fromkeys(
            [*self.providing().columns, *(dim.key for dim in self.dimensions)]
        )
        projected = facts.select(
            *fact_columns, row_salt_source(facts).alias(_SPREAD_COLUMN)
        )
        filtered = grouping_star._join(
            projected, lambda dim: dim.rows(tables, self.columns)
        ).filter(condition)
        tile_counts = count_required_tiles(filtered, by)
        has_split_groups = any(count > 1 for count in tile_counts.values())
        salting = Salting.for_rows(facts, [key]) if has_split_groups else UNSALTED
        salted = salting.deal(filtered, F.col(_SPREAD_COLUMN)).withColumn(
            _SPREAD_COLUMN, F.xxhash64(key, SALT_COLUMN)
        )
        with in_tiles(
            salted.drop(SALT_COLUMN), by, _SPREAD_COLUMN, tile_counts
        ) as tiles:
            df = tiles.rows
            for dimension in remaining_dims:
                join_fn = tiles.join if dimension in large_dims else lookup
                df = join_fn(df, dimension.rows(tables, self.columns), dimension.key)
            # Sorting puts repeated values of long attributes together, which improves compression.
            yield df.sortWithinPartitions(*by, key).select(*self.columns)

    def schema(self, tables: Tables) -> StructType:
        """Derive the view's schema from its source tables without reading any rows."""
        source_tables = {
            name: dim.table for dim in self.dimensions for name in dim.attributes
        }
        fields = [
            tables[source_tables.get(name, self.fact)].schema[name]
            for name in self.columns
        ]
        return StructType(fields)

    def weighted(
        self,
        tables: Tables,
        columns: Sequence[str],
        facts: DataFrame | None = None,
        counted_rows: Callable[..., DataFrame] = Dimension.counted_rows,
    ) -> DataFrame:
        """Return ``columns`` for aggregation, with each row representing ``weight`` view rows.

        Dimension rows are deduplicated on the requested columns and counted before the join, so
        duplicates cause no fan-out. A dimension that provides none of the columns is reduced to
        its duplicate keys; if it has none and the fact table is large, its join is skipped.
        ``counted_rows`` can supply precomputed counts.
        """
        facts = tables[self.fact] if facts is None else facts
        prune_joins = estimate_size_bytes(facts) >= PRUNE_JOINS_FROM_BYTES

        def get_counts(dimension: Dimension) -> DataFrame | None:
            counts = counted_rows(dimension, tables, columns)
            can_skip_join = (
                prune_joins and not dimension.provides(columns) and counts.isEmpty()
            )
            return None if can_skip_join else counts

        joined = self._join(facts, get_counts)
        count_columns = [
            dim.copies for dim in self.dimensions if dim.copies in joined.columns
        ]
        weight_expr = (
            " * ".join(f"coalesce({name}, 1)" for name in count_columns) or "1L"
        )
        return joined.select(*columns, F.expr(f"{weight_expr} AS {WEIGHT_COLUMN}"))

    def combinations(self, tables: Tables, columns: Sequence[str]) -> DataFrame:
        """Return the distinct combinations of ``columns`` that occur in the view."""
        return (
            self.providing(*columns)
            .weighted(tables, columns)
            .drop(WEIGHT_COLUMN)
            .distinct()
        )

    def preview(
        self, tables: Tables, rows: int, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Return up to ``rows`` view rows: arbitrary, or the first by ``order_by`` fact columns.

        The facts are limited before the join, and each dimension is filtered to their keys.
        """

        def apply_limit(df: DataFrame) -> DataFrame:
            sort_columns = [F.asc_nulls_last(name) for name in order_by]
            return (df.orderBy(*sort_columns) if sort_columns else df).limit(rows)

        facts = tables[self.fact]
        arrow_facts = apply_limit(facts).toArrow()

        def get_matching_rows(dimension: Dimension) -> DataFrame:
            key_filter = F.col(dimension.key).isin(
                arrow_facts[dimension.key].to_pylist()
            )
            return dimension.rows(tables, self.columns).filter(key_filter)

        preview_facts = facts.sparkSession.createDataFrame(arrow_facts, facts.schema)
        return apply_limit(self._join(preview_facts, get_matching_rows)).select(
            *self.columns
        )

    def _join(
        self, facts: DataFrame, prepare: Callable[[Dimension], DataFrame | None]
    ) -> DataFrame:
        """Left-join the result of ``prepare`` for each dimension, with shuffle joins last."""
        prepared = map_concurrently(facts.sparkSession, prepare, self.dimensions)
        broadcast_joins, shuffle_joins = [], []
        for dimension, table in zip(self.dimensions, prepared):
            if table is not None:
                (broadcast_joins if fits_broadcast(table) else shuffle_joins).append(
                    (table, dimension.key)
                )
        shadowed_columns = [
            name for dim in self.dimensions for name in dim.provides(facts.columns)
        ]
        df = facts.drop(*shadowed_columns)
        if shuffle_joins:
            df = df.withColumn(_SALT_SOURCE_COLUMN, row_salt_source(facts))
        for table, key in broadcast_joins:
            df = df.join(F.broadcast(table), key, "left")
        saltings = (
            Salting.for_each(facts, [[key] for _, key in shuffle_joins])
            if shuffle_joins
            else []
        )
        for (table, key), salting in zip(shuffle_joins, saltings):
            df = salting.join(
                df, table, [key], "left", spread_by=F.col(_SALT_SOURCE_COLUMN)
            )
        return df
