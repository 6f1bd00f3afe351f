"""Join each micro-batch to the current version of the dimension tables."""

from collections.abc import Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillstar.plans.star import Dimension, Star
from tillstar.scratch import materialize, scratch_until
from tillstar.sources import ParquetFolder, Tables
from tillstar.warehouse import Warehouse


class _CachedDimensions(NamedTuple):
    version: object
    rows: DataFrame
    scratch: ExitStack


class StreamingStarJoin:
    """Joins micro-batches to the possibly changing dimensions of ``star``, selecting ``columns``.

    Warehouses and Parquet folders are versioned, so a dimension's row counts are cached and
    recomputed only when its version changes. Other sources are reread for every batch.
    """

    def __init__(self, star: Star, tables: Tables, columns: Sequence[str]):
        self._star = star
        self._tables = tables
        self._columns = columns
        self._is_versioned = isinstance(tables, ParquetFolder | Warehouse)
        self._prepared: dict[str, _CachedDimensions] = {}

    def view(self, batch_df: DataFrame) -> DataFrame:
        return self._star.view(self._current(), self._columns, batch_df)

    def weighted(self, batch_df: DataFrame) -> DataFrame:
        get_counted_rows = (
            self._counted_rows if self._is_versioned else Dimension.counted_rows
        )
        return self._star.weighted(
            self._current(), self._columns, batch_df, get_counted_rows
        )

    def _current(self) -> Tables:
        if self._is_versioned:
            self._tables.refresh()
        return self._tables

    def _counted_rows(
        self, dimension: Dimension, tables: Tables, columns: Sequence
    ) -> DataFrame:
        version = tables.version(dimension.table)
        cached = self._prepared.get(dimension.table)
        if cached is None or cached.version != version:
            with scratch_until(scratch := ExitStack()):
                counted_df = materialize(dimension.counted_rows(tables, columns))
            self._prepared[dimension.table] = _CachedDimensions(
                version, counted_df, scratch
            )
            if cached:
                cached.scratch.close()
        return self._prepared[dimension.table].rows
