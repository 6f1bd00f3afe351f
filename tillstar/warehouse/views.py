"""Warehouse view types. Each lists its dependencies in ``tables`` and builds a DataFrame."""

from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame

from tillstar.operators.changes import apply_changes, get_latest_changes
from tillstar.plans.star import Star
from tillstar.sources import Tables


@dataclass(frozen=True)
class SqlView:
    """A SQL query that references warehouse relations by placeholder, such as ``{fact_sales}``."""

    sql: str

    def __post_init__(self) -> None:
        if not self.tables:
            raise ValueError("a view must name at least one table, in braces")

    @property
    def tables(self) -> tuple[str, ...]:
        return tuple(name for _, name, _, _ in Formatter().parse(self.sql) if name)

    def view(self, tables: Tables) -> DataFrame:
        source_dfs = {name: tables[name] for name in self.tables}
        return source_dfs[self.tables[0]].sparkSession.sql(self.sql, **source_dfs)


@dataclass(frozen=True)
class Overlay:
    """A merge-on-read view that applies the latest ``changes`` record per ``key`` to ``base``."""

    base: str
    changes: str
    key: str

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.base, self.changes)

    def view(self, tables: Tables) -> DataFrame:
        latest_changes_df = get_latest_changes(tables[self.changes], self.key)
        return apply_changes(tables[self.base], latest_changes_df, self.key)


View = Star | SqlView | Overlay
