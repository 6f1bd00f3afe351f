"""Apply change logs to a stored table idempotently, regardless of delivery order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.changes import (
    get_latest_changes,
    filter_newer_changes,
    filter_upserts,
)
from tillstar.operators.joins import fits_broadcast, lookup, measured, rows_with_ids
from tillstar.operators.reshape import union_all
from tillstar.scratch import materialize
from tillstar.warehouse import Overlay, Transaction, Warehouse, companion

_MAX_APPENDS = 64
_ID_RANGE_BITS = 20


def record_new_changes(
    log: DataFrame,
    key: str,
    ledger_table: str,
    txn: Transaction,
    *,
    reduced: bool = False
) -> DataFrame:
    """Return each key's latest change in ``log``, unless ``ledger_table`` has it or a later one.

    The returned changes, including deletes, are recorded in the ledger so that no older change can
    be applied afterwards. Set ``reduced`` if ``log`` is already materialized and deduplicated to
    the latest change per key.
    """
    warehouse = txn.warehouse
    new_changes_df = (
        log if reduced else materialize(get_latest_changes(log, key), warehouse.spark)
    )
    if ledger_table in warehouse:
        applied_df = _get_latest_change_ids(
            rows_with_ids(warehouse[ledger_table], new_changes_df, key), key
        )
        new_changes_df = materialize(
            filter_newer_changes(new_changes_df, applied_df, key)
        )
        if len(warehouse.definition(ledger_table).folders) > _MAX_APPENDS:
            txn.replace(
                ledger_table,
                _get_latest_change_ids(warehouse[ledger_table], key).orderBy(key),
            )
    txn.append(ledger_table, new_changes_df.select(key, "change_id"))
    return new_changes_df


def _get_latest_change_ids(ledger_df: DataFrame, key: str) -> DataFrame:
    return ledger_df.groupBy(key).agg(F.max("change_id").alias("change_id"))


@dataclass(frozen=True)
class TrackedTable:
    """A stored table that tracks the last change applied to each ``key``, until it is reloaded.

    Changes are either written into the affected files (copy-on-write) or deferred (merge-on-read).
    With deferred changes, the table's name resolves to a view that overlays them on the base files,
    so readers see them immediately in both modes.
    """

    warehouse: Warehouse
    name: str
    key: str

    @property
    def ledger(self) -> str:
        return companion(self.name, "applied")

    @property
    def _overlay(self) -> Overlay:
        return Overlay(
            companion(self.name, "settled"), companion(self.name, "deferred"), self.key
        )

    def merge(
        self, log: DataFrame, txn: Transaction, *, reduced: bool = False
    ) -> DataFrame:
        """Merge the new changes in ``log`` into the table and return them."""
        new_changes_df = self.admit(log, txn, reduced=reduced)
        self.fold(txn, new_changes_df)
        return new_changes_df

    def admit(
        self, log: DataFrame, txn: Transaction, *, reduced: bool = False
    ) -> DataFrame:
        """Record and return new changes. Call ``fold`` or ``defer`` on them in the same ``txn``."""
        changes_df = log.drop("changed_at")
        return record_new_changes(
            changes_df, self.key, self.ledger, txn, reduced=reduced
        )

    def defer(self, txn: Transaction, changes_df: DataFrame) -> None:
        """Append ``changes_df`` to the overlay, as a few scattered updates can affect most files.

        Compacts with ``fold`` instead once so many changes have accumulated that readers would have
        to shuffle the table or open many small files.
        """
        overlay, warehouse = self._overlay, self.warehouse
        if overlay.changes not in warehouse:
            txn.relations[overlay.base] = txn.definition(self.name)
        else:
            append_count = len(warehouse.definition(overlay.changes).folders)
            keys_df = warehouse[overlay.changes].select(self.key)
            if append_count > _MAX_APPENDS or not fits_broadcast(keys_df):
                return self.fold(txn, changes_df)
        txn.append(overlay.changes, changes_df)
        txn.define_view(self.name, overlay)

    def fold(self, txn: Transaction, changes_df: DataFrame | None = None) -> None:
        """Apply deferred changes and ``changes_df``, rewriting only the files with their keys."""
        overlay, key = self._overlay, self.key
        if overlay.changes in self.warehouse:
            pending_dfs = [
                self.warehouse[overlay.changes],
                *([] if changes_df is None else [changes_df]),
            ]
            changes_df = materialize(get_latest_changes(union_all(pending_dfs), key))
            txn.relations[self.name] = txn.definition(overlay.base)
            for name in overlay.tables:
                txn.drop(name)
        if changes_df is not None:
            replaced_keys_df, files_df = self._replaced_keys(txn, changes_df)
            txn.rewrite_files(
                self.name,
                touched=lambda df: (
                    rows_with_ids(df, replaced_keys_df, key)
                    if files_df is None
                    else files_df
                ),
                update=lambda stored_df: self._updated(
                    stored_df, changes_df, replaced_keys_df
                ),
            )

    def with_last_change(self) -> DataFrame:
        """Return the table's rows with the ``last_change_id`` applied to each, or null if none."""
        last_change_df = _get_latest_change_ids(
            self.warehouse[self.ledger], self.key
        ).toDF(self.key, "last_change_id")
        return lookup(self.warehouse[self.name], measured(last_change_df), self.key)

    def _replaced_keys(
        self, txn: Transaction, changes_df: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the keys of the rows to remove, and their files if the table had to be scanned.

        If there are too many keys to broadcast, they are filtered to those present in the table.
        This shuffles only the table's keys and prevents inserts from forcing a full-row shuffle.
        """
        keys_df = changes_df.select(self.key)
        if fits_broadcast(keys_df):
            return keys_df, None
        warehouse = self.warehouse
        table = txn.definition(self.name)
        stored_keys_df = warehouse.keys_by_file(table, self.key)
        matched_df = materialize(
            rows_with_ids(stored_keys_df, keys_df, self.key).distinct(), warehouse.spark
        )
        # Materialize the keys alone: as one of two columns, their broadcast size estimate is halved.
        return materialize(matched_df.select(self.key)), warehouse.files_with_ids(
            table, matched_df
        )

    def _updated(
        self, stored_df: DataFrame, changes_df: DataFrame, replaced_keys_df: DataFrame
    ) -> DataFrame:
        unchanged_df = lookup(stored_df, replaced_keys_df, self.key, "left_anti")
        upserts_df = filter_upserts(changes_df).to(stored_df.schema)
        if not fits_broadcast(replaced_keys_df):
            return self._in_runs(unchanged_df.unionByName(upserts_df))
        is_broadcastable = fits_broadcast(changes_df.select(self.key))
        return unchanged_df.unionByName(
            upserts_df if is_broadcastable else self._in_runs(upserts_df)
        )

    def _in_runs(self, df: DataFrame) -> DataFrame:
        """Cluster rows by key range after a shuffle so that the next merge can skip files."""
        bucketed_df = df.withColumn("_run", F.shiftright(self.key, _ID_RANGE_BITS))
        return bucketed_df.hint("rebalance", "_run").drop("_run")
