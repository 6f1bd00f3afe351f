"""A directory of Parquet tables with atomic commits.

Each write goes to a new directory, and a small catalog file then records the active directories.
Nothing is overwritten in place, so a job that fails midway leaves the previous state intact and a
table can be rewritten from its own rows.

A relation named ``<table>__<purpose>`` is a companion: it holds metadata about that table's rows
and is dropped when the table is replaced or dropped.
"""

import threading
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillstar.files import HadoopFileSystem
from tillstar.operators.reshape import create_literal_df
from tillstar.plans.star import Star
from tillstar.scratch import generate_output_path
from tillstar.session import map_concurrently
from tillstar.warehouse.catalog import Catalog, Relation, Table
from tillstar.warehouse.partitioning import (
    Partition,
    Partitioning,
    repartition_for_write,
    build_partition_columns,
    parse_partition_values,
)
from tillstar.warehouse.views import View

_WRITE_ID_COLUMN = "write_id"
_FILE_COLUMN = "_file"
_FILE_ID_COLUMN = "_file_id"

# Readers cannot split a row group, and one of the default size holds millions of narrow rows.
_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "500000"}

# Serialize commits within an application, as some file systems let a rename overwrite its target.
_COMMIT_LOCK = threading.Lock()


class ReadOnlyError(PermissionError):
    """A write was attempted on a warehouse that was opened read-only."""


class ConcurrentWriteError(RuntimeError):
    """Another job modified the same relation first, so this transaction was not committed."""


class Warehouse(Mapping[str, DataFrame]):
    """A snapshot of the tables and views at ``location`` as of the last open, refresh or commit."""

    def __init__(self, spark: SparkSession, location: str, *, read_only: bool = False):
        self.spark = spark
        self.read_only = read_only
        self.files = HadoopFileSystem(spark)
        self.location = self.files.absolute(str(location))
        latest_path = self.files.last_match(f"{self.location}/_catalog/*.json")
        self.catalog = (
            Catalog.from_json(self.files.read_text(latest_path))
            if latest_path
            else Catalog()
        )
        self._registered: set[str] = set()
        if read_only and not self.catalog.version:
            raise FileNotFoundError(f"there is no warehouse at {self.location}")

    def __getitem__(self, name: str) -> DataFrame:
        relation = self.definition(name)
        if isinstance(relation, Table):
            return self.scan(relation)
        return relation.view(self)

    def __contains__(self, name: object) -> bool:
        return name in self.catalog.relations

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self.catalog.relations))

    def __len__(self) -> int:
        return len(self.catalog.relations)

    def definition(self, name: str) -> Relation:
        if name not in self:
            raise KeyError(f"{self.location} has no table or view {name}")
        return self.catalog.relations[name]

    def is_view(self, name: str) -> bool:
        return not isinstance(self.definition(name), Table)

    def is_readable(self, name: str) -> bool:
        """Return whether the relation and all of its transitive dependencies exist."""
        if name not in self:
            return False
        return not self.is_view(name) or all(
            map(self.is_readable, self.definition(name).tables)
        )

    def version(self, name: str) -> object:
        """Return a version token for detecting changes to the relation's data."""
        dependencies = self.definition(name).tables if self.is_view(name) else ()
        return [self.definition(name), *map(self.version, dependencies)]

    def refresh(self) -> None:
        """Reload the catalog to pick up commits from other jobs."""
        with _COMMIT_LOCK:
            self.catalog = self._latest_catalog()

    def register(self) -> None:
        """Register a snapshot of each readable relation as a temp view. Call again after changes.

        This replaces temp views with the same names and removes those of dropped relations.
        """
        names = {name for name in self if self.is_readable(name)}
        for name in self._registered - names:
            self.spark.catalog.dropTempView(name)
        for name in names:
            self[name].createOrReplaceTempView(name)
        self._registered = names

    def preview(self, name: str, num_rows: int) -> DataFrame:
        """Return up to ``num_rows`` rows of a table or view. Star views avoid joining every row."""
        relation = self.definition(name)
        if isinstance(relation, Star):
            return relation.preview(self, num_rows)
        return self[name].limit(num_rows)

    def mark(self, name: str) -> int | str | None:
        """Return a progress marker that a transaction committed with its tables, if any."""
        return self.catalog.marks.get(name)

    def generation(self, name: str) -> int:
        """Return the number of times a relation with this name has been dropped."""
        return self.mark(f"drops:{name}") or 0

    def paths(self, name: str) -> list[str]:
        """Return a table's current data directories and files, for external Parquet readers."""
        if self.is_view(name):
            raise ValueError(f"{name} is a view and has no files")
        table = self.definition(name)
        return [
            path if table.attached else f"{self.location}/{path}"
            for path in table.folders
        ]

    def partitions(self, name: str) -> set[Partition]:
        """Return the non-empty partitions of a table."""
        table = self.definition(name)
        return {
            parse_partition_values(path, table.partitioning) for path in table.folders
        }

    def partitions_for(self, name: str, df: DataFrame) -> set[Partition]:
        """Return the table partitions that the rows of ``df`` map to."""
        partition_cols = build_partition_columns(self.definition(name).partitioning)
        return {
            tuple(row)
            for row in df.select(*partition_cols.values()).distinct().collect()
        }

    def read_partitions(
        self, name: str, partitions: Collection[Partition]
    ) -> DataFrame:
        table = self.definition(name)
        selected_paths = [
            p
            for p in table.folders
            if parse_partition_values(p, table.partitioning) in partitions
        ]
        return self.scan(replace(table, folders=tuple(selected_paths)))

    def unused_folders(self) -> list[str]:
        """Return orphaned data paths that are no longer referenced or were never committed.

        The library does not delete them, because running queries may still read them and running
        jobs may still commit them. Expire them only when neither is possible.
        """
        tables = [
            relation
            for relation in self.catalog.relations.values()
            if isinstance(relation, Table)
        ]
        active_paths = {path for table in tables for path in table.folders}
        depths = {
            "/".join(path.split("/")[:2]): path.count("/") - 1 for path in active_paths
        }
        orphaned_paths = []
        for write_path in self.files.matches(f"{self.location}/*/{_WRITE_ID_COLUMN}=*"):
            write_dir = "/".join(write_path.split("/")[-2:])
            leaf_paths = self.folders_of_write(write_dir, depths.get(write_dir, 0))
            orphaned_paths += [
                f"{self.location}/{leaf}"
                for leaf in leaf_paths
                if leaf not in active_paths
            ]
        return orphaned_paths

    def folders_of_write(self, write_dir: str, depth: int) -> list[str]:
        """List the data directories or files ``depth`` levels below ``write_dir``."""
        if not depth:
            return [write_dir]
        matched_paths = self.files.matches(
            f"{self.location}/{write_dir}" + "/[!_.]*" * depth
        )
        return [write_dir + path.rpartition(write_dir)[2] for path in matched_paths]

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Open a transaction that commits atomically when the block exits without an error."""
        if self.read_only:
            raise ReadOnlyError(f"the warehouse at {self.location} is open read-only")
        base_catalog = self.catalog
        txn = Transaction(self)
        yield txn
        if txn.relations or txn.marks:
            with _COMMIT_LOCK:
                self._commit(txn, base_catalog)

    def save(
        self, name: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> DataFrame:
        """Create or replace a table and return its stored rows."""
        with self.transaction() as txn:
            txn.replace(name, df, partitioning)
        return self[name]

    def drop(self, *names: str) -> None:
        """Atomically drop the named tables and views, ignoring any that do not exist."""
        with self.transaction() as txn:
            for name in names:
                txn.drop(name)

    def compact(self, name: str) -> None:
        """Rewrite a table to merge the small files left by appends into fewer, larger files."""
        df = (
            self[name]
            if self.definition(name).partitioning
            else self[name].hint("rebalance")
        )
        with self.transaction() as txn:
            txn.replace_partitions(name, self.partitions(name), df)

    def scan(self, table: Table, with_file: bool = False) -> DataFrame:
        """Read ``table``, committed or not, optionally including each row's source file."""
        output_schema = StructType(
            [*table.schema, *[StructField(_FILE_COLUMN, StringType())] * with_file]
        )
        if not table.folders:
            return create_literal_df(self.spark, [], output_schema)
        if table.attached:
            return self.spark.read.schema(table.schema).parquet(*table.folders)
        # Treating the write ID as a partition column lets one scan cover any number of writes.
        read_schema = StructType(
            [*table.schema, StructField(_WRITE_ID_COLUMN, StringType())]
        )
        base_path = f"{self.location}/{table.folders[0].partition('/')[0]}"
        paths = [f"{self.location}/{path}" for path in table.folders]
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", base_path)
            .parquet(*paths)
        )
        if with_file:
            df = df.withColumn(
                _FILE_COLUMN, F.substring_index("_metadata.file_path", "/", -3)
            )
        return df.to(output_schema)

    def keys_by_file(self, table: Table, key_col: str) -> DataFrame:
        """Return each row's key and file ID, a hash that is cheaper to shuffle than the file name."""
        df = self.scan(table)
        file_name = (
            df.metadataColumn("_metadata")["file_name"] if table.folders else F.lit("")
        )
        return df.select(key_col, F.xxhash64(file_name).alias(_FILE_ID_COLUMN))

    def files_with_ids(self, table: Table, file_ids_df: DataFrame) -> DataFrame:
        """Resolve file IDs from ``keys_by_file`` to file paths in the format used by ``scan``."""
        paths = [(path,) for path in self.scan(table).inputFiles()]
        return (
            create_literal_df(self.spark, paths, "path string")
            .select(F.substring_index("path", "/", -3).alias(_FILE_COLUMN))
            .withColumn(
                _FILE_ID_COLUMN, F.xxhash64(F.substring_index(_FILE_COLUMN, "/", -1))
            )
            .join(file_ids_df.select(_FILE_ID_COLUMN).distinct(), _FILE_ID_COLUMN)
        )

    def _latest_catalog(self) -> Catalog:
        """Load the latest catalog. Versions are consecutive, so probe forward from the cached one."""
        cached_catalog = self.catalog
        version = cached_catalog.version
        while self.files.exists(self._catalog_path(version + 1)):
            version += 1
        if version == cached_catalog.version:
            return cached_catalog
        return Catalog.from_json(self.files.read_text(self._catalog_path(version)))

    def _catalog_path(self, version: int) -> str:
        return f"{self.location}/_catalog/{version:012d}.json"

    def _commit(self, txn: "Transaction", base_catalog: Catalog) -> None:
        while True:
            latest_catalog = self._latest_catalog()
            for name in txn.relations:
                if latest_catalog.relations.get(name) != base_catalog.relations.get(
                    name
                ):
                    raise ConcurrentWriteError(f"{name} was changed by another job")
            relations = {**latest_catalog.relations, **txn.relations}
            catalog = Catalog(
                latest_catalog.version + 1,
                {name: relation for name, relation in relations.items() if relation},
                {**latest_catalog.marks, **txn.marks},
            )
            if self.files.publish_text(
                self._catalog_path(catalog.version), catalog.to_json()
            ):
                self.catalog = catalog
                return


class Transaction:
    """The pending changes of ``Warehouse.transaction``. A dropped relation is recorded as None."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.relations: dict[str, Relation | None] = {}
        self.marks: dict[str, int | str] = {}

    def definition(self, name: str) -> Relation | None:
        """Return the relation's definition with pending changes applied, or None if absent."""
        return self.relations.get(name, self.warehouse.catalog.relations.get(name))

    def drop(self, name: str) -> None:
        """Drop a relation if it exists. Dependent views remain, unreadable until it is recreated."""
        if self.definition(name):
            self.relations[name] = None
            self.marks[f"drops:{name}"] = self.warehouse.generation(name) + 1
            self._drop_companions(name)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partitioning: Partitioning | None = None,
        *,
        shuffle: bool = True,
    ) -> None:
        """Create a table from ``df``, fully replacing any existing table with that name.

        Pass ``shuffle=False`` if ``df`` is already clustered by partition, as no shuffle is then
        needed to avoid small files.
        """
        table = Table(df.schema.toNullable(), partitioning=dict(partitioning or {}))
        self._write(name, table, df, shuffle)
        self._drop_companions(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace several tables, writing them concurrently."""
        map_concurrently(
            self.warehouse.spark, lambda entry: self.replace(*entry), tables.items()
        )

    def append(
        self, name: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> None:
        """Append ``df`` to a table, creating it with ``partitioning`` if it does not exist."""
        if self.definition(name):
            self.replace_partitions(name, (), df)
        else:
            self.replace(name, df, partitioning)

    def replace_partitions(
        self,
        name: str,
        partitions: Collection[Partition],
        df: DataFrame,
        *,
        shuffle: bool = True,
    ) -> None:
        """Drop the given partitions and append ``df``. Data in other partitions is preserved."""
        table = self.definition(name)
        if not isinstance(table, Table) or table.attached:
            raise ValueError(f"{name} is not a table that this warehouse stores")
        retained_paths = [
            p
            for p in table.folders
            if parse_partition_values(p, table.partitioning) not in partitions
        ]
        self._write(
            name,
            replace(table, folders=tuple(retained_paths)),
            df.to(table.schema),
            shuffle,
        )

    def rewrite(
        self,
        name: str,
        changes_df: DataFrame,
        update: Callable[[DataFrame], DataFrame],
        *,
        shuffle: bool = True,
    ) -> None:
        """Rewrite the partitions affected by ``changes_df``, applying ``update`` to their rows."""
        partitions = self.warehouse.partitions_for(name, changes_df)
        if partitions:
            existing_df = self.warehouse.read_partitions(name, partitions)
            self.replace_partitions(
                name, partitions, update(existing_df), shuffle=shuffle
            )

    def rewrite_files(
        self,
        name: str,
        touched: Callable[[DataFrame], DataFrame],
        update: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite files with any row selected by ``touched``, applying ``update`` to all their rows.

        An external (attached) or partitioned table is fully rewritten as an unpartitioned table.
        """
        table = self.definition(name)
        warehouse = self.warehouse
        if table.attached or table.partitioning:
            return self._write(name, Table(table.schema), update(warehouse.scan(table)))
        affected_files_df = (
            touched(warehouse.scan(table, with_file=True))
            .select(_FILE_COLUMN)
            .distinct()
        )
        affected_files = {unquote(file) for (file,) in affected_files_df.collect()}
        affected_dirs = {file.rpartition("/")[0] for file in affected_files}
        path_groups = [
            warehouse.folders_of_write(path, int(path in affected_dirs))
            for path in table.folders
        ]
        retained_paths = tuple(
            path
            for group in path_groups
            for path in group
            if path not in affected_files
        )
        existing_df = warehouse.scan(
            replace(table, folders=tuple(sorted(affected_files)))
        )
        self._write(name, replace(table, folders=retained_paths), update(existing_df))

    def attach(self, name: str, path: str, schema: StructType) -> None:
        """Register existing Parquet data as an external table without copying it."""
        paths = (self.warehouse.files.absolute(path),)
        self.relations[_validate_name(name)] = Table(
            schema.toNullable(), paths, attached=True
        )
        self._drop_companions(name)

    def define_view(self, name: str, view: View) -> None:
        """Create or replace a view. It is not materialized and always reads the current tables."""
        resolved = {dep for dep in view.tables if dep != name and self.definition(dep)}
        if missing := sorted(set(view.tables) - resolved):
            raise ValueError(f"view {name} needs {', '.join(missing)}")
        self.relations[_validate_name(name)] = view

    def _drop_companions(self, name: str) -> None:
        for relation_name in self.warehouse:
            if relation_name.startswith(companion(name, "")):
                self.drop(relation_name)

    def _write(
        self, name: str, table: Table, df: DataFrame, shuffle: bool = True
    ) -> None:
        write_dir = f"{_validate_name(name)}/{_WRITE_ID_COLUMN}={uuid.uuid4().hex}"
        partition_cols = build_partition_columns(table.partitioning)
        df = repartition_for_write(df, table.partitioning) if shuffle else df
        writer = (
            df.withColumns(partition_cols).write.partitionBy(*partition_cols)
            if partition_cols
            else df.write
        )
        writer.options(**_ROW_GROUP_OPTIONS).parquet(
            f"{self.warehouse.location}/{write_dir}"
        )
        written_paths = self.warehouse.folders_of_write(write_dir, len(partition_cols))
        self.relations[name] = replace(table, folders=(*table.folders, *written_paths))


def companion(table_name: str, purpose: str) -> str:
    return f"{table_name}__{purpose}"


def _validate_name(name: str) -> str:
    if not name.isidentifier() or name.startswith("_"):
        raise ValueError(f"{name!r} is not a valid name for a table or view")
    return name


def open_warehouse(spark: SparkSession, location: str | None = None) -> Warehouse:
    """Open the warehouse at ``location``, or a new one in the shared directory if none is given."""
    return Warehouse(spark, location or generate_output_path(spark))
