"""Read tables from a folder that stores each as a ``<name>.parquet`` file or directory."""

from collections.abc import Iterator, Mapping
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from tillstar.files import HadoopFileSystem
from tillstar.schema import check_columns


class ParquetFolder(Mapping[str, DataFrame]):
    """Maps table names to DataFrames, keeping stored types and validating required columns."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def version(self, name: str) -> object:
        """Return a version token that changes whenever any of the table's files changes."""
        return HadoopFileSystem(self._spark).stamps(self.path(name))

    def refresh(self) -> None:
        """Invalidate the cache so that each table's files are listed again on the next read."""
        self._opened = {}

    def __getitem__(self, name: str) -> DataFrame:
        cache = self._opened
        if name not in cache:
            cache[name] = check_columns(name, self._spark.read.parquet(self.path(name)))
        return cache[name]

    def __contains__(self, name: object) -> bool:
        return HadoopFileSystem(self._spark).exists(self.path(str(name)))

    def __iter__(self) -> Iterator[str]:
        return (
            PurePosixPath(path).stem
            for path in HadoopFileSystem(self._spark).matches(self.path("*"))
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)
