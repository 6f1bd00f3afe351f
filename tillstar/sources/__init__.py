"""Data sources. Jobs access every source as a mapping from table name to DataFrame."""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.parquet import ParquetFolder

Tables = Mapping[str, DataFrame]
Source = str | os.PathLike | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a Parquet folder's tables. A mapping, such as a warehouse, is returned unchanged."""
    return (
        source
        if isinstance(source, Mapping)
        else ParquetFolder(spark, os.fspath(source))
    )
