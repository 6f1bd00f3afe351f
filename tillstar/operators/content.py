"""Content hashes for rows and tables, independent of their physical storage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Hash a row's values. Unlike plain ``xxhash64``, the result depends on which ones are null."""
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))


def compute_table_digest(df: DataFrame) -> str:
    """Return a digest of the table's contents that is independent of row order and encoding."""
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(row_hash(df.columns).cast("decimal(28)"))
    ).first()
    return f"{row_count}:{hash_sum}"
