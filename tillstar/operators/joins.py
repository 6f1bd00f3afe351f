"""Lookup joins: broadcast when the lookup table is small, otherwise a salted shuffle join."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.scratch import materialize
from tillstar.session import get_shuffle_partitions

SALT_COLUMN = "_lane"

_JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")
_SALTS_PER_PARTITION = 4
_SKEW_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 5


def estimate_size_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate: file sizes for a scan, pessimistic for filters and joins."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(table: DataFrame) -> bool:
    """Whether ``table`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    limit = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(table) <= limit


def measured(table: DataFrame) -> DataFrame:
    """Materialize a derived lookup table for accurate size stats, unless already broadcastable."""
    return table if fits_broadcast(table) else materialize(table)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    keys_from: DataFrame | None = None,
    spread_by: Column | None = None,
) -> DataFrame:
    """Perform ``rows.join(table, on, how)``, handling skewed join keys in ``rows``.

    ``how`` is left, inner, left_semi or left_anti. Above the broadcast threshold, the keys are
    scanned again to detect hot keys; if ``rows`` is expensive to compute, pass a cheaper DataFrame
    with the same keys as ``keys_from``. See ``Salting.deal`` for ``spread_by``.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"a lookup is one of {', '.join(_JOIN_TYPES)}, not {how}")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    salting = Salting.for_rows(rows if keys_from is None else keys_from, keys)
    return salting.join(rows, table, keys, how, spread_by)


def rows_with_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` occurs in ``ids``. Reads ``ids`` twice.

    The ID range is pushed down to the scan, so a table sorted by ID skips data outside that range.
    """
    min_id, max_id = ids.agg(F.min(key), F.max(key)).first()
    in_range = rows.filter(F.col(key).between(min_id, max_id))
    return lookup(in_range, ids.select(key), key, "left_semi")


def row_salt_source(rows: DataFrame) -> Column:
    """Return an integer column to salt ``rows`` by, preserving predicate pushdown if possible.

    Uses the row index within each Parquet file. Other sources fall back to the input partition ID,
    which blocks predicate pushdown.
    """
    try:
        row_index = rows.metadataColumn("_metadata")["row_index"]
        rows.select(row_index)
    except AnalysisException:
        return F.spark_partition_id()
    return row_index


@dataclass(frozen=True)
class Salting:
    """Spreads each hot key's rows across salt values and replicates its lookup rows to all of them.

    ``lanes`` is the number of salt values for a row's key, or None if there are no hot keys.
    """

    lanes: Column | None

    @classmethod
    def for_rows(cls, rows: DataFrame, keys: Sequence[str]) -> "Salting":
        return cls.for_each(rows, [keys])[0]

    @classmethod
    def for_each(
        cls, rows: DataFrame, key_sets: Sequence[Sequence[str]]
    ) -> list["Salting"]:
        """Build one ``Salting`` per set of join keys in a single pass over ``rows``."""

        def build_salting(
            keys: Sequence[str], hot_keys: dict[int, list[int]]
        ) -> "Salting":
            # Cast first: hashes depend on the data type, and the other side's may be narrower.
            key_hash = F.xxhash64(
                *[F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
            )
            cases = [
                F.when(key_hash.isin(hashes), num_salts)
                for num_salts, hashes in hot_keys.items()
            ]
            return cls(F.coalesce(*cases, F.lit(1)) if cases else None)

        return list(map(build_salting, key_sets, _detect_hot_keys(rows, key_sets)))

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        keys: Sequence[str],
        how: str,
        spread_by: Column | None = None,
    ) -> DataFrame:
        return (
            self.deal(rows, spread_by)
            .join(self.copy(table), [*keys, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )

    def deal(self, rows: DataFrame, spread_by: Column | None = None) -> DataFrame:
        """Assign each row a salt from the integer ``spread_by``, or else its input partition ID.

        Unlike a row hash, a row's position also spreads exact duplicates. Unlike a random number,
        it is stable when a task is retried after an executor is lost.
        """
        if self.lanes is None:
            return rows.withColumn(SALT_COLUMN, F.lit(0))
        salt_source = F.spark_partition_id() if spread_by is None else spread_by
        return rows.withColumn(SALT_COLUMN, F.pmod(salt_source, self.lanes).cast("int"))

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if self.lanes is None:
            return table.withColumn(SALT_COLUMN, F.lit(0))
        return table.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self.lanes - 1))
        )


UNSALTED = Salting(None)


def _detect_hot_keys(
    rows: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[dict[int, list[int]]]:
    """Return, for each join, the hashes of its hot keys grouped by number of salt values.

    A key (including null) is hot if it fills over a quarter of a partition, so there are at most
    four per partition. Frequencies are estimated from a sample, which only affects how rows are
    distributed, never the join result.
    """
    total_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    hashed = rows.select(
        F.array(*[F.xxhash64(*keys) for keys in key_sets]).alias("keys")
    )
    sampled = hashed.sample(_SKEW_SAMPLE_FRACTION, seed=1).select(
        F.posexplode("keys").alias("join", "key")
    )
    counts = sampled.groupBy("join", "key").count()
    key_fraction = len(key_sets) * F.col("count") / counts.agg(F.sum("count")).scalar()
    num_salts = F.pow(2, F.ceil(F.log2(key_fraction * total_salts))).cast("int")
    hot_keys = counts.withColumn("lanes", num_salts).filter(
        f"lanes > 1 AND count >= {_MIN_SAMPLED_ROWS}"
    )
    hashes = [defaultdict(list) for _ in key_sets]
    for row in hot_keys.collect():
        hashes[row.join][row.lanes].append(row.key)
    return hashes
