"""Deterministic sampling that depends only on the data and a seed, so task retries are safe."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.content import row_hash
from tillstar.operators.joins import lookup
from tillstar.operators.ordering import range_partition
from tillstar.operators.reshape import repeat_rows
from tillstar.scratch import materialize, materialize_all

STRATUM_ROWS_COLUMN = "stratum_rows"

_UNIFORM_BITS = 52
_CANDIDATE_PREDICATE = (
    f"_ticket * {STRATUM_ROWS_COLUMN} < _size + 12 * sqrt(_size) + 100"
)


def uniform(*seed_columns: Column | str) -> Column:
    """Hash ``seed_columns`` to a uniformly distributed value in the open interval (0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(*seed_columns), 64 - _UNIFORM_BITS)
    return (bits + 0.5) / float(1 << _UNIFORM_BITS)


def poisson_draws(mean: Column, seed: Column, num_draws: int) -> Column:
    """Return an array of ``num_draws`` exact Poisson draws, seeded by the integer ``seed``."""

    @F.arrow_udf("array<long>")
    def draw(means: pa.Array, seeds: pa.Array) -> pa.Array:
        rows = zip(means.to_numpy(), seeds.to_numpy().view(np.uint64))
        draws = [
            np.random.default_rng(row_seed).poisson(lam, num_draws)
            for lam, row_seed in rows
        ]
        return pa.array(draws, pa.list_(pa.int64()))

    return draw(mean, seed)


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: Column, seed: int
) -> DataFrame:
    """Sample exactly ``size`` rows per stratum without replacement, adding a ``weight`` column.

    ``size`` is an expression over ``stratum_rows`` and must not exceed it. Each row, including each
    duplicate, gets its own random sort key, and the lowest keys are selected. Keys with a selection
    probability below 1e-20 are discarded before sorting (Meng, 2013). Duplicates are counted by a
    128-bit hash, so only candidate rows are shuffled in full.
    """
    columns = df.columns
    fingerprint = F.struct(
        row_hash(columns, 1).alias("low"), row_hash(columns, 2).alias("high")
    )
    keyed = df.withColumns({"_stratum": F.struct(*strata), "_row": fingerprint})
    sample_sizes, duplicate_counts = materialize_all(
        keyed.groupBy("_stratum")
        .agg(F.count("*").alias(STRATUM_ROWS_COLUMN))
        .withColumn("_size", size),
        keyed.groupBy("_stratum", "_row")
        .agg(F.expr("count(*) - 1 AS _more"))
        .filter("_more > 0"),
    )

    def select_candidates(copies: DataFrame) -> DataFrame:
        scored = copies.withColumn("_ticket", uniform(F.lit(seed), "_copy", "_row"))
        return lookup(scored, sample_sizes, "_stratum").filter(_CANDIDATE_PREDICATE)

    first_copies = select_candidates(
        keyed.withColumn("_copy", F.lit(0).cast("long"))
    ).distinct()
    extra_copies = materialize(
        select_candidates(repeat_rows(duplicate_counts, "_more", "_copy")).drop("_more")
    )
    full_rows = lookup(
        keyed, extra_copies.select("_row"), "_row", "left_semi"
    ).distinct()
    candidates = first_copies.unionByName(
        lookup(extra_copies, full_rows.drop("_stratum"), "_row", "inner")
    )
    ordered = range_partition(
        materialize(candidates), ["_ticket", "_copy", "_row"], group=strata
    )
    return (
        ordered.annotate(running_totals={"_place": F.lit(1)})
        .rows.filter("_place <= _size")
        .selectExpr(*columns, f"{STRATUM_ROWS_COLUMN} / _size AS weight")
    )
