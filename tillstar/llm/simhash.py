"""Near-duplicate detection using SimHash and deletion-variant signatures.

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, some segment
differs in at most one bit. Each segment is therefore indexed once per bit, with that bit as a
wildcard, so fingerprints within distance k are guaranteed to share a variant (Zhang et al., 2013).

A variant has only about 20 bits, so unrelated texts also collide in a large corpus. Hot variants
are salted with each of k + 1 stripes of the bits outside the segment, since at least one stripe
must match exactly.
"""

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import index_within_run
from tillstar.llm.components import EDGE_SCHEMA, UnionFind, find_connected_components
from tillstar.llm.documents import (
    document_key,
    select_distinct_documents,
    text_or_empty,
    exclude_documents,
)
from tillstar.llm.expressions import ascii_lower
from tillstar.operators.joins import lookup
from tillstar.operators.reshape import repeat_rows
from tillstar.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_FINGERPRINT_BITS = 64
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SIGNATURE_COLUMNS = ("wildcard", "variant")
_BUCKET_COLUMNS = (*_SIGNATURE_COLUMNS, "tile_pair")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Each connected
    component is identified by its smallest id, which is null only if all of its ids are null.
    Duplicate rows are preserved, and empty input returns no rows. See ``compute_fingerprints`` for
    the handling of short, blank and null texts.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    rows = repeat_rows(fingerprints, "copies", "copy")
    clustered = lookup(
        rows,
        _select_representatives(fingerprints, max_distance),
        "fingerprint",
        keys_from=fingerprints,
    )
    return clustered.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unchanged row per ``find_near_duplicates`` component, choosing the smallest id."""
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    duplicate_keys = materialize(
        lookup(
            fingerprints,
            _select_representatives(fingerprints, max_distance),
            "fingerprint",
        )
        .filter("key <> leader OR copies > 1")
        .selectExpr("key", "key = leader AS leads")
    )
    unique_docs = exclude_documents(docs, duplicate_keys)
    repeated_representatives = duplicate_keys.filter("leads")
    return (
        unique_docs
        if repeated_representatives.isEmpty()
        else unique_docs.union(
            select_distinct_documents(docs, repeated_representatives)
        )
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``fingerprint`` and number of ``copies`` for each distinct document ``key``.

    A bit is set if it is set in over half of the XXH64 hashes of the full text's shingles, after
    ASCII lowercasing. A text with fewer than ``shingle_words`` words forms a single shingle. Null
    and blank texts have a fingerprint of zero.
    """
    words = F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0)))
    shingle = F.concat_ws(
        " ", *[F.get("words", F.col("start") + i) for i in range(shingle_words)]
    )
    shingle_hashes = (
        docs.select(document_key(), words.alias("words"))
        .withColumn("start", F.explode_outer(starts))
        .withColumn(
            "hash", F.when(F.size("words") > 0, F.xxhash64(shingle)).otherwise(0)
        )
    )
    # Pack two bit counters into each sum, one per 32-bit half.
    packed_sums = [
        f"sum(shiftright(hash, {bit}) & {1 << 32 | 1}L)" for bit in range(32)
    ]
    bit_counts = [f"({packed} & {2**32 - 1}L)" for packed in packed_sums]
    bit_counts += [f"shiftright({packed}, 32)" for packed in packed_sums]
    bits = [
        f"IF(2 * {n} > count(*), shiftleft(1L, {bit}), 0L)"
        for bit, n in enumerate(bit_counts)
    ]
    return shingle_hashes.groupBy("key").agg(
        F.expr(" | ".join(bits)).alias("fingerprint"),
        F.expr("count_if(start = 0) AS copies"),
    )


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 512
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values within ``max_distance`` of each other.

    This is a sort-merge self-join on the buckets from ``assign_signature_buckets``. The merge step
    verifies distances and keeps only a spanning forest, which has the same connected components as
    the full set of matching pairs.
    """
    buckets = assign_signature_buckets(fingerprints, max_distance, tile_size)
    sorted_buckets = buckets.repartition(*_BUCKET_COLUMNS).sortWithinPartitions(
        *_BUCKET_COLUMNS
    )
    return sorted_buckets.mapInArrow(
        lambda batches: _find_edges_in_buckets(batches, max_distance), EDGE_SCHEMA
    )


def assign_signature_buckets(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Assign distinct fingerprints to buckets so that any pair within ``max_distance`` shares one.

    Variants with many more than ``tile_size`` fingerprints are salted with bit stripes. Any that
    remain oversized are split into tiles, with one bucket per pair of tiles, so no single task has
    to process an entire hot key.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must lie between 0 and {_FINGERPRINT_BITS - 1}")
    num_segments = max_distance // 2 + 1
    segments = [
        _extract_bit_segment(*bounds)
        for bounds in pairwise(
            _FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
        )
    ]
    segmented = fingerprints.select("fingerprint", F.inline(F.array(*segments)))
    hot_segments = (
        segmented.groupBy("low", "high", "bits")
        .count()
        .filter(F.col("count") > tile_size // 2)
    )
    hot_variants = (
        _with_variants(hot_segments)
        .select(*_SIGNATURE_COLUMNS, F.lit(True).alias("crowded"))
        .distinct()
    )
    variants = lookup(
        _with_variants(segmented), materialize(hot_variants), _SIGNATURE_COLUMNS
    )
    signatures = _salt_hot_variants(variants, max_distance + 1)
    tile_counts = (
        signatures.filter("crowded")
        .groupBy(*_SIGNATURE_COLUMNS)
        .agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
        .filter("tiles > 1")
    )
    return (
        lookup(signatures, materialize(tile_counts), _SIGNATURE_COLUMNS)
        .fillna({"tiles": 1})
        .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), "tiles"))
        .withColumn("other", F.expr("explode_outer(sequence(0L, tiles - 1))"))
        .withColumn(
            "tile_pair", F.expr("least(tile, other) * tiles + greatest(tile, other)")
        )
        .select(*_BUCKET_COLUMNS, "fingerprint")
    )


def _extract_bit_segment(low: int, high: int) -> Column:
    mask = (
        f"shiftleft(shiftrightunsigned(-1L, {_FINGERPRINT_BITS - (high - low)}), {low})"
    )
    bits = f"fingerprint & {mask} AS bits, fingerprint & ~{mask} AS other_bits"
    return F.expr(f"struct({low} AS low, {high} AS high, {bits})")


def _with_variants(segments: DataFrame) -> DataFrame:
    wildcards = segments.withColumn(
        "wildcard", F.expr("explode_outer(sequence(low, high - 1))")
    )
    return wildcards.withColumn("variant", F.expr("bits & ~shiftleft(1L, wildcard)"))


def _salt_hot_variants(variants: DataFrame, num_stripes: int) -> DataFrame:
    """Salt each ``crowded`` variant once per stripe, encoding the stripe id in ``wildcard``."""
    masks = [
        sum(1 << bit for bit in range(offset, _FINGERPRINT_BITS, num_stripes))
        for offset in range(num_stripes)
    ]
    mask = F.lit(np.array([0, *masks], np.uint64).view(np.int64).tolist())[
        F.col("stripe")
    ]
    stripe_ids = F.when(
        F.col("crowded"), F.lit(list(range(1, num_stripes + 1)))
    ).otherwise(F.lit([0]))
    return variants.withColumn("stripe", F.explode_outer(stripe_ids)).select(
        F.expr(f"wildcard + {_FINGERPRINT_BITS} * stripe AS wildcard"),
        F.col("variant")
        .bitwiseOR(F.col("other_bits").bitwiseAND(mask))
        .alias("variant"),
        "fingerprint",
        "crowded",
    )


def _find_edges_in_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    carryover = np.empty((len(_BUCKET_COLUMNS) + 1, 0), np.int64)
    for batch in batches:
        rows = np.hstack([carryover, np.array(batch.columns, np.int64)])
        fingerprints = rows[-1]
        index_in_bucket = index_within_run(*rows[:-1])
        union_find = UnionFind(fingerprints)
        probes = np.arange(carryover.shape[1], len(fingerprints))
        for lag in count(1):
            probes = probes[index_in_bucket[probes] >= lag]
            if not len(probes):
                break
            differing_bits = (fingerprints[probes] ^ fingerprints[probes - lag]).view(
                np.uint64
            )
            matches = probes[np.bitwise_count(differing_bits) <= max_distance]
            union_find.link(matches, matches - lag)
        carryover = rows[:, -1 - index_in_bucket[-1] :]
        yield union_find.links()


def _select_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to its component's representative key (``leader``)."""
    rank = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
    )
    components = find_connected_components(
        build_hamming_edges(distinct_fingerprints, max_distance)
    )
    members = components.withColumnRenamed("node", "fingerprint")
    min_ranks = (
        members.join(distinct_fingerprints, "fingerprint")
        .groupBy("component")
        .agg(F.min("rank"))
    )
    ranked_members = lookup(
        members, materialize(min_ranks.toDF("component", "first")), "component"
    )
    representative = F.coalesce("first", "rank")["key"].alias("leader")
    return distinct_fingerprints.join(ranked_members, "fingerprint", "left").select(
        "fingerprint", representative
    )
