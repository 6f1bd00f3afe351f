from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.support.compare import assert_same_rows, collect_rows, settings
from tillstar.llm import queries
from tillstar.llm.components import find_connected_components
from tillstar.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    find_near_duplicates,
    assign_signature_buckets,
)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_ids(fingerprints: list[int], max_distance: int) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(values)).min(axis=1)
    ):
        labels = min_labels
    return labels.tolist()


def test_groups_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, prose(0, 100_000), prose(0, 100_000).upper()]
    for seed in range(1, 8):
        texts += [
            prose(seed, 400 + extra_words)
            for extra_words in (0, 0, 1, 3, 6, 10, 20, 40)
        ]
    fingerprints = list(map(plain_fingerprint, texts))
    group_ids = reference_component_ids(fingerprints, 4)
    assert len(set(group_ids)) < len(set(fingerprints))
    actual_df = queries.simhash_groups(
        spark, {"documents": create_documents_df(spark, enumerate(texts))}
    )
    assert_same_rows(
        actual_df,
        zip(range(len(texts)), (f"{fp:016x}" for fp in fingerprints), group_ids),
    )


@pytest.mark.parametrize("max_distance", [1, 4, 7])
def test_skewed_buckets_preserve_connected_components(spark, max_distance):
    rng, fingerprints = Random(max_distance), set()
    for centre, mutable_bits in (
        (0, range(64)),
        (2**64 - 1, range(24)),
        (2**63, range(0, 64, 3)),
    ):
        for _ in range(150):
            flipped_bits = rng.sample(mutable_bits, rng.randint(0, max_distance + 4))
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    signed_fingerprints = np.sort(
        np.array(list(fingerprints), np.uint64).view(np.int64)
    )
    group_ids = reference_component_ids(
        signed_fingerprints.view(np.uint64).tolist(), max_distance
    )
    df = spark.createDataFrame(pa.table({"fingerprint": signed_fingerprints}))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        components = dict(
            collect_rows(
                find_connected_components(
                    build_hamming_edges(df, max_distance, tile_size=16)
                )
            )
        )
    assert [
        components.get(fp, fp) for fp in signed_fingerprints
    ] == signed_fingerprints[group_ids].tolist()


def test_bucketing_scales_linearly_for_unrelated_fingerprints_sharing_a_segment(spark):
    def count_bucket_entries(num_rows: int) -> int:
        fingerprints_df = spark.range(num_rows).selectExpr(
            "shiftleft(xxhash64(id), 21) AS fingerprint"
        )
        return assign_signature_buckets(
            fingerprints_df, max_distance=4, tile_size=64
        ).count()

    assert count_bucket_entries(4000) == 4 * count_bucket_entries(1000)


def test_links_near_duplicates_sharing_only_a_skewed_bucket(spark, as_if_large):
    rng, pairs = Random(0), []
    for _ in range(300):
        fingerprint = rng.getrandbits(42) << 21
        flipped_bits = rng.sample(range(21, 42), 2) + rng.sample(range(42, 63), 2)
        pairs.append((fingerprint, fingerprint ^ sum(1 << bit for bit in flipped_bits)))
    df = spark.createDataFrame(pa.table({"fingerprint": np.ravel(pairs)}))
    edges_df = build_hamming_edges(df, max_distance=4, tile_size=16).distinct()
    assert_same_rows(edges_df, [(max(pair), min(pair)) for pair in pairs])


def test_finds_components_when_edges_exceed_single_task_limit(spark):
    edges_df = (
        spark.range(60)
        .filter("id % 20 > 0")
        .selectExpr("id AS source", "id - 1 AS target")
    )
    expected = [(node, node - node % 20) for node in range(60)]
    assert_same_rows(find_connected_components(edges_df, links_per_task=10), expected)


def test_deduplication_keeps_one_original_row_with_null_and_duplicate_ids(
    spark, as_if_large
):
    text_a, text_b, text_c = (prose(seed, 50) for seed in range(3))
    rows = [(5, text_a), (5, text_a), (7, text_a), (None, text_a), (5, text_b)]
    rows += [(None, text_c), (None, text_c), (9, None), (8, "")]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df,
        create_documents_df(spark, [(5, text_a), (5, text_b), (None, text_c), (8, "")]),
    )
    group_ids = [5, 5, 5, 5, 5, None, None, 8, 8]
    actual_df = find_near_duplicates(docs_df).drop("fingerprint")
    assert_same_rows(
        actual_df,
        [(doc_id, group_id) for (doc_id, _), group_id in zip(rows, group_ids)],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()
