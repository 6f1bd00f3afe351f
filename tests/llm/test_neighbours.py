import math

import numpy as np
import pytest

from tests.llm.support import add_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows
from tillstar.llm import queries
from tillstar.llm.centroids import fit_balanced_centroids, assign_posting_lists
from tillstar.llm.neighbours import IndexOptions, build_index, nearest_neighbours
from tillstar.operators.reshape import create_literal_df


def create_embeddings_df(spark, rows):
    return add_conflicting_columns(
        create_literal_df(spark, rows, "vec_id long, embedding array<float>")
    )


def brute_force_knn(vectors: dict[int, list], k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    values = np.array(list(vectors.values()), "f4").astype("f8")
    neighbours = []
    for query_idx in np.flatnonzero(ids % 20 == 0):
        scores = (values * values[query_idx]).sum(axis=1)
        top_k = [
            idx for idx in np.lexsort((ids, -scores))[: k + 1] if idx != query_idx
        ][:k]
        for rank, idx in enumerate(top_k, start=1):
            neighbours.append(
                (int(ids[query_idx]), rank, int(ids[idx]), float(scores[idx]))
            )
    return neighbours


def generate_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(0)
    noise = rng.standard_normal((4000, 24))
    if kind == "clustered":
        return (
            3 * rng.standard_normal((60, 24))[rng.integers(0, 60, len(noise))] + noise
        )
    return noise * rng.lognormal(0, 0.5, (len(noise), 1)) if kind == "uneven" else noise


@pytest.mark.parametrize("kind", ["uniform", "clustered", "uneven"])
def test_recall_against_brute_force(spark, kind):
    vectors = dict(enumerate(generate_vectors(kind).tolist()))
    embeddings_df = create_embeddings_df(spark, vectors.items())
    query_df = embeddings_df.filter("vec_id % 20 = 0")
    index = build_index(embeddings_df, IndexOptions(list_size=40, shard_values=100_000))
    index = index.calibrated(query_df, 20, probes=60)
    actual = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in collect_rows(index.search(query_df, 20))
    }
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_knn(vectors, 20)
    }
    true_positives = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(true_positives) >= 0.9 * len(expected)
    assert all(
        math.isclose(actual[pair], expected[pair], rel_tol=1e-12)
        for pair in true_positives
    )
    assert index.ratio < 3 and index.vectors.count() == len(vectors) < index.bounds[-1]


def test_duplicate_vectors_span_shards_and_ties_break_by_lowest_id(spark):
    values = generate_vectors("uniform")[:600]
    values[::3] = 5 * values[0]
    vectors = dict(enumerate(values.tolist()))
    embeddings_df = create_embeddings_df(spark, vectors.items())
    options = IndexOptions(shard_values=2400)
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 60 = 0"), 20, options
    )
    assert_same_rows(
        neighbours_df, [row for row in brute_force_knn(vectors, 20) if row[0] % 60 == 0]
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {0: [1, 0], -20: [-1e30, 2], 1: [1, 1], 2: [1, -1], 3: [1e-30, 0]}
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 2, 3],
    ]
    rows = [*valid_vectors.items(), (1, [1, 1]), (0, [1, 0]), (None, [9, 9])]
    rows += [(20 * i, vector) for i, vector in enumerate(invalid_vectors, start=1)]
    neighbours_df = queries.embedding_neighbours(
        spark, {"embeddings": create_embeddings_df(spark, rows)}
    )
    assert neighbours_df.dtypes == [
        *zip(neighbours_df.columns, ["bigint", "int", "bigint", "double"])
    ]
    assert_same_rows(neighbours_df, brute_force_knn(valid_vectors, 20))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert queries.embedding_neighbours(
        spark, {"embeddings": create_embeddings_df(spark, rows)}
    ).isEmpty()


def test_posting_lists_are_balanced_for_skewed_data():
    points = generate_vectors("uniform").astype(np.float32)
    points[:2000] = 0.01 * points[:2000] + 4
    sizes = np.bincount(
        assign_posting_lists(points, fit_balanced_centroids(points, 40), 1, 1.0)[:, 0]
    )
    assert len(sizes) == 40 and 50 < sizes.min() and sizes.max() < 160
