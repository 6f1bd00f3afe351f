"""Compare the generic operators with brute-force results, including their large-data code paths."""

import re
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import accumulate, combinations, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    written_plans,
)
from tests.support.tables import BASE_TIMESTAMP
from tillstar.functions.measures import spend_moments, sum_squared_deviations
from tillstar.operators.graph import connected_components, page_rank
from tillstar.operators.intervals import merge_sessions
from tillstar.operators.joins import Salting, lookup, row_salt_source
from tillstar.operators.ordering import range_partition
from tillstar.operators.pairs import generate_candidate_pairs
from tillstar.operators.quantiles import compute_percentiles
from tillstar.operators.regression import fit_least_squares
from tillstar.operators.reshape import create_literal_df, repeat_rows
from tillstar.scratch import materialize


def largest_task_share(df) -> float:
    sizes = Counter(
        row[0] for row in collect_rows(df.select(F.spark_partition_id(), "*"))
    )
    return max(sizes.values()) / sum(sizes.values())


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 1 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 1000 END AS key"
    return spark.range(0, 30_000, numPartitions=16).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, as_if_large, how):
    rows = [(1, "a"), (1, "b"), (None, "c"), *[(key, "d") for key in range(2, 500)]]
    lookup_df = create_literal_df(spark, rows, "key int, value string")
    assert_same_rows(
        lookup(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_salted_lookup_reduces_skew_from_hot_and_null_keys(spark, skewed, as_if_large):
    lookup_df = spark.range(1000).selectExpr("id AS key", "id AS value")
    assert largest_task_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_task_share(lookup(skewed, lookup_df, "key")) < 1 / 4


def test_salted_lookup_reduces_skew_from_duplicate_rows(spark, as_if_large):
    duplicates_df = spark.range(0, 30_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 1, id) AS key"
    )
    lookup_df = spark.range(1000).selectExpr("id AS key", "id AS value")
    assert largest_task_share(lookup(duplicates_df, lookup_df, "key")) < 1 / 4
    single_file_df = materialize(duplicates_df.coalesce(1))
    joined_df = lookup(
        single_file_df, lookup_df, "key", spread_by=row_salt_source(single_file_df)
    )
    assert largest_task_share(joined_df) < 1 / 4


def test_salting_detects_hot_keys_for_each_join(skewed):
    df = skewed.selectExpr("id", "key", "IF(id % 2 = 0, 7, id) AS other")
    id_salting, key_salting, other_salting = Salting.for_each(
        df, [["id"], ["key"], ["other"]]
    )
    assert id_salting.lanes is None
    assert_same_rows(
        df.filter(key_salting.lanes > 1).select("key").distinct(), [(1,), (None,)]
    )
    assert_same_rows(
        df.filter(other_salting.lanes > 1).select("other").distinct(), [(7,)]
    )


def test_lookup_respects_broadcast_threshold(spark, skewed):
    def get_lookup_plan(num_keys: int) -> str:
        return get_physical_plan(
            lookup(skewed, spark.range(num_keys).selectExpr("id AS key"), "key")
        )

    assert "Broadcast" in get_lookup_plan(1000)
    assert "Broadcast" not in get_lookup_plan(100_000_000)


def test_lookup_rejects_join_types_that_expose_replicated_rows(skewed):
    with pytest.raises(ValueError, match="not full"):
        lookup(skewed, skewed, "key", "full")


def test_lag_lead_and_running_totals_span_range_partitions(spark, as_if_large):
    rng = Random(1)
    groups = [None] * 5 + [3] * 10 + list(range(8))
    rows = [
        (rng.choice(groups), step, rng.choice([None, -4, 1, 7])) for step in range(2000)
    ]
    partitioned = range_partition(
        create_literal_df(spark, rows, "g int, step int, v int"), ["step"], ["g"]
    )
    annotated = partitioned.annotate(
        previous={"before": F.col("v")},
        following={"after": F.col("v")},
        running_totals={"total": F.col("v")},
    )
    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: str(row[0])), key=lambda row: row[0]
    ):
        group_rows = list(group_rows)
        values = [value for _, _, value in group_rows]
        totals = accumulate(value or 0 for value in values)
        window_values = zip([None, *values], [*values[1:], None], totals)
        expected += [(*row, *extra) for row, extra in zip(group_rows, window_values)]
    assert_same_rows(annotated.rows, expected)
    assert largest_task_share(annotated.rows) < 1 / 4


def test_weighted_percentiles_match_numpy(spark, as_if_large):
    rng = Random(2)
    rows = [
        (rng.choice([None, "a", "a"]), rng.randrange(300), 1 + i % 4)
        for i in range(900)
    ]
    rows += [("single", 5, 1), ("a", None, 9), ("only nulls", None, 1), ("a", 17, 800)]
    actual_df = compute_percentiles(
        create_literal_df(spark, rows, "g string, v int, weight bigint"),
        ["g"],
        "v",
        [0, 25, 99, 100],
    )
    expected = []
    for group in (None, "a", "single"):
        values = [
            v
            for g, v, weight in rows
            if g == group and v is not None
            for _ in range(weight)
        ]
        expected.append(
            (group, len(values), *np.percentile(values, [0, 25, 99, 100]).tolist())
        )
    assert_same_rows(actual_df, expected)


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts = {"one": 1, "edge": 10_000, "just over": 10_001, "hot": 400_003}
    repeated_df = repeat_rows(
        create_literal_df(spark, counts.items(), "name string, n bigint"), "n", "copy"
    )
    actual_df = repeated_df.groupBy("name").agg(
        F.count("*"), F.count_distinct("copy"), F.max("copy")
    )
    assert_same_rows(actual_df, [(name, n, n, n) for name, n in counts.items()])
    assert largest_task_share(repeated_df) < 1 / 3


def test_large_group_pairs_are_unique_and_distributed_across_partitions(spark):
    items_df = spark.range(60).selectExpr("id div 60 AS g", "id AS item")
    pairs_df = generate_candidate_pairs(
        items_df, ["g"], "item", group_size=F.lit(10_000)
    )
    assert_same_rows(pairs_df.drop("g"), combinations(range(60), 2))
    assert largest_task_share(pairs_df) < 1 / 2


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = Random(3).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *[(1500, leaf) for leaf in range(1000, 1100)],
        (-7, -7),
    ]
    edges_df = create_literal_df(spark, edges * 2, "source bigint, target bigint")
    components_df = connected_components(edges_df)
    star_rows = [(node, 1000, 101) for node in [1500, *range(1000, 1100)]]
    assert_same_rows(
        components_df, [*[(node, 0, 200) for node in path], *star_rows, (-7, -7, 1)]
    )


@pytest.mark.parametrize("route", ["broadcast", "shuffle"])
def test_page_rank_matches_exact_solution(spark, request, route):
    if route == "shuffle":
        request.getfixturevalue("as_if_large")
    rng, size = Random(4), 900
    edges = [(0, node, 1) for node in range(1, size - 3)]
    for _ in range(900):
        edges.append((rng.randrange(600), rng.randrange(40), rng.randint(1, 9)))
    edges += [(size - 3, size - 2, 5), (size - 2, size - 3, 5), (size - 1, size - 1, 0)]
    weights = np.zeros((size, size))
    for source, target, weight in edges:
        weights[target, source] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(size) - 0.85 * weights / weights.sum(axis=0)
    expected = np.linalg.solve(coefficients, [0.15 / size] * size)

    ranks_df = page_rank(
        create_literal_df(spark, edges, "source int, target int, weight int")
    )
    scores = [
        score for _, score in sorted(collect_rows(ranks_df.select("node", "score")))
    ]
    assert scores == pytest.approx(expected, rel=1e-3)
    assert sum(scores) == pytest.approx(1)


def test_page_rank_iterations_do_not_broadcast_scores_or_shuffle_edges(spark):
    ring_df = spark.range(20).selectExpr(
        "id AS source", "(id + 1) % 20 AS target", "1 AS weight"
    )
    with written_plans() as plans:
        ranks_df = page_rank(materialize(ring_df))
    assert_same_rows(
        ranks_df.select("node", "score"), [(node, 0.05) for node in range(20)]
    )
    plan_above_edge_scan = plans[-1].partition("InMemoryTableScan")[0]
    assert re.findall(r"\w+Join|Exchange", plan_above_edge_scan) == [
        "Exchange",
        "ShuffledHashJoin",
    ]


def test_sessions_split_only_when_gap_is_exceeded(spark):
    def make_session(start: float, end: float, count: int = 1) -> tuple:
        return (
            1,
            BASE_TIMESTAMP + timedelta(minutes=start),
            BASE_TIMESTAMP + timedelta(minutes=end),
            count,
        )

    rows = [
        make_session(0, 200),
        make_session(50, 50),
        make_session(100, 100),
        make_session(230, 230),
        make_session(260.001, 260.001),
    ]
    schema = "k int, session_start timestamp, session_end timestamp, n int"
    merged_df = merge_sessions(
        create_literal_df(spark, rows, schema), "k", timedelta(minutes=30), ["n"]
    )
    assert_same_rows(
        merged_df, [make_session(0, 230, 4), make_session(260.001, 260.001)]
    )


def test_least_squares_is_exact_and_detects_collinearity(spark):
    df = spark.range(50).selectExpr(
        "id + 1000000 AS a", "id % 3 AS b", "1 + id % 2 AS weight"
    )
    df = df.selectExpr("*", "7 + 2 * a - 5 * b AS y", "a + b AS both")
    fit = fit_least_squares(df, "y", ["a", "b"], few_valued=["b"])
    assert fit == ({"intercept": 7, "a": 2, "b": -5}, 75)
    assert set(
        fit_least_squares(df, "y", ["a", "b", "both"]).coefficients.values()
    ) == {None}


def test_sum_squared_deviations_is_numerically_stable_for_large_mean(spark):
    amounts = [(Decimal("9999999999.98"), 3), (Decimal("9999999999.99"), 1)]
    df = create_literal_df(spark, amounts, "spend_per_txn decimal(12,2), weight bigint")
    (actual,) = df.agg(*spend_moments()).select(sum_squared_deviations()).first()
    assert actual == pytest.approx(3 * 0.0025**2 + 0.0075**2)
