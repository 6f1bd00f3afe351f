"""Graph algorithms over a DataFrame of edges from ``source`` to ``target``."""

import logging
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import fits_broadcast, lookup, measured
from tillstar.operators.pairs import enrich_pairs
from tillstar.scratch import materialize

log = logging.getLogger(__name__)

_BLOCK_COLUMN = "_cell"
_NODES_PER_BAND = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component`` and the component's ``size``.

    A component is identified by its smallest node. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): every node merges into the neighbour with the lowest hash, and the smaller graph is
    contracted again with a new hash. The number of iterations is logarithmic even for long paths,
    and the edge count never grows.
    """
    active_edges_df = materialize(
        edges_df.selectExpr("source AS node_a", "target AS node_b")
    )
    roots_df = None
    for iteration in count():
        root_expr = f"IF(xxhash64({iteration}, node_a) < xxhash64({iteration}, node_b), node_a, node_b)"
        merges_df = measured(
            active_edges_df.selectExpr(
                "explode(array(node_a, node_b)) AS node", f"{root_expr} AS root"
            )
            .groupBy("node")
            .agg(F.expr(f"min_by(root, xxhash64({iteration}, root)) AS root"))
        )
        roots_df = merges_df if roots_df is None else _update_roots(roots_df, merges_df)
        active_edges_df = materialize(
            enrich_pairs(active_edges_df, merges_df, "node")
            .filter("root_a <> root_b")
            .selectExpr(
                "least(root_a, root_b) AS node_a", "greatest(root_a, root_b) AS node_b"
            )
            .distinct()
        )
        if active_edges_df.isEmpty():
            break
    roots_df = materialize(roots_df)
    components_df = roots_df.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(roots_df, measured(components_df), "root").drop("root")


def _update_roots(roots_df: DataFrame, merges_df: DataFrame) -> DataFrame:
    """Replace each node's root with the node that root was merged into, if any."""
    root_mapping_df = merges_df.selectExpr("node AS root", "root AS next_root")
    if not fits_broadcast(root_mapping_df):
        roots_df = materialize(roots_df)
    return lookup(roots_df, root_mapping_df, "root").selectExpr(
        "node", "coalesce(next_root, root) AS root"
    )


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each ``node`` with its ``incoming`` and ``outgoing`` weight and PageRank ``score``.

    Scores sum to 1, and each is within a relative ``tolerance`` of the exact solution. An edge with
    zero ``weight`` only declares its nodes, and a dangling node (no outgoing weight) distributes its
    score evenly over all nodes. ``edges_df`` should be materialized, as it is read several times.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    endpoints_expr = "stack(2, source, bigint(weight), 0L, target, 0L, bigint(weight))"
    nodes_df = materialize(
        edges_df.selectExpr(f"{endpoints_expr} AS (node, outgoing, incoming)")
        .groupBy("node")
        .agg(F.sum("outgoing").alias("outgoing"), F.sum("incoming").alias("incoming"))
    )
    node_count, total_weight = nodes_df.agg(F.count("*"), F.sum("incoming")).first()
    if not total_weight:
        return nodes_df.withColumn("score", F.lit(1 / max(node_count, 1)))

    # Add a zero-weight self-loop to every node so that no node is dropped during an iteration.
    transitions_df = (
        lookup(
            edges_df.filter("weight > 0").withColumnRenamed("source", "node"),
            nodes_df,
            "node",
        )
        .selectExpr("node", "target", f"{damping}D * weight / outgoing AS share")
        .unionByName(nodes_df.selectExpr("node", "node AS target", "0D AS share"))
    )
    # Teleportation and dangling nodes both add a constant to every node. Any positive ``base_score``
    # thus gives a multiple of the solution, and the one that preserves the total converges fastest.
    base_score = (1 - damping) / node_count
    scores_df = nodes_df.withColumn(
        "score", base_score + F.col("incoming") * (damping / total_weight)
    )
    convergence_threshold = tolerance / (
        2 * _estimate_error_amplification(node_count, damping)
    )
    # Correcting ``base_score`` can double the error, so iterations in between must more than halve it.
    iterations_per_check = math.ceil(math.log(0.45, damping))
    with _cached_join(transitions_df, node_count) as join_scores:
        while True:
            for _ in range(iterations_per_check):
                scores_df = _run_page_rank_iteration(
                    join_scores(scores_df.select("node", "score")), base_score
                )
            scores_df = materialize(scores_df)
            max_change, mean_drift, total_score = scores_df.selectExpr(
                "max(abs(score / before - 1))", "avg(score - before)", "sum(score)"
            ).first()
            log.debug("PageRank scores still change by %.2g per step", max_change)
            if max_change <= convergence_threshold:
                return nodes_df.join(
                    scores_df.selectExpr("node", f"score / {total_score!r}D AS score"),
                    "node",
                )
            base_score -= mean_drift


def _run_page_rank_iteration(
    contributions_df: DataFrame, base_score: float
) -> DataFrame:
    return contributions_df.groupBy(F.expr("target AS node")).agg(
        F.expr(f"{base_score!r}D + sum(share * score) AS score"),
        F.expr("max(IF(node = target, score, NULL)) AS before"),
    )


@contextmanager
def _cached_join(
    moves: DataFrame, node_count: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins cached ``moves`` to a per-node table without reshuffling them.

    Uses 2D edge partitioning: nodes are hashed into bands, and edges are cached in one block per
    pair of source and target bands, which also spreads out high-degree nodes. Regardless of a node's
    degree, an iteration shuffles its score and partial sums at most once per band. Nothing is
    broadcast, as that would send all scores through the driver on every iteration.
    """
    parallelism = moves.sparkSession.sparkContext.defaultParallelism
    num_bands = math.ceil(max(math.sqrt(parallelism), node_count / _NODES_PER_BAND))

    def hash_to_band(node_col: str) -> Column:
        return F.pmod(F.xxhash64(node_col), num_bands).cast("int")

    def partition_by_block(df: DataFrame, block_id: Column) -> DataFrame:
        return df.withColumn(_BLOCK_COLUMN, block_id).repartitionById(
            num_bands * num_bands, _BLOCK_COLUMN
        )

    first_block_id = hash_to_band("node") * num_bands
    band_block_ids = F.explode(
        F.sequence(first_block_id, first_block_id + num_bands - 1)
    )
    partitioned_df = partition_by_block(moves, first_block_id + hash_to_band("target"))
    partitioned_df.persist()
    try:
        partitioned_df.count()
        yield lambda nodes_df: partitioned_df.join(
            partition_by_block(nodes_df, band_block_ids).hint("shuffle_hash"),
            [_BLOCK_COLUMN, "node"],
        )
    finally:
        partitioned_df.unpersist()


def _estimate_error_amplification(node_count: int, damping: float) -> float:
    """Estimate the maximum ratio of a score's relative error to its relative change per iteration.

    This is the mean length of the random walks that contribute to the score. Beyond the length at
    which damping reduces the total mass to that of one node, walks contribute only a geometric tail.
    """
    return math.log(node_count) / -math.log(damping) + 2 / (1 - damping)
