"""Approximate nearest neighbours by inner product, over balanced posting lists.

The design follows Chen et al. (2021). Every vector is posted to its nearest centroid's list, and a
vector near a boundary to several. A query walks a graph of the centroids and reads the lists that
are not much farther than the nearest. How much farther is measured against brute force.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.batches import bounds_of, ranges, run_starts
from tillstar.llm.centroids import CentroidGraph, balanced_centroids, closure
from tillstar.llm.vectors import MATCHES, NO_MATCHES, Vectors, best_of, contenders
from tillstar.operators.joins import row_origin
from tillstar.operators.reshape import literal_rows
from tillstar.scratch import materialize
from tillstar.session import shuffle_partitions

log = logging.getLogger(__name__)

_POINTS_PER_CENTROID = 8
_QUERIES_AT_ONCE = 2048


@dataclass(frozen=True)
class IndexOptions:
    """How an index is built.

    Centroids are fitted on a sample of at most ``sample_values`` numbers, aiming at ``list_size``
    vectors each; every vector is indexed. It goes to at most ``replicas`` lists, whose squared
    distance is within ``replica_slack`` times the nearest. A task searches a shard of about
    ``shard_values`` numbers. A list that is longer spans several shards, and all of them are read.
    """

    list_size: int = 100
    replicas: int = 4
    replica_slack: float = 1.3
    sample_values: int = 4_000_000
    shard_values: int = 2_000_000


@dataclass(frozen=True)
class VectorIndex:
    """The stored ``vectors`` with their ``lists``, and what it takes to find a list.

    With all postings in a row, list ``i`` runs from ``bounds[i]`` to ``bounds[i + 1]``. ``ratio``
    is the pruning ratio, and ``recall`` what ``calibrated`` measured for it.
    """

    vectors: DataFrame
    graph: CentroidGraph
    bounds: np.ndarray
    shard_size: int
    ratio: float = np.inf
    recall: float = 1.0

    def calibrated(
        self, queries: DataFrame, k: int, target_recall: float = 0.96, probes: int = 200
    ) -> "VectorIndex":
        """The index with the first ratio at which ``probes`` of the queries reach the recall."""
        sample = _sample(self._searchable(queries), probes)
        truth = exact_neighbours(self.vectors, sample, k).select("query_id", "vec_id")
        nearest = self.vectors.join(F.broadcast(truth), "vec_id")
        found = nearest.select("query_id", "lists").collect()
        if not found:
            return self
        points = dict(zip(sample.ids.tolist(), _on_sphere(sample.values)))
        for ratio in (*(1 + 0.01 * 1.25 ** np.arange(32)), np.inf):
            read = {
                key: set(self.graph.search(points[key], ratio, k + 1)) for key in points
            }
            recall = np.mean(
                [not read[query].isdisjoint(lists) for query, lists in found]
            )
            if recall >= target_recall:
                break
        log.info("a pruning ratio of %.3f gives a recall of %.3f", ratio, recall)
        return replace(self, ratio=float(ratio), recall=float(recall))

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Each query's ``k`` nearest among the lists that it reads."""
        visits = self._postings().unionByName(
            self._routed(self._searchable(queries), k)
        )
        # The work outgrows the input, so partitions must not be merged by their size.
        placed = visits.repartitionById(
            shuffle_partitions(visits.sparkSession), "shard"
        )
        in_order = placed.sortWithinPartitions("shard", "is_query")
        found = in_order.mapInArrow(lambda batches: _search_shards(batches, k), MATCHES)
        return _ranked(
            found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k
        )

    def _searchable(self, queries: DataFrame) -> DataFrame:
        return _usable(queries).filter(
            F.size("embedding") == self.graph.centroids.shape[1] - 1
        )

    def _postings(self) -> DataFrame:
        """One row per vector and list, in the shard of a slot that is drawn from that list."""
        extents = (
            (number, *ends)
            for number, ends in enumerate(pairwise(self.bounds.tolist()))
        )
        lists = literal_rows(
            self.vectors.sparkSession, extents, "list int, first long, end long"
        )
        shard = F.expr(
            f"int((first + pmod(ticket, end - first)) DIV {self.shard_size}) AS shard"
        )
        return (
            self.vectors.withColumn(
                "ticket", F.xxhash64("vec_id", row_origin(self.vectors))
            )
            .withColumn("list", F.explode("lists"))
            .join(F.broadcast(lists), "list")
            .select("vec_id", "embedding", F.array("list").alias("lists"), shard)
            .withColumn("is_query", F.lit(False))
        )

    def _routed(self, queries: DataFrame, k: int) -> DataFrame:
        """One row per query and shard, with the lists that the query reads there."""
        graph, ratio = self.graph, self.ratio
        firsts = self.bounds[:-1] // self.shard_size
        spans = (self.bounds[1:] - 1) // self.shard_size - firsts + 1

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _in_blocks(batches):
                points = _on_sphere(Vectors.of(batch).values)
                wanted = [
                    np.sort(graph.search(point, ratio, k + 1)) for point in points
                ]
                lists = np.concatenate(wanted).astype(np.int32)
                rows = (
                    np.arange(len(batch))
                    .repeat(list(map(len, wanted)))
                    .repeat(spans[lists])
                )
                shards = ranges(firsts[lists], spans[lists]).astype(np.int32)
                starts = run_starts(rows, shards)
                offsets = np.append(starts, len(rows)).astype(np.int32)
                grouped = pa.ListArray.from_arrays(offsets, lists.repeat(spans[lists]))
                routed = batch.take(rows[starts]).append_column("lists", grouped)
                yield routed.append_column("shard", pa.array(shards[starts]))

        schema = f"{queries.schema.toDDL()}, lists array<int>, shard int"
        return queries.mapInArrow(route, schema).withColumn("is_query", F.lit(True))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    options: IndexOptions = IndexOptions(),
) -> DataFrame:
    """Each query's ``k`` nearest ``vectors``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and ``embedding``. The score is the exact inner product, ties go to
    the smaller id, and no query finds its own id. With fewer candidates, all are returned. A row
    takes no part if its id is null, or if its vector is null, zero, not finite throughout or not
    of the most common length. A repeated id counts once, by its best score. No rows give none.
    """
    index = build_index(vectors, options)
    if index is None:
        return _ranked(literal_rows(vectors.sparkSession, [], MATCHES), k)
    return index.calibrated(queries, k).search(queries, k)


def build_index(
    vectors: DataFrame, options: IndexOptions = IndexOptions()
) -> VectorIndex | None:
    """An index that prunes nothing until it is calibrated, or None if no vector is usable."""
    norm = F.expr("aggregate(embedding, 0D, (total, x) -> hypot(total, x))")
    shapes = _usable(vectors).groupBy(F.size("embedding").alias("size"))
    common = (
        shapes.agg(F.count("*").alias("n"), F.max(norm))
        .orderBy(F.desc("n"), "size")
        .first()
    )
    if common is None:
        return None
    dimensions, count, radius = common
    usable = _usable(vectors).filter(F.size("embedding") == dimensions)
    sample = _sample(usable, max(options.sample_values // dimensions, 1), count)
    points = np.unique(_on_sphere(sample.values, radius), axis=0)
    lists = max(min(count // options.list_size, len(points) // _POINTS_PER_CENTROID), 1)
    centroids = balanced_centroids(points, lists)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_blocks(batches):
            own = _on_sphere(Vectors.of(batch).values, radius)
            chosen = closure(own, centroids, options.replicas, options.replica_slack)
            offsets = bounds_of((chosen >= 0).sum(axis=1)).astype(np.int32)
            numbers = chosen[chosen >= 0].astype(np.int32)
            yield batch.append_column(
                "lists", pa.ListArray.from_arrays(offsets, numbers)
            )

    posted = materialize(
        usable.mapInArrow(post, f"{usable.schema.toDDL()}, lists array<int>")
    )
    sizes, residents = np.zeros((2, lists), np.int64)
    counted = posted.select(F.posexplode("lists")).groupBy("col")
    for number, size, own in counted.agg(
        F.count("*"), F.expr("count_if(pos = 0)")
    ).collect():
        sizes[number], residents[number] = size, own
    graph = CentroidGraph.over(centroids, residents)
    return VectorIndex(
        posted, graph, bounds_of(sizes), max(options.shard_values // dimensions, 1)
    )


def exact_neighbours(vectors: DataFrame, queries: Vectors, k: int) -> DataFrame:
    """Brute force for a few ``queries``, against all of the usable ``vectors`` block by block."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = NO_MATCHES
        floors = np.full(len(queries.ids), -np.inf)
        for batch in batches:
            best = best_of([best, contenders(queries, Vectors.of(batch), k, floors)], k)
        yield best.batch()

    return _ranked(vectors.select("vec_id", "embedding").mapInArrow(scan, MATCHES), k)


def _usable(vectors: DataFrame) -> DataFrame:
    finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {finite} AND exists(embedding, x -> x <> 0)"
    )


def _sample(vectors: DataFrame, size: int, count: int | None = None) -> Vectors:
    """The ``size`` vectors whose ids hash lowest. Their ``count`` lets most rows drop out early."""
    ticket = F.xxhash64("vec_id") / 2.0**64 + 0.5
    likely = vectors.filter(ticket <= (1.2 * size + 100) / count) if count else vectors
    rows = (
        likely.orderBy(ticket, "embedding")
        .limit(size)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    if rows and len(rows[0]):
        return Vectors.of(rows[0])
    return (
        _sample(vectors, size)
        if count
        else Vectors(np.empty(0, np.int64), np.empty((0, 0)))
    )


def _on_sphere(values: np.ndarray, radius: float | None = None) -> np.ndarray:
    """Unit vectors of one more dimension, among which a larger inner product is a shorter distance.

    Indexed vectors are scaled by their largest norm, the ``radius``, and queries by their own.
    """
    scaled = values / (
        radius or np.hypot.reduce(values, axis=1, keepdims=True, initial=0)
    )
    rest = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
    return np.column_stack([scaled, rest]).astype(np.float32)


def _ranked(matches: DataFrame, k: int) -> DataFrame:
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(best_first).alias("rank")
    return matches.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _in_blocks(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """``batches`` cut into short ones, and also wherever one of the columns ``keys`` changes."""
    for batch in batches:
        blocks = np.arange(len(batch)) // _QUERIES_AT_ONCE
        starts = run_starts(blocks, *(np.asarray(batch[key]) for key in keys))
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _members(rows: pa.RecordBatch) -> dict[int, np.ndarray]:
    """For each list, the rows that name it."""
    lists = rows["lists"].flatten().to_numpy()
    order = np.argsort(lists, kind="stable")
    starts = run_starts(lists[order])
    owners = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["lists"]))
    return dict(zip(lists[order][starts].tolist(), np.split(owners[order], starts[1:])))


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Hold one shard's postings at a time, while any number of its queries stream past."""

    def section(block: pa.RecordBatch) -> tuple[int, bool]:
        return block["shard"][0].as_py(), block["is_query"][0].as_py()

    loaded = None
    for (shard, is_query), blocks in groupby(
        _in_blocks(batches, "shard", "is_query"), section
    ):
        if not is_query:
            rows = pa.concat_batches(list(blocks))
            loaded, postings, posted = shard, Vectors.of(rows), _members(rows)
        elif shard == loaded:
            yield from (_search_lists(block, postings, posted, k) for block in blocks)


def _search_lists(
    block: pa.RecordBatch, postings: Vectors, posted: dict[int, np.ndarray], k: int
) -> pa.RecordBatch:
    queries = Vectors.of(block)
    floors = np.full(len(block), -np.inf)
    found = []
    for number, readers in _members(block).items():
        if number in posted:
            members = postings.take(posted[number])
            reached = floors[readers]
            found.append(contenders(queries.take(readers), members, k, reached))
            floors[readers] = reached
    return best_of(found, k).batch()
