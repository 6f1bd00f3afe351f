"""Exact inner-product search among the bounded blocks of vectors that one task holds."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillstar.llm.batches import extend_hash, place_in_run

MATCHES = "query_id long, vec_id long, score double"

_BLOCK_CELLS = 1 << 20
_ROUNDING = 1e-12


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> "Vectors":
        """The ``vec_id`` and ``embedding`` of at least one row, in double precision."""
        values = rows["embedding"].flatten().to_numpy().astype(np.float64)
        return cls(rows["vec_id"].to_numpy(), values.reshape(len(rows), -1))

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(self.ids[rows], self.values[rows])


class Matches(NamedTuple):
    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    def batch(self) -> pa.RecordBatch:
        return pa.record_batch(self._asdict())


NO_MATCHES = Matches(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


def best_of(found: Iterable[Matches], k: int) -> Matches:
    """Each query's ``k`` best distinct matches, with ties going to the smaller id."""
    queries, ids, scores = map(np.concatenate, zip(NO_MATCHES, *found))
    order = np.lexsort((ids, -scores, queries))
    order = order[place_in_run(queries[order], ids[order]) == 0]
    order = order[place_in_run(queries[order]) < k]
    return Matches(queries[order], ids[order], scores[order])


def contenders(
    queries: Vectors, candidates: Vectors, k: int, floors: np.ndarray
) -> Matches:
    """Matches that include each query's ``k`` best among ``candidates``, other than itself.

    ``floors`` holds a score that each query has already reached k times. Matches below it are left
    out, and it is raised in place. A matrix product rounds by position, so it only draws up a
    shortlist, which is scored again pair by pair: equal vectors then tie exactly.
    """
    candidates = _without_surplus_copies(candidates, k + 1)
    step = max(_BLOCK_CELLS // len(candidates.ids), 1)
    found = []
    error = (
        _ROUNDING * np.abs(queries.values).sum(axis=1) * np.abs(candidates.values).max()
    )
    for start in range(0, len(queries.ids), step):
        run = slice(start, start + step)
        block = queries.take(run)
        others = block.ids[:, None] != candidates.ids
        rough = np.where(others, block.values @ candidates.values.T, -np.inf)
        if rough.shape[1] >= k:
            kth_best = np.partition(rough, -k, axis=1)[:, -k]
            floors[run] = np.maximum(floors[run], kth_best - error[run])
        rows, columns = np.nonzero(
            others & (rough >= (floors[run] - error[run])[:, None])
        )
        parts = len(rows) * block.values.shape[1] // _BLOCK_CELLS + 1
        scores = [
            np.einsum("ij,ij->i", block.values[left], candidates.values[right])
            for left, right in zip(
                np.array_split(rows, parts), np.array_split(columns, parts)
            )
        ]
        shortlist = Matches(
            block.ids[rows], candidates.ids[columns], np.concatenate(scores)
        )
        found.append(
            best_of([shortlist], k) if len(rows) > k * len(block.ids) else shortlist
        )
    return Matches(*map(np.concatenate, zip(NO_MATCHES, *found)))


def _without_surplus_copies(vectors: Vectors, keep: int) -> Vectors:
    """``vectors`` with each id once, and with only the ``keep`` smallest ids of equal vectors."""
    vectors = vectors.take(np.unique(vectors.ids, return_index=True)[1])
    columns = extend_hash(0, np.arange(vectors.values.shape[1]))
    hashes = extend_hash(columns, vectors.values.view(np.uint64)).sum(axis=1)
    order = np.argsort(hashes, kind="stable")
    return vectors.take(order[place_in_run(hashes[order]) < keep])
