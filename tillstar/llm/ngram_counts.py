"""Compute corpus-wide word and n-gram counts and store them in sharded hash arrays.

Counts are pre-aggregated within each task and shuffled as one compressed block per shard, which is
far smaller than shuffling one row per n-gram. N-grams are sharded by context, so one task sees all
the words that follow a context. That set is bounded by the vocabulary size, however frequent the
context is.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.llm.batches import (
    Words,
    lengths_to_offsets,
    extend_hash,
    hash_strings,
    find_run_starts,
    slices,
)
from tillstar.llm.hash_arrays import (
    HashArray,
    ShardedTable,
    group_indices_by_shard,
    hash_columns,
    assign_shards,
    argsort_hashes,
)
from tillstar.scratch import materialize

# End-of-text token. It cannot collide with any word.
END_TOKEN = " "

# Every text slice touches every shard, so slices are larger here than elsewhere.
SLICE_BYTES = 4 << 20

_SLICES_PER_AGGREGATION = 10
_BLOCK_SCHEMA = "shard int, size int, data binary"
_SUMMARY_SCHEMA = "entries long, total long, counts_of_counts array<long>"
_MERGE_THRESHOLD = 2_000_000
_MAX_TRACKED_COUNT = 4


def tokenize_texts(texts: pa.Array) -> Words:
    """Lowercase ASCII letters, split each text into words and append the end token."""
    words = Words.split(pc.ascii_lower(texts))
    distinct = pa.concat_arrays(
        [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
    )
    codes = np.insert(words.codes, words.bounds[1:], len(words.distinct))
    return Words(distinct, codes, lengths_to_offsets(words.lengths + 1))


@dataclass(frozen=True)
class Counts:
    """A stored count ``table``, its number of ``entries`` per shard, and the sum of all counts.

    ``counts_of_counts`` holds the number of entries with a count of 1, 2, 3 and 4.
    """

    table: ShardedTable
    entries: np.ndarray
    total: int
    counts_of_counts: tuple[int, ...]

    def routes(self, hashes: np.ndarray) -> dict[int, np.ndarray]:
        """Group the indices of ``hashes`` by shard, skipping empty shards."""
        indices_by_shard = group_indices_by_shard(
            assign_shards(hashes, self.table.shards)
        )
        return {
            shard: indices
            for shard, indices in indices_by_shard.items()
            if self.entries[shard]
        }


@dataclass(frozen=True)
class Vocabulary:
    """A corpus vocabulary in which a token's id is its position in the stored hash arrays."""

    counts: Counts

    @property
    def size(self) -> int:
        return int(self.counts.entries.sum())

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's id and count. All out-of-vocabulary words share the id ``size``."""
        hashes = hash_strings(words)
        table = self.counts.table
        positions, (counts,) = table.look_up(hashes, self.counts.routes(hashes))
        shard_offsets = lengths_to_offsets(self.counts.entries)[
            assign_shards(hashes, table.shards)
        ]
        return np.where(positions < 0, self.size, shard_offsets + positions), counts

    def grams(self, tokens: Words, token_ids: np.ndarray, order: int) -> np.ndarray:
        """Return one column per token: its context ids (padded at text start), then its own id."""
        ngrams = np.empty((order, len(tokens.codes)), np.min_scalar_type(self.size + 1))
        ngrams[-1] = token_ids[tokens.codes]
        for row in reversed(range(order - 1)):
            ngrams[row, 1:] = ngrams[row + 1, :-1]
            ngrams[row, tokens.bounds[:-1]] = self.size + 1
        return ngrams


def count_words(texts: DataFrame, table: ShardedTable) -> Vocabulary:
    """Count the tokens in ``texts``, write the counts to ``table`` and return the vocabulary."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_counts = map(_partial_word_counts, _tokenize_batches(batches))
        while partial_counts := list(islice(slice_counts, _SLICES_PER_AGGREGATION)):
            count_matrix = _merge_partial_counts(partial_counts)
            yield _serialize_blocks(
                count_matrix, assign_shards(count_matrix[0], table.shards)
            )

    def write_shard(shard: int, count_matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield from table.store(
            shard, HashArray.build(count_matrix[0], count_matrix[1:], np.uint64)
        )
        yield _build_shard_summary(shard, count_matrix[-1])

    return Vocabulary(
        _reduce_shards(
            texts.mapInArrow(count_partition, _BLOCK_SCHEMA), write_shard, table
        )[0]
    )


def build_ngram_blocks(
    texts: DataFrame, vocabulary: Vocabulary, order: int, num_shards: int
) -> DataFrame:
    """Return serialized blocks of partial counts for all n-grams in ``texts``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _tokenize_batches(batches):
            ngrams = vocabulary.grams(
                tokens, vocabulary.look_up(tokens.distinct)[0], order
            )
            yield _serialize_ngram_blocks(ngrams, num_shards)

    return texts.mapInArrow(count_partition, _BLOCK_SCHEMA)


def aggregate_ngram_counts(
    blocks: DataFrame, ngram_table: ShardedTable, context_table: ShardedTable
) -> tuple[Counts, DataFrame]:
    """Aggregate and store the counts in ``blocks``, and return blocks for the next lower order.

    Each context is stored with its total count and the number of words that follow it once, twice
    and more than twice. Lower-order n-grams use continuation counts: the number of distinct words
    that precede them.
    """

    def write_shard(shard: int, count_matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
        counts = count_matrix[-1]
        context_hashes = hash_columns(count_matrix[:-2])
        hashes = extend_hash(context_hashes, count_matrix[-2])
        yield from ngram_table.store(
            shard, HashArray.build(hashes, count_matrix[-1:], np.uint32)
        )
        if len(count_matrix) > 2:
            yield from context_table.store(
                shard, _build_context_array(context_hashes, counts)
            )
            yield _serialize_ngram_blocks(count_matrix[1:-1], ngram_table.shards)
        yield _build_shard_summary(shard, counts)

    return _reduce_shards(blocks, write_shard, ngram_table, context_table)


def compute_shard_hashes(ngrams: np.ndarray) -> np.ndarray:
    """Return each n-gram's shard key: the hash of its context, or of the word for a unigram."""
    return hash_columns(ngrams[:-1] if len(ngrams) > 1 else ngrams)


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for texts in (batch["text"] for batch in batches):
        yield from (
            tokenize_texts(texts[row_slice]) for row_slice in slices(texts, SLICE_BYTES)
        )


def _partial_word_counts(tokens: Words) -> np.ndarray:
    counts = np.bincount(tokens.codes, minlength=len(tokens.distinct)).astype(np.uint64)
    return np.array([hash_strings(tokens.distinct), counts])


def _build_context_array(hashes: np.ndarray, counts: np.ndarray) -> HashArray:
    sort_order = argsort_hashes(hashes)
    starts = find_run_starts(hashes[sort_order])
    counts = counts[sort_order]
    stats = (counts, counts == 1, counts == 2, counts > 2)
    sums = np.array([np.add.reduceat(stat, starts, dtype=np.int64) for stat in stats])
    return HashArray.build(hashes[sort_order[starts]], sums, np.uint32)


def _merge_partial_counts(partial_counts: Iterable[np.ndarray]) -> np.ndarray:
    """Merge count matrices, which have one column per key and the counts in the last row."""
    pending, num_unmerged = [], 0
    for count_matrix in partial_counts:
        pending.append(count_matrix)
        num_unmerged += count_matrix.shape[1]
        if num_unmerged > max(_MERGE_THRESHOLD, pending[0].shape[1]):
            pending = [_sum_counts_by_key(np.hstack(pending))]
            num_unmerged = 0
    return _sum_counts_by_key(np.hstack(pending)) if num_unmerged else pending[0]


def _sum_counts_by_key(
    count_matrix: np.ndarray, by_first_word: bool = False
) -> np.ndarray:
    keys = hash_columns(count_matrix[:-1])
    if by_first_word:
        keys = count_matrix[0].astype(np.uint64) << 32 | keys >> 32
    count_matrix = count_matrix.take(argsort_hashes(keys), axis=1)
    starts = find_run_starts(*count_matrix[:-1])
    counts = np.add.reduceat(count_matrix[-1], starts, dtype=np.uint64)
    downcast_counts = counts.astype(np.min_scalar_type(counts.max()))
    return np.vstack([count_matrix[:-1].take(starts, axis=1), downcast_counts])


def _serialize_ngram_blocks(ngrams: np.ndarray, num_shards: int) -> pa.RecordBatch:
    # Sort by first word so that the row of first words compresses to almost nothing.
    count_matrix = _sum_counts_by_key(
        np.vstack([ngrams, np.ones_like(ngrams[0])]), by_first_word=True
    )
    return _serialize_blocks(
        count_matrix, assign_shards(compute_shard_hashes(count_matrix[:-1]), num_shards)
    )


def _serialize_blocks(
    count_matrix: np.ndarray, shard_ids: np.ndarray
) -> pa.RecordBatch:
    """Serialize one block per shard, splitting values into byte planes before compression."""
    indices_by_shard = group_indices_by_shard(shard_ids)
    blocks = []
    for indices in indices_by_shard.values():
        values = count_matrix.take(indices, axis=1).astype(f"<u{count_matrix.itemsize}")
        planes = (
            values.view(np.uint8).reshape(*values.shape, -1).transpose(0, 2, 1).copy()
        )
        blocks.append(
            bytes(planes.shape[:2])
            + pa.compress(planes.tobytes(), "zstd", asbytes=True)
        )
    sizes = pa.array(map(len, indices_by_shard.values()), pa.int32())
    return pa.record_batch(
        {"shard": pa.array(indices_by_shard, pa.int32()), "size": sizes, "data": blocks}
    )


def _deserialize_block(size: int, data: bytes) -> np.ndarray:
    num_rows, byte_width = data[:2]
    planes = np.frombuffer(
        pa.decompress(data[2:], num_rows * byte_width * size, "zstd"), np.uint8
    )
    value_bytes = np.ascontiguousarray(
        planes.reshape(num_rows, byte_width, size).transpose(0, 2, 1)
    )
    return value_bytes.view(f"<u{byte_width}")[..., 0]


def _build_shard_summary(shard: int, counts: np.ndarray) -> pa.RecordBatch:
    counts_of_counts = [
        int(np.count_nonzero(counts == n + 1)) for n in range(_MAX_TRACKED_COUNT)
    ]
    summary = dict(
        entries=len(counts), total=int(counts.sum()), counts_of_counts=counts_of_counts
    )
    return pa.RecordBatch.from_pylist([{"shard": shard, "summary": summary}])


def _reduce_shards(
    blocks: DataFrame,
    write_shard: Callable,
    table: ShardedTable,
    *extra_tables: ShardedTable,
) -> tuple[Counts, DataFrame]:
    """Merge each shard's blocks and call ``write_shard``, which yields new blocks and a summary."""
    schema_ddl = f"{_BLOCK_SCHEMA}, folder string, summary struct<{_SUMMARY_SCHEMA}>"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            count_matrix = _merge_partial_counts(
                _deserialize_block(size.as_py(), data.as_py())
                for _, size, data in shard_rows
            )
            for result in write_shard(shard.as_py(), count_matrix):
                yield pa.RecordBatch.from_pylist(result.to_pylist(), arrow_schema)

    # Each shard gets its own partition, so the blocks do not need to be sorted.
    partitioned_df = blocks.repartitionById(table.shards, "shard")
    reduced_df = materialize(partitioned_df.mapInArrow(reduce_partition, schema_ddl))
    for output_table in (table, *extra_tables):
        output_table.distribute(reduced_df)
    summaries = (
        reduced_df.where("summary IS NOT NULL").select("shard", "summary.*").collect()
    )
    entries = np.zeros(table.shards, np.int64)
    counts_of_counts = np.zeros(_MAX_TRACKED_COUNT, np.int64)
    for summary in summaries:
        entries[summary.shard] = summary.entries
        counts_of_counts += summary.counts_of_counts
    total = sum(summary.total for summary in summaries)
    counts = Counts(table, entries, total, tuple(counts_of_counts.tolist()))
    return counts, reduced_df.where("size IS NOT NULL").drop("folder", "summary")
