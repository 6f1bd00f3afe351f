"""Vectorized helpers for processing Arrow batches of text on executors."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

_SLICE_BYTES = 2 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already has a limit configured.

    The JVM and the Python worker each hold several off-heap copies of a batch. The setting cannot
    be restored afterwards because Spark only reads it when an action runs.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "4m")


def slices(texts: pa.Array, target_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield balanced row slices of about ``target_bytes`` each to bound intermediate array sizes.

    After the last slice, unused memory is released to the OS to keep idle workers' footprint low.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    slice_ids = offsets[:-1] * round(offsets[-1] / target_bytes) // (offsets[-1] + 1)
    split_points = np.flatnonzero(np.diff(slice_ids)) + 1
    yield from (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )
    pa.default_memory_pool().release_unused()


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[binary.offset :][
        : len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. The inverse of ``to_utf8_bytes``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


@dataclass(frozen=True)
class Words:
    """Flattened words of a text batch, dictionary-encoded as ``codes`` indexing into ``distinct``.

    The words of text ``i`` span ``bounds[i]`` to ``bounds[i + 1]``. Expensive operations run once
    per distinct word, and results are mapped back to each occurrence by indexing with ``codes``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def encode(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(
        cls, texts: pa.Array, splitter: Callable = pc.ascii_split_whitespace
    ) -> "Words":
        """Tokenize ``texts`` with ``splitter``, dropping empty tokens. Nulls yield no tokens."""
        tokens = splitter(texts.fill_null(""))
        non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
        return cls.encode(
            tokens.flatten().filter(non_empty),
            lengths_to_offsets(non_empty)[tokens.offsets],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each word."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that match on all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def index_within_run(*columns: np.ndarray) -> np.ndarray:
    """Return each row's zero-based index within its run."""
    starts = find_run_starts(*columns)
    num_rows = len(columns[0])
    return np.arange(num_rows) - np.repeat(starts, np.diff(starts, append=num_rows))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each string."""
    data, offsets = to_utf8_bytes(strings)
    raw = data.tobytes()
    digest = xxhash.xxh64_intdigest
    return np.array(
        [digest(raw[a:b]) for a, b in pairwise(offsets.tolist())], np.uint64
    )


def extend_hash(hashes: np.ndarray | int, items: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one appended item. The empty sequence hashes to 0."""
    # Mixing constants from the SplitMix64 generator.
    mixed = items.astype(np.uint64)
    mixed += np.uint64(1)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed ^= hashes
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
