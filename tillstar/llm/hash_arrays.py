"""File-backed sorted hash arrays that workers memory-map and search in place."""

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import lengths_to_offsets, extend_hash, find_run_starts

_ENTRIES_PER_BUCKET = 16
_MAX_FETCHED_BYTES = 32 << 30

# Linux limits a process to about 65,000 memory mappings, shared across all of a model's tables.
_MAX_MAPPED_SHARDS = 4096


@dataclass(frozen=True)
class HashArray:
    """A map from 64-bit hashes to rows of counts.

    The hash prefix selects a bucket in ``directory``, so ``keys`` stores only the bits that follow.
    There are few distinct count rows, so they are dictionary-encoded as ``codes`` into ``rows``.
    """

    directory: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    rows: np.ndarray

    @classmethod
    def build(
        cls, hashes: np.ndarray, counts: np.ndarray, key_type: type
    ) -> "HashArray":
        """Build a sorted array mapping each of the distinct ``hashes`` to its column of ``counts``.

        64-bit keys are lossless. With 32-bit keys, the false positive rate is below 4 in a billion.
        """
        order = argsort_hashes(hashes)
        bits = max((len(hashes) // _ENTRIES_PER_BUCKET).bit_length(), 1)
        buckets, keys = _split_hashes(hashes[order], bits, key_type)
        directory = lengths_to_offsets(np.bincount(buckets, minlength=1 << bits))
        codes = pa.array(hash_columns(counts)).dictionary_encode().indices.to_numpy()
        rows = np.zeros((codes.max(initial=0) + 1, len(counts)), np.int64)
        rows[codes] = counts.T
        return cls(_downcast(directory), keys, _downcast(codes[order]), rows.ravel())

    @classmethod
    def mapped(cls, path: Path) -> "HashArray":
        with pa.memory_map(str(path)) as source:
            columns = pa.ipc.open_file(source).get_batch(0).columns
        return cls(*(column.values.to_numpy() for column in columns))

    def file_contents(self) -> pa.Buffer:
        """Serialise to the Arrow IPC file format read by ``mapped``."""
        columns = {
            name: pa.LargeListArray.from_arrays([0, len(values)], values)
            for name, values in vars(self).items()
        }
        batch = pa.record_batch(columns)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
        return sink.getvalue()

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each hash, or -1 if absent, by binary search within its bucket."""
        buckets, keys = _split_hashes(
            hashes, len(self.directory).bit_length() - 1, self.keys.dtype
        )
        pos = self.directory[buckets].astype(np.int64)
        ends = self.directory[buckets + 1]
        for power in reversed(range(int((ends - pos).max(initial=0)).bit_length())):
            probes = pos + (1 << power)
            pos += (
                (probes < ends) & (self.keys.take(probes, mode="clip") <= keys)
            ) << power
        return np.where(
            (pos < ends) & (self.keys.take(pos, mode="clip") == keys), pos, -1
        )


def hash_columns(rows: np.ndarray) -> np.ndarray:
    """Return one hash per column of an integer matrix."""
    hashes = np.zeros(rows.shape[1], np.uint64)
    for row in rows:
        hashes = extend_hash(hashes, row)
    return hashes


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` via a faster value sort with indices packed in the low bits."""
    bits = len(hashes).bit_length()
    packed = np.sort(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64))
    approx_order = packed.view(np.int64) & (1 << bits) - 1
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes % np.uint64(shards)).astype(np.min_scalar_type(shards))


def group_indices_by_shard(shards: np.ndarray) -> Mapping[int, np.ndarray]:
    """Map each shard id in ``shards`` to the indices where it occurs."""
    order = np.argsort(shards, kind="stable")
    runs = pairwise([*find_run_starts(shards[order]), len(order)])
    return {int(shards[order[start]]): order[start:end] for start, end in runs}


def _split_hashes(
    hashes: np.ndarray, bits: int, key_type: type
) -> tuple[np.ndarray, np.ndarray]:
    key_shift = 64 - np.iinfo(key_type).bits
    return (hashes >> 64 - bits).view(np.int64), (hashes << bits >> key_shift).astype(
        key_type
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _write_atomically(path: Path, contents: pa.Buffer) -> None:
    """Write a file atomically. Concurrent or retried tasks are safe: they write identical bytes."""
    path.parent.mkdir(parents=True, exist_ok=True)
    tmp_path = path.with_name(f"_{uuid.uuid4().hex}")
    tmp_path.write_bytes(contents)
    tmp_path.replace(path)


class ShardedTable:
    """A table stored in ``folder`` as one ``HashArray`` per shard, with ``width`` counts per entry.

    On a filesystem mounted on every node, tasks write and memory-map the files directly. Any other
    storage is accessed only through Spark, which copies the table to each executor's local disk.
    """

    def __init__(self, folder: str, shards: int, width: int):
        self.folder = folder
        self.shards = shards
        self.width = width
        self._is_mounted = urlparse(folder).scheme in ("", "file")
        self._path = Path(folder.removeprefix("file:"))
        self._mapped: dict[int, HashArray] = {}

    def __reduce__(self) -> tuple:
        return ShardedTable, (self.folder, self.shards, self.width)

    def store(self, shard: int, array: HashArray) -> Iterator[pa.RecordBatch]:
        """Write a shard from a task if the folder is mounted, else yield it for ``distribute``."""
        contents = array.file_contents()
        if self._is_mounted:
            _write_atomically(self._path / f"{shard}.arrow", contents)
        else:
            row = {"shard": shard, "folder": self.folder, "data": contents.to_pybytes()}
            yield pa.RecordBatch.from_pylist([row])

    def distribute(self, shard_rows: DataFrame) -> None:
        """Write this table's rows in ``shard_rows`` to its folder and ship it to the executors."""
        if self._is_mounted:
            return
        table_rows = shard_rows.filter(F.col("folder") == self.folder).select(
            "shard", "data"
        )
        total_bytes = table_rows.agg(F.sum(F.length("data"))).first()[0]
        if not total_bytes:
            return
        if total_bytes > _MAX_FETCHED_BYTES:
            raise ValueError(
                f"{self.folder} is too large to copy; use a mounted shared folder"
            )
        table_rows.write.partitionBy("shard").parquet(self.folder)
        shard_rows.sparkSession.sparkContext.addFile(self.folder, recursive=True)

    def look_up(
        self, hashes: np.ndarray, indices_by_shard: Mapping[int, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's position in its shard and column of counts, or -1 and zeros if absent.

        ``indices_by_shard`` maps shard ids to indices into ``hashes`` and must omit shards that
        have no file.
        """
        positions = np.full(len(hashes), -1)
        counts = np.zeros((len(hashes), self.width), np.int64)
        for shard, indices in indices_by_shard.items():
            array = self._open(shard)
            positions[indices] = matches = array.find(hashes[indices])
            codes = array.codes[matches[matches >= 0]]
            counts[indices[matches >= 0]] = array.rows.reshape(-1, self.width).take(
                codes, axis=0
            )
        return positions, counts.T

    def _open(self, shard: int) -> HashArray:
        if shard not in self._mapped:
            # Shards are accessed cyclically, so evict the newest entry: it will be reused last.
            if len(self._mapped) >= _MAX_MAPPED_SHARDS:
                self._mapped.popitem()
            self._mapped[shard] = HashArray.mapped(self._local_file(shard))
        return self._mapped[shard]

    def _local_file(self, shard: int) -> Path:
        if self._is_mounted:
            return self._path / f"{shard}.arrow"
        local_dir = Path(SparkFiles.get(self._path.name))
        arrow_path = local_dir / f"{shard}.arrow"
        if not arrow_path.exists():
            _write_atomically(
                arrow_path,
                pq.read_table(local_dir / f"shard={shard}")["data"][0].as_buffer(),
            )
        return arrow_path
