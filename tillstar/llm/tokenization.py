"""Document tokenization and chunking."""

import json
import os
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstar.llm.batches import (
    Words,
    lengths_to_offsets,
    to_numpy_mask,
    concat_ranges,
    slices,
    from_utf8_bytes,
    use_small_batches,
    to_utf8_bytes,
)
from tillstar.operators.joins import estimate_size_bytes

TOKENIZER_FILE = "byte_bpe_50k.json"

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHE_BYTES = 24 << 20
_BYTES_PER_TASK = 128 << 20
_BYTES_PER_ENCODE_CALL = 4096

_DELIMITERS = " .,!?;:"
_IS_DELIMITER = bytes(chr(byte) in _DELIMITERS for byte in range(256))

# Lookup tables that classify a text's final character, indexed by its last two bytes.
_UNICODE_SPACE_SUFFIXES = [
    char.encode()[-2:] for char in map(chr, range(128, 0x3001)) if char.isspace()
]
_ENDS_WITH_LETTER = np.tile([bytes([byte]).isalpha() for byte in range(256)], 256)
_ENDS_WITH_NON_SPACE = np.tile(np.arange(256) > ord(" "), 256)
_ENDS_WITH_NON_SPACE[list(map(int.from_bytes, _UNICODE_SPACE_SUFFIXES))] = False


def tokenize_documents(
    docs: DataFrame,
    max_length: int,
    tokenizer_file: str | None = None,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it if it exceeds ``max_length``.

    Each chunk has an index (``piece``), a ``start`` offset in the document, a ``length``, and its
    ``ids`` as little-endian uint32 values. Only a document's first chunk can be shorter than
    ``max_length``. A null or empty text produces only the EOS token. Every row is treated as a
    separate document, regardless of its ``doc_id``.

    The tokenizer must be byte-level. It defaults to ``TOKENIZER_FILE`` in the directory given by
    the TOKENIZER_DIR environment variable, and is shipped to executors in the task closure.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer_json = _validate_tokenizer(path.read_text(encoding="utf-8"))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = CachedWordEncoder(Tokenizer.from_str(tokenizer_json))
        for batch in batches:
            for row_slice in slices(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
                yield _pieces(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_length,
                )

    use_small_batches(docs.sparkSession)
    # Each task rebuilds the word cache, so coalesce small partitions while keeping all cores busy.
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        max(estimate_size_bytes(docs) // _BYTES_PER_TASK, num_cores), 2**31 - 1
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.coalesce(num_partitions).mapInArrow(tokenize_partition, _CHUNK_SCHEMA)


def _validate_tokenizer(tokenizer_json: str) -> str:
    """Reject tokenizers that alter their input or whose tokens could span a word boundary."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = {"use_regex": True, **(config["pre_tokenizer"] or {})}
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    added_tokens = config["added_tokens"]
    spans_words = any(
        token["rstrip"] or set(token["content"]) & set(_DELIMITERS)
        for token in added_tokens
    )
    alters_text = any(
        config.get(step) for step in ("normalizer", "truncation", "padding")
    )
    if spans_words or alters_text or not expected.items() <= pre_tokenizer.items():
        raise ValueError(
            "a byte-level tokenizer is needed that neither alters nor pads text"
        )
    return tokenizer_json


class CachedWordEncoder:
    """A tokenizer wrapper that produces identical token ids but caches them per distinct word."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._ids = np.empty(0, _TOKEN_ID_DTYPE)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        words = _pre_tokenize(texts)
        # The batch has few distinct words, so it is cheaper to hash those and probe with the cache.
        batch_indices = pc.index_in(self._known, words.distinct)
        cache_indices = np.full(len(words.distinct), -1)
        cache_indices[batch_indices.drop_null()] = np.flatnonzero(
            to_numpy_mask(batch_indices.is_valid())
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._learn(words.distinct.take(misses))
        starts = self._bounds[cache_indices]
        lengths = np.diff(self._bounds)[cache_indices][words.codes]
        return (
            self._ids[concat_ranges(starts[words.codes], lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _learn(self, words: pa.Array) -> None:
        # Per-call overhead dominates, so batch adjacent words whose tokens cannot merge.
        data, offsets = to_utf8_bytes(words)
        is_call_boundary = ~np.isin(offsets, _find_word_starts(data))
        is_call_boundary[1:] |= np.diff(offsets // _BYTES_PER_ENCODE_CALL) > 0
        raw = data.tobytes()
        encode = self._tokenizer.encode_batch_fast
        inputs = (
            raw[start:end].decode()
            for start, end in pairwise(offsets[is_call_boundary].tolist())
        )
        encoded = (encode([text], add_special_tokens=False)[0].ids for text in inputs)
        ids = np.fromiter(chain.from_iterable(encoded), _TOKEN_ID_DTYPE)
        ends = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets[1:])
        self._known = pa.concat_arrays([self._known, words])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return offsets no token spans: spaces after visible characters, punctuation after letters."""
    is_delimiter = np.frombuffer(data[1:].tobytes().translate(_IS_DELIMITER), bool)
    positions = np.flatnonzero(is_delimiter) + 1
    prev_bytes = (
        data[np.maximum(positions - 2, 0)].astype(np.uint16) << 8 | data[positions - 1]
    )
    return positions[
        np.where(
            data[positions] == ord(" "),
            _ENDS_WITH_NON_SPACE[prev_bytes],
            _ENDS_WITH_LETTER[prev_bytes],
        )
    ]


def _pre_tokenize(texts: pa.Array) -> Words:
    """Split ``texts`` into words and punctuation, keeping leading whitespace attached."""
    data, offsets = to_utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[_find_word_starts(data)] = True
    word_offsets = np.flatnonzero(is_boundary)
    return Words.encode(
        from_utf8_bytes(data, word_offsets), np.searchsorted(word_offsets, offsets)
    )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    ends = doc_lengths[doc_indices] - max_length * (
        chunk_counts[doc_indices] - 1 - chunk_indices
    )
    starts = np.maximum(ends - max_length, 0)
    offsets = (lengths_to_offsets(ends - starts) * _TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )
