import os
import zlib
from functools import cache
from itertools import chain
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.support.compare import assert_same_rows, collect_rows
from tillstar.llm import queries
from tillstar.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_sizes,
)
from tillstar.llm.packing import pack_pieces, pack_documents, assemble_sequences
from tillstar.llm.tokenization import (
    TOKENIZER_FILE,
    CachedWordEncoder,
    tokenize_documents,
)


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@cache
def encoder() -> CachedWordEncoder:
    return CachedWordEncoder(tokenizer())


def plain_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count via bitmask DP, tracking (bins, last bin's load) per subset."""
    dp = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        prev_states = [
            (dp[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        ]
        dp.append(
            min(
                (n, s + x) if s + x <= capacity else (n + 1, x)
                for (n, s), x in prev_states
            )
        )
    return dp[-1][0]


TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "a",
    "the",
    "é",
    "'s",
]
TEXT_FRAGMENTS += ["'", "12", ".", "!", "\U0001f600", "<|endoftext|>", "<|", "\x00"]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_cached_word_encoder_matches_tokenizer(texts):
    ids, offsets = encoder().encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, num_improved = Random(0), 0
    for _ in range(400):
        sizes = [
            rng.randint(*rng.choice([(8, 22), (8, 22), (1, 50)])) for _ in range(10)
        ]
        bins = pack_sizes(sizes, 50, effort=1)
        assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 50
        assert (
            bin_count_lower_bound(sizes, 50)
            <= len(bins)
            == optimal_bin_count(sizes, 50)
        )
        num_improved += len(bins) < len(best_fit_decreasing(sizes, 50))
    assert num_improved >= 5


def test_bin_completion_uses_fewer_bins_than_best_fit_on_large_input():
    rng = Random(1)
    sizes = [rng.randint(100, 400) for _ in range(5000)]
    num_bins = len(pack_sizes(sizes, 2048, effort=40))
    assert (
        bin_count_lower_bound(sizes, 2048)
        == num_bins
        < len(best_fit_decreasing(sizes, 2048))
    )


def test_pieces_and_sequences_preserve_all_document_tokens(spark):
    texts = [*EDGE_CASE_TEXTS, prose(0, 30_000), "a" + " a" * 2046, "a" + " a" * 2047]
    texts += [prose(seed, 7 * seed) for seed in range(100)]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[20])]
    expected = []
    for doc_id, text in rows:
        ids = np.array([*plain_ids(text), 0], "<u4")
        starts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048)]
        for piece_idx, (start, piece_tokens) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append(
                (doc_id, piece_idx, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )
    docs = create_documents_df(spark, rows)
    plan_df = queries.packing_plan(spark, {"documents": docs})
    assert_same_rows(plan_df.drop("sequence_id", "offset"), expected)

    packed_df = pack_documents(docs)
    sequences = {
        sequence_id: ids
        for sequence_id, ids, _ in collect_rows(assemble_sequences(packed_df))
    }
    assert sum(map(len, sequences.values())) == 4 * sum(piece[3] for piece in expected)
    assert max(map(len, sequences.values())) == 4 * 2048
    assert len(sequences) <= len(
        best_fit_decreasing([piece[3] for piece in expected], 2048)
    )
    for piece in packed_df.collect():
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)


def test_identical_pieces_are_distributed_across_groups(spark):
    pieces_df = spark.range(1000).selectExpr(
        "1L AS doc_id", "0 AS piece", "4L AS length"
    )
    offsets_by_sequence = (
        pack_pieces(pieces_df, capacity=10, group_size=100)
        .toPandas()
        .groupby("sequence_id")
        .offset
    )
    assert set(offsets_by_sequence.apply(sorted).map(tuple)) <= {(0,), (0, 4)}
    assert len({sequence_id % 10 for sequence_id in offsets_by_sequence.groups}) == 10
    assert 500 <= offsets_by_sequence.ngroups <= 505


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(create_documents_df(spark, [])).isEmpty()


def test_rejects_tokenizer_that_alters_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_documents(create_documents_df(spark, []), 16, path)
