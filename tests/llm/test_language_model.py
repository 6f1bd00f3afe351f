import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.support.compare import assert_same_rows
from tillstar.llm import hash_arrays, queries
from tillstar.llm.hash_arrays import HashArray, ShardedTable
from tillstar.llm.language_model import (
    SCORE_COLUMN_TYPES,
    score_texts,
    train_language_model,
)


def reference_tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceLanguageModel:
    """Pure-Python reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list, order: int):
        self.order = order
        self.words = Counter(
            token for text in texts for token in reference_tokenize(text)
        )
        self.after, self.discounts = defaultdict(dict), {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            n, discounts = Counter(counts.values()), [0]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                discounts = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            self.discounts[length] = [
                0,
                *(discounts if min(discounts) > 0 else (0.5, 1, 1.5)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {}
        for context, successors in self.after.items():
            backoff_mass = sum(
                self.discounts[len(context) + 1][min(n, 3)] for n in successors.values()
            )
            self.sums[context] = sum(successors.values()), backoff_mass

    def grams(self, text: str | None) -> list[tuple]:
        padded = ["start"] * (self.order - 1) + reference_tokenize(text)
        return list(zip(*(padded[offset:] for offset in range(self.order))))

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        if ngram[:-1] not in self.sums:
            return self.chance(ngram[1:])
        (total, backoff_mass), count = self.sums[ngram[:-1]], self.after[
            ngram[:-1]
        ].get(ngram[-1], 0)
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted_count + backoff_mass * self.chance(ngram[1:])) / total

    def scores(self, text: str | None) -> tuple:
        counts = [self.words[token] for token in reference_tokenize(text)]
        total = self.words.total() + 0.1 * (len(self.words) + 1)
        unigram_score = math.fsum(math.log10((count + 0.1) / total) for count in counts)
        score = math.fsum(math.log10(self.chance(ngram)) for ngram in self.grams(text))
        return (
            len(counts),
            sum(map(bool, counts)),
            unigram_score,
            score,
            10 ** (-score / len(counts)),
        )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    train_texts = [*EDGE_CASE_TEXTS, prose(0, 30_000), "la " * 70_000]
    train_texts += [prose(i % 40, 60) for i in range(70)]
    texts = [*train_texts[:10], prose(100, 500), "Unseen WORDS la la", None]
    reference = ReferenceLanguageModel(train_texts, order)
    context = reference.grams(train_texts[6])[5][:-1]
    assert sum(
        reference.chance((*context, w)) for w in [*reference.words, "?"]
    ) == pytest.approx(1)

    train_df = create_documents_df(spark, [(None, text) for text in train_texts])
    model = train_language_model(
        train_df, order, str(tmp_path / "a b"), shard_bytes=100_000
    )
    scored_df = score_texts(create_documents_df(spark, enumerate(texts)), model).select(
        "doc_id", *SCORE_COLUMN_TYPES
    )
    assert_same_rows(
        scored_df,
        [(doc_id, *reference.scores(text)) for doc_id, text in enumerate(texts)],
    )


def test_supports_model_storage_accessible_only_through_spark(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.models.link./store"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    train_texts = [prose(seed, 200) for seed in range(20)]
    train_df = create_documents_df(spark, enumerate(train_texts))
    model = train_language_model(
        train_df, 2, "viewfs://models/store", shard_bytes=10_000
    )
    texts = [train_texts[0], prose(100, 200), None]
    reference = ReferenceLanguageModel(train_texts, 2)
    scored_df = score_texts(create_documents_df(spark, enumerate(texts)), model).select(
        "doc_id", *SCORE_COLUMN_TYPES
    )
    assert_same_rows(
        scored_df,
        [(doc_id, *reference.scores(text)) for doc_id, text in enumerate(texts)],
    )


def test_held_out_documents_are_scored_but_excluded_from_training(spark):
    rows = [(doc_id, prose(doc_id, 50)) for doc_id in range(40)] + [
        (None, "no id"),
        (1, prose(1, 50)),
    ]
    actual = queries.language_model_scores(
        spark, {"documents": create_documents_df(spark, rows)}
    ).collect()
    held_out_ids = {row.doc_id for row in actual if row.held_out}
    reference = ReferenceLanguageModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], order=3
    )
    assert held_out_ids and {row.train_tokens for row in actual} == {
        reference.words.total()
    }
    assert_same_rows(
        [
            (r.doc_id, r.n_tokens, r.n_known, r.base_score, r.score, r.perplexity)
            for r in actual
        ],
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
    )


def test_empty_training_set_produces_empty_vocabulary(spark):
    model = train_language_model(create_documents_df(spark, []))
    assert score_texts(create_documents_df(spark, []), model).isEmpty()
    scored_df = score_texts(create_documents_df(spark, [(1, "two words")]), model)
    assert_same_rows(scored_df.select(*SCORE_COLUMN_TYPES), [(3, 0, 0.0, 0.0, 1.0)])


@pytest.mark.parametrize("key_type", [np.uint32, np.uint64])
@pytest.mark.parametrize("size", [1, 50_000])
def test_memory_mapped_arrays_round_trip_counts(tmp_path, key_type, size):
    hashes = np.random.default_rng(0).integers(0, 2**64, 2 * size, np.uint64)
    counts = np.array([np.arange(size) % 700 + 1, np.full(size, 2**40)])
    table = ShardedTable(str(tmp_path), shards=1, width=2)
    assert not list(table.store(0, HashArray.build(hashes[:size], counts, key_type)))
    positions, actual_counts = table.look_up(hashes, {0: np.arange(2 * size)})
    assert (actual_counts == np.hstack([counts, 0 * counts])).all()
    assert sorted(positions) == [-1] * size + list(range(size))


def test_lookup_succeeds_when_shard_count_exceeds_mmap_limit(tmp_path, monkeypatch):
    monkeypatch.setattr(hash_arrays, "_MAX_MAPPED_SHARDS", 3)
    hashes = np.arange(10, dtype=np.uint64)
    counts = np.arange(1, 11)[None]
    table = ShardedTable(str(tmp_path), shards=10, width=1)
    indices_by_shard = {shard: np.array([shard]) for shard in range(10)}
    for shard, indices in indices_by_shard.items():
        list(
            table.store(
                shard, HashArray.build(hashes[indices], counts[:, indices], np.uint64)
            )
        )
    for _ in range(2):
        assert (table.look_up(hashes, indices_by_shard)[1] == counts).all()
    assert len(table._mapped) == 3
