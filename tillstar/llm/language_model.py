"""Score texts with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Spark counts every n-gram in the training texts, without pruning. The counts are stored as sorted
hash arrays in the shared folder and memory-mapped by scoring tasks, so scoring needs no shuffle.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.files import HadoopFileSystem
from tillstar.llm.batches import extend_hash, slices
from tillstar.llm.hash_arrays import ShardedTable
from tillstar.llm.ngram_counts import (
    SLICE_BYTES,
    Counts,
    Vocabulary,
    aggregate_ngram_counts,
    count_words,
    compute_shard_hashes,
    build_ngram_blocks,
    tokenize_texts,
)
from tillstar.scratch import create_scratch_folder
from tillstar.session import default_settings

SCORE_COLUMN_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "unigram_score": "double",
    "score": "double",
    "perplexity": "double",
}

_PSEUDOCOUNT = 0.1
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def discounts(counts_of_counts: tuple[int, ...]) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+, using fixed values if data is too sparse."""
    n1, n2, *_ = counts_of_counts
    if all(counts_of_counts):
        base_discount = n1 / (n1 + 2 * n2)
        counts = np.array(counts_of_counts)
        estimates = (
            np.arange(1, 4) - np.arange(2, 5) * base_discount * counts[1:] / counts[:-1]
        )
        if (estimates > 0).all():
            return np.array([0, *estimates])
    return np.array([0, *_FALLBACK_DISCOUNTS])


@dataclass(frozen=True)
class NgramLevel:
    """N-gram counts and context statistics for a single order."""

    grams: Counts
    contexts: ShardedTable

    def interpolate(
        self, ngrams: np.ndarray, backoff_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return P(word | context) per n-gram, interpolated with lower-order ``backoff_probs``."""
        hashes = compute_shard_hashes(ngrams)
        routes = self.grams.routes(hashes)
        if len(ngrams) > 1:
            total, *successor_counts = self.contexts.look_up(hashes, routes)[1]
            hashes = extend_hash(hashes, ngrams[-1])
        else:
            n1, n2, *_ = self.grams.counts_of_counts
            total = self.grams.total
            successor_counts = (n1, n2, self.grams.entries.sum() - n1 - n2)
        (counts,) = self.grams.table.look_up(hashes, routes)[1]
        discount_by_count = discounts(self.grams.counts_of_counts)
        backoff_mass = sum(
            d * n for d, n in zip(discount_by_count[1:], successor_counts)
        )
        probs = (
            counts
            - discount_by_count[np.minimum(counts, 3)]
            + backoff_mass * backoff_probs
        ) / np.maximum(total, 1)
        return np.where(total > 0, probs, backoff_probs)


@dataclass(frozen=True)
class LanguageModel:
    """A handle to a model's on-disk count tables, ordered from unigrams to the highest order."""

    vocabulary: Vocabulary
    levels: tuple[NgramLevel, ...]

    @property
    def train_tokens(self) -> int:
        return self.vocabulary.counts.total

    def score_batch(self, texts: pa.Array) -> pa.StructArray:
        tokens = tokenize_texts(texts)
        word_ids, counts = self.vocabulary.look_up(tokens.distinct)
        vocab_size = self.vocabulary.size + 1
        unigram_probs = (counts + _PSEUDOCOUNT) / (
            self.train_tokens + _PSEUDOCOUNT * vocab_size
        )
        probs = self.levels[0].interpolate(word_ids[None], 1 / vocab_size)[tokens.codes]
        ngrams = self.vocabulary.grams(tokens, word_ids, len(self.levels))
        for order, level in enumerate(self.levels[1:], start=2):
            probs = level.interpolate(ngrams[-order:], probs)
        starts = tokens.bounds[:-1]
        n_known = np.add.reduceat(np.sign(counts)[tokens.codes], starts)
        unigram_scores = np.add.reduceat(np.log10(unigram_probs)[tokens.codes], starts)
        scores = np.add.reduceat(np.log10(probs), starts)
        columns = [
            tokens.lengths,
            n_known,
            unigram_scores,
            scores,
            10 ** (-scores / tokens.lengths),
        ]
        return pa.StructArray.from_arrays(columns, list(SCORE_COLUMN_TYPES))


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    location: str | None = None,
    shard_bytes: int = 10 << 20,
) -> LanguageModel:
    """Train a model by counting all n-grams up to ``order`` in the full ``text`` of every row.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Null text
    is treated as empty, duplicate rows are all counted, and empty input gives an empty vocabulary.
    One shard is created per ``shard_bytes`` of text. Files are written to new folders under
    ``location``, which defaults to a shared scratch folder that lasts until the application ends.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select("text")
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0]
    n_shards = math.ceil((text_bytes or 1) / shard_bytes)
    prefix = f"{HadoopFileSystem(spark).absolute(location or create_scratch_folder(spark))}/{uuid.uuid4().hex}"

    def make_table(name: str, width: int = 1) -> ShardedTable:
        return ShardedTable(f"{prefix}-{name}", n_shards, width)

    with default_settings(spark, _SHUFFLE_CLEANUP_CONFIG):
        vocabulary = count_words(texts, make_table("words"))
        blocks, levels = build_ngram_blocks(texts, vocabulary, order, n_shards), []
        for level_order in range(order, 0, -1):
            contexts = make_table(f"contexts-{level_order}", width=4)
            counts, blocks = aggregate_ngram_counts(
                blocks, make_table(f"grams-{level_order}"), contexts
            )
            levels.insert(0, NgramLevel(counts, contexts))
    return LanguageModel(vocabulary, tuple(levels))


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row's full text, adding or replacing the columns in ``SCORE_COLUMN_TYPES``.

    ``score`` is the text's log10 probability, from which ``perplexity`` is derived.
    ``unigram_score`` is the log10 probability under a unigram model with add-0.1 smoothing.
    ``n_known`` counts the tokens seen in training. Null or empty text is scored as one end token.
    """

    @F.arrow_udf(
        ", ".join(f"{name} {dtype}" for name, dtype in SCORE_COLUMN_TYPES.items())
    )
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = slices(texts, SLICE_BYTES)
            yield pa.concat_arrays(
                [model.score_batch(texts[chunk]) for chunk in chunks]
            )

    scores = score_batches("text")
    return docs.withColumns({name: scores[name] for name in SCORE_COLUMN_TYPES})
