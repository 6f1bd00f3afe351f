"""Detect benchmark contamination in a corpus, including items with changed numbers, names or units.

Texts are split into sliding token windows, in both verbatim and templated form. Document windows
are joined to benchmark windows on their hashes, and a run of matching windows is accepted if its
placeholders are substituted consistently.
"""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import slices, use_small_batches
from tillstar.llm.documents import document_key, exclude_documents
from tillstar.llm.templates import SlotType, Tokens
from tillstar.operators.joins import lookup, measured
from tillstar.scratch import materialize

_WINDOW_SCHEMA = (
    "position long, templated boolean, hash long, values array<long>, slots array<byte>"
)
_MAX_FILTER_BITS = 26


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Windows are ``window`` tokens long. Shorter items must match in full, and items with fewer than
    ``min_tokens`` are ignored as too common. Matches must cover at least ``enough_tokens`` tokens
    or the fraction ``enough_coverage`` of the item. Within a run of windows, at least the fraction
    ``min_consistency`` of slots must be consistent: a value repeated in the item always gets the
    same replacement, and two distinct names never map to the same name.
    """

    window: int = 8
    min_tokens: int = 5
    enough_tokens: int = 13
    enough_coverage: float = 0.7
    min_consistency: float = 0.85


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) it contains.

    Each row has both ids, the number of ``matched_tokens``, their ``coverage`` of the item, the
    document position of the first match (``first_token``), and whether the item was
    ``reparameterised`` rather than copied verbatim.

    Matching ignores case, punctuation and whitespace. Null and empty texts never match, duplicate
    rows count once, and null ids are preserved. The result is empty if either input is empty.
    """
    leaks = materialize(_match_benchmark_items(docs, benchmark, rule))
    item_ids = measured(
        benchmark.select(F.xxhash64("text").alias("item"), "item_id").distinct()
    )
    detail_cols = leaks.drop("key", "item").columns
    return lookup(leaks, item_ids, "item", "inner").select(
        "key.doc_id", "item_id", *detail_cols
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, leaving all other rows unchanged."""
    return exclude_documents(
        docs, _match_benchmark_items(docs, benchmark, rule).select("key").distinct()
    )


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> DataFrame:
    index = materialize(_build_benchmark_windows(benchmark, rule))
    widths = index.agg(F.collect_set(F.size("slots"))).first()[0]
    candidates = _extract_windows(docs, widths, _build_hash_filter(index)).drop(
        "slots", "templated", "n_tokens"
    )
    # Windows in one alignment share a diagonal: the offset between document and item positions.
    aligned_tokens = F.expr("arrays_zip(item_positions, slots, item_values, values)")
    runs = (
        lookup(materialize(candidates), index, "hash", "inner")
        .withColumn("diagonal", F.expr("position - item_positions[0]"))
        .withColumn("token", F.explode(aligned_tokens))
        .groupBy("key", "item", "n_tokens", "templated", "diagonal")
        .agg(
            F.collect_set("token").alias("tokens"), F.min("position").alias("position")
        )
        .filter(_slot_consistency(F.col("tokens")) >= rule.min_consistency)
    )
    n_matched = "size(collect_set(item_positions))"
    n_unchanged = "size(collect_set(IF(item_values = values, item_positions, NULL)))"
    return (
        runs.select("key", "item", "n_tokens", "position", F.inline("tokens"))
        .groupBy("key", "item", "n_tokens")
        .agg(
            F.expr(f"{n_matched} AS matched_tokens"),
            F.expr(f"{n_matched} / n_tokens AS coverage"),
            F.expr("min(position) AS first_token"),
            F.expr(f"{n_unchanged} < {n_matched} AS reparameterised"),
        )
        .filter(
            f"matched_tokens >= {rule.enough_tokens} OR coverage >= {rule.enough_coverage}"
        )
        .drop("n_tokens")
    )


def _slot_consistency(tokens: Column) -> Column:
    """Return the fraction of a run's slots that are substituted consistently, or 1 if no slots."""

    def count_distinct(structs: Column, *fields: str) -> Column:
        return F.size(
            F.array_distinct(F.arrays_zip(*[structs[name] for name in fields]))
        )

    slots = F.filter(tokens, lambda token: token["slots"] != SlotType.NONE.value)
    names = F.filter(tokens, lambda token: token["slots"] == SlotType.NAME.value)
    one_to_many = count_distinct(slots, "item_values", "values") - count_distinct(
        slots, "item_values"
    )
    many_to_one = count_distinct(names, "item_values", "values") - count_distinct(
        names, "values"
    )
    return 1 - (one_to_many + many_to_one) / F.greatest(F.size(slots), F.lit(1))


def _build_benchmark_windows(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Build windows for each distinct benchmark text, using the text hash as the ``item`` key."""
    items = benchmark.select(F.lit(0).alias("doc_id"), "text").distinct()
    widths = range(min(rule.min_tokens, rule.window), rule.window + 1)
    windows = _extract_windows(items, widths, passes=np.ones_like)
    return windows.filter(f"size(slots) = least(n_tokens, {rule.window})").selectExpr(
        "key.text_hash AS item",
        "sequence(position, position + size(slots) - 1) AS item_positions",
        "values AS item_values",
        "slots",
        "n_tokens",
        "templated",
        "hash",
    )


def _build_hash_filter(index: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a bitmap filter over the hashes in ``index`` so tasks can prune windows before joining.

    The filter has no false negatives and few false positives. The bitmap is capped at 8 MB
    regardless of benchmark size.
    """
    bits = min(index.count().bit_length() + 10, _MAX_FILTER_BITS)
    nonzero_words = (
        index.select(F.shiftrightunsigned("hash", 64 - bits).alias("bit"))
        .groupBy(F.expr("bit DIV 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS mask"))
        .toArrow()
    )
    words = np.zeros(1 << bits - 6, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["mask"].to_numpy()
    bitmap = words.view(np.uint8)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        bit_indices = (hashes >> 64 - bits).view(np.int64)
        return bitmap[bit_indices >> 3] >> (bit_indices.astype(np.uint8) & 7) & 1 == 1

    return might_contain


def _extract_windows(
    docs: DataFrame, widths: Collection[int], passes: Callable
) -> DataFrame:
    """Extract windows and their tokens from each full text, filtering hashes with ``passes``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(batch["text"]):
                tokens = Tokens.of(batch["text"][chunk])
                for templated in (False, True):
                    for width, hashes in tokens.windows(widths, templated):
                        starts = np.flatnonzero(passes(hashes))
                        yield _build_window_batch(
                            batch["key"][chunk],
                            tokens,
                            starts,
                            width,
                            hashes,
                            templated,
                        )

    use_small_batches(docs.sparkSession)
    keyed = docs.select(document_key(), "text")
    return keyed.mapInArrow(
        extract, f"key {keyed.dtypes[0][1]}, n_tokens long, {_WINDOW_SCHEMA}"
    )


def _build_window_batch(
    keys: pa.Array,
    tokens: Tokens,
    starts: np.ndarray,
    width: int,
    hashes: np.ndarray,
    templated: bool,
) -> pa.RecordBatch:
    """Build a record batch of the windows at ``starts``.

    Skips windows that cross a document boundary and templated windows that are mostly placeholders.
    """
    doc_indices = np.searchsorted(tokens.bounds, starts, side="right") - 1
    positions = starts[:, None] + np.arange(width)
    valid = starts + width <= tokens.bounds[doc_indices + 1]
    if templated:
        valid &= 2 * np.count_nonzero(tokens.slots[positions], axis=1) <= width
    starts = starts[valid]
    doc_indices = doc_indices[valid]
    positions = positions[valid].ravel()
    offsets = np.arange(len(starts) + 1, dtype=np.int32) * width
    return pa.record_batch(
        {
            "key": keys.take(doc_indices),
            "n_tokens": np.diff(tokens.bounds)[doc_indices],
            "position": starts - tokens.bounds[doc_indices],
            "templated": np.full(len(starts), templated),
            "hash": hashes[starts].view(np.int64),
            "values": pa.ListArray.from_arrays(
                offsets, tokens.values[positions].view(np.int64)
            ),
            "slots": pa.ListArray.from_arrays(offsets, tokens.slots[positions]),
        }
    )
