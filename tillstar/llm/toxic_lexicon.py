"""Language-agnostic learning of toxic word and stem lexicons from labelled texts."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import slices
from tillstar.llm.toxicity_features import STEM_LENGTHS, Lexicon, PlainWords
from tillstar.scratch import materialize

_MAX_CANDIDATES = 100_000
_MIN_DOC_FREQUENCY = 2
_MIN_LIFT = 12
_TARGET_WORD_COVERAGE = 3
_MIN_GAIN = 0.85
_SMOOTHING = 3


def learn_lexicons(examples: DataFrame, num_folds: int) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by one learned from all examples.

    ``examples`` is a materialized, bounded sample with ``doc_id``, ``text``, ``toxic`` and
    ``fold``. A stem is a candidate if it is much more frequent in toxic texts than in clean ones.
    Only stems needed to cover the toxic texts are kept, which excludes rare but benign words from
    heavily duplicated texts.
    """
    fold_sizes = np.zeros((2, num_folds + 1))
    for toxic, fold, count in examples.groupBy("toxic", "fold").count().collect():
        fold_sizes[int(toxic), fold] = count
    clean_totals, toxic_totals = fold_sizes.sum(axis=1, keepdims=True) - fold_sizes
    min_odds = F.lit((_MIN_LIFT * toxic_totals / np.maximum(clean_totals, 1)).tolist())

    out_of_fold_counts = F.array(
        *[F.count_if(F.col("fold") != fold) for fold in range(num_folds + 1)]
    )
    toxic_stems = materialize(_extract_stems(examples.filter("toxic")))
    frequent_stems = materialize(
        toxic_stems.groupBy("length", "stem")
        .agg(out_of_fold_counts.alias("toxic"))
        .filter(F.col("toxic")[num_folds] >= _MIN_DOC_FREQUENCY)
        .orderBy(F.col("toxic")[num_folds].desc(), "length", "stem")
        .limit(_MAX_CANDIDATES)
    )
    clean_counts = (
        _extract_stems(examples.filter("NOT toxic"))
        .join(F.broadcast(frequent_stems), ["length", "stem"], "left_semi")
        .groupBy("length", "stem")
        .agg(out_of_fold_counts.alias("clean"))
    )
    candidates = materialize(
        frequent_stems.join(clean_counts, ["length", "stem"], "left")
        .selectExpr("length", "stem", "clean", "posexplode(toxic) AS (left_out, toxic)")
        .withColumn("clean", F.expr("coalesce(clean[left_out], 0)"))
        .filter(f"toxic >= {_MIN_DOC_FREQUENCY}")
        .filter(F.col("toxic") >= F.col("clean") * min_odds[F.col("left_out")])
        .selectExpr(
            "length",
            "stem",
            "left_out",
            f"toxic / (toxic + clean + {_SMOOTHING}) AS weight",
        )
    )
    selected_stems = (
        toxic_stems.join(F.broadcast(candidates), ["length", "stem"])
        .filter("fold <> left_out")
        .groupBy("left_out", "length")
        .applyInArrow(
            _greedy_set_cover, "left_out int, length int, stem string, weight double"
        )
    )
    lexicons = [defaultdict(dict) for _ in range(num_folds + 1)]
    for held_out_fold, length, stem, weight in sorted(selected_stems.collect()):
        lexicons[held_out_fold][length][stem] = weight
    return [dict(lexicon) for lexicon in lexicons]


def _extract_stems(examples: DataFrame) -> DataFrame:
    """Return one row per text, ``length`` and ``stem``, with its count of distinct ``words``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"]):
                normalised = PlainWords.of(batch["text"][row_slice])
                for length, (doc_indices, stems, word_counts) in zip(
                    STEM_LENGTHS, normalised.stem_counts()
                ):
                    columns = {
                        name: batch[name][row_slice].take(doc_indices)
                        for name in ("doc_id", "fold")
                    }
                    columns["length"] = np.full(len(doc_indices), length, np.int32)
                    yield pa.record_batch(
                        {**columns, "stem": stems, "words": word_counts}
                    )

    schema = "doc_id long, fold int, length int, stem string, words long"
    return examples.select("doc_id", "fold", "text").mapInArrow(extract, schema)


def _greedy_set_cover(uses: pa.Table) -> pa.Table:
    """Repeatedly select the stem with the highest weighted gain in document coverage."""
    uses = uses.sort_by([("stem", "ascending"), ("doc_id", "ascending")])
    stem_codes = uses["stem"].combine_chunks().dictionary_encode().indices.to_numpy()
    doc_indices = np.unique(uses["doc_id"], return_inverse=True)[1]
    word_counts = uses["words"].to_numpy()
    weights = uses["weight"].to_numpy()
    uncovered = np.full(doc_indices.max() + 1, _TARGET_WORD_COVERAGE)
    active_rows = np.arange(len(uses))
    selected_rows = []
    while len(active_rows):
        coverage = np.minimum(
            word_counts[active_rows], uncovered[doc_indices[active_rows]]
        )
        gains = np.bincount(stem_codes[active_rows], coverage * weights[active_rows])
        is_best = stem_codes[active_rows] == gains.argmax()
        if gains.max() < _MIN_GAIN:
            break
        selected_rows.append(active_rows[is_best][0])
        uncovered[doc_indices[active_rows[is_best]]] -= coverage[is_best]
        active_rows = active_rows[~is_best & (uncovered[doc_indices[active_rows]] > 0)]
    return uses.take(pa.array(selected_rows, pa.int64())).select(
        ["left_out", "length", "stem", "weight"]
    )
