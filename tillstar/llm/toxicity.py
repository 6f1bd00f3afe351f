"""Toxicity scoring with calibrated gradient-boosted trees over dense features."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import slices, use_small_batches
from tillstar.llm.boosting import BoostedTrees, IsotonicCurve, Tree
from tillstar.llm.documents import text_or_empty
from tillstar.llm.toxic_lexicon import learn_lexicons
from tillstar.llm.toxicity_features import FEATURES, Lexicon, extract_features
from tillstar.scratch import materialize, scratch_scope

THRESHOLD = 0.7

_NUM_FOLDS = 5
_MIN_PER_CLASS = _NUM_FOLDS
_FALLBACK_DENSITY_THRESHOLD = 0.015


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCurve

    def score(self, text: Column) -> Column:
        """Return the toxicity probability of the full text. Null texts are scored as empty."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            features = np.vstack(
                [
                    extract_features(texts[row_slice], self.lexicon)
                    for row_slice in slices(texts)
                ]
            )
            return pa.array(self.calibration(self.trees.chances(features)))

        return toxicity(text)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null ids and labels are skipped. Duplicate ids
    count once, and are toxic if any of their labels is. To avoid target leakage, the trees are
    trained on features from out-of-fold lexicons and calibrated on out-of-fold predictions. If
    either class has fewer than five examples, the model falls back to the built-in lexicon.
    """
    use_small_batches(docs.sparkSession)
    with scratch_scope():
        examples = _sample_training_examples(docs, labels, max_examples)
        class_counts = dict(examples.groupBy("toxic").count().collect())
        if min(class_counts.get(True, 0), class_counts.get(False, 0)) < _MIN_PER_CLASS:
            return _build_fallback_model()
        lexicons = learn_lexicons(examples, _NUM_FOLDS)
        feature_table = (
            _featurize_examples(examples, lexicons).toArrow().sort_by("doc_id")
        )
    features = np.column_stack([feature_table[name] for name in FEATURES])
    targets = feature_table["toxic"].to_numpy().astype(float)
    folds = feature_table["fold"].to_numpy()
    probabilities = np.empty(len(features))
    for fold in np.unique(folds):
        held_out = folds == fold
        probabilities[held_out] = BoostedTrees.fit(
            features[~held_out], targets[~held_out]
        ).chances(features[held_out])
    calibration = IsotonicCurve.fit(probabilities, targets)
    return ToxicityModel(
        lexicons[_NUM_FOLDS], BoostedTrees.fit(features, targets), calibration
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` column to ``docs``, replacing any existing column of that name."""
    use_small_batches(docs.sparkSession)
    return docs.withColumn("score", model.score(F.col("text")))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    use_small_batches(docs.sparkSession)
    return docs.filter(model.score(F.col("text")) < threshold)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Materialize the training sample. Duplicate texts share a ``fold`` to prevent leakage."""
    sampled_labels = materialize(
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    return materialize(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"), "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)).cast("int"))
    )


def _featurize_examples(examples: DataFrame, lexicons: Sequence[Lexicon]) -> DataFrame:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold in batch["fold"].unique().to_pylist():
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                for row_slice in slices(fold_batch["text"]):
                    features = extract_features(
                        fold_batch["text"][row_slice], lexicons[fold]
                    )
                    passthrough = {
                        name: fold_batch[name][row_slice]
                        for name in ("doc_id", "toxic", "fold")
                    }
                    yield pa.record_batch(
                        {**passthrough, **dict(zip(FEATURES, features.T))}
                    )

    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    return examples.mapInArrow(
        extract, f"doc_id long, toxic boolean, fold int, {feature_schema}"
    )


def _build_fallback_model() -> ToxicityModel:
    feature_index = np.array([FEATURES.index("seed_evidence")])
    stump = Tree(
        feature_index, np.array([_FALLBACK_DENSITY_THRESHOLD]), np.array([-3.0, 3.0])
    )
    return ToxicityModel({}, BoostedTrees(0.0, (stump,)), IsotonicCurve())
