"""Tests for toxicity scoring. All abusive texts are synthetic test data."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.support.compare import assert_same_rows, collect_rows
from tillstar.llm import queries
from tillstar.llm.boosting import BoostedTrees, IsotonicCurve
from tillstar.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tillstar.llm.toxicity_features import FEATURES, extract_features
from tillstar.operators.reshape import create_literal_df
from tillstar.sources import open_tables

LABELS_SCHEMA = "doc_id long, toxic int"


def abusive(seed: int, words: int) -> str:
    """Generate text containing synthetic insults that are not in the built-in lexicon."""
    rng = Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(max(words // 40, 2)):
        tokens.insert(
            rng.randrange(words), "grobz" + rng.choice(["ak", "el", "im", "ut"])
        )
    return " ".join(tokens)


def generate_corpus(doc_ids: range) -> list[tuple[int, str]]:
    return [
        (doc_id, (prose if doc_id % 5 else abusive)(doc_id, 20 + doc_id % 200))
        for doc_id in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [
        (doc_id, f"{abusive(0, 600)} wuzzle {doc_id}")
        for doc_id in range(1000, 1200, 5)
    ]
    rows = [*generate_corpus(range(400)), *near_duplicates, (1, None), (None, "no id")]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1200)] + [
        (None, 1),
        (2, None),
        (3, 0),
    ]
    return train_toxicity_model(
        create_documents_df(spark, rows),
        create_literal_df(spark, labels, LABELS_SCHEMA),
    )


def test_learned_lexicon_detects_unseen_toxic_texts(spark, model):
    scores_df = score_toxicity(
        create_documents_df(spark, generate_corpus(range(2000, 2300))), model
    )
    assert scores_df.filter("(score >= 0.7) <> (doc_id % 5 = 0)").count() <= 3


def test_lexicon_excludes_benign_term_from_near_duplicate_texts(model):
    assert "grobz" in model.lexicon[5]
    assert not any(
        stem.startswith("wuzzl") for terms in model.lexicon.values() for stem in terms
    )


def test_filter_keeps_edge_case_rows_and_scores_full_text(spark, model):
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (9, "fine"),
        (9, "fine"),
        (10, prose(1, 10**5)),
    ]
    toxic = [(9, abusive(1, 50)), (11, f"{prose(2, 2000)} {abusive(3, 100_000)}")]
    assert_same_rows(
        drop_toxic(create_documents_df(spark, clean + toxic), model),
        create_documents_df(spark, clean),
    )
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


def test_falls_back_to_built_in_lexicon_without_labels(spark):
    docs_df = create_documents_df(
        spark, [(1, "you stupid 1d10t"), (2, "take out the trash"), (3, None)]
    )
    model = train_toxicity_model(docs_df, create_literal_df(spark, [], LABELS_SCHEMA))
    assert_same_rows(drop_toxic(docs_df, model).select("doc_id"), [(2,), (3,)])


def test_predicts_holdout_labels_without_leakage(spark, sample_shop):
    tables = {
        name: open_tables(spark, sample_shop)[name] for name in ("documents", "labels")
    }
    scored = collect_rows(queries.toxicity_scores(spark, tables))
    assert all(
        is_holdout == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, is_holdout, _, _ in scored
    )
    labels = dict(collect_rows(tables["labels"].select("doc_id", "toxic")))
    is_correct = [
        labels[doc_id] == prediction
        for doc_id, is_holdout, _, prediction in scored
        if is_holdout and doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.94
    flipped_labels = [
        (doc_id, labels[doc_id] ^ is_holdout)
        for doc_id, is_holdout, _, _ in scored
        if doc_id in labels
    ]
    tables["labels"] = create_literal_df(spark, flipped_labels, LABELS_SCHEMA)
    assert_same_rows(queries.toxicity_scores(spark, tables), scored)


def test_extracts_expected_features():
    texts = pa.array(["YOU are an i.d.i.o.t!!", "you", "stuuupid, $cum", None])
    first, _, third, last = (
        dict(zip(FEATURES, row)) for row in extract_features(texts, {})
    )
    assert (first["seed_density"], first["second_person_proximity"]) == (1 / 4, 1 / 3)
    assert (
        first["capitals_rate"]
        == first["obfuscation_rate"]
        == first["exclamation_rate"] / 2
    )
    assert (third["seed_density"], third["second_person_proximity"]) == (1, 0)
    assert not any(last.values())


def test_boosting_learns_interaction_and_calibration_recovers_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((9000, 4))
    true_probs = np.where((features[:, 0] > 0.5) & (features[:, 1] > 0.3), 0.8, 0.1)
    labels = (rng.random(len(features)) < true_probs).astype(float)
    miscalibrated_probs = (
        BoostedTrees.fit(features[:3000], labels[:3000]).chances(features) ** 3
    )
    calibrator = IsotonicCurve.fit(miscalibrated_probs[3000:6000], labels[3000:6000])
    assert np.abs(calibrator(miscalibrated_probs) - true_probs)[6000:].mean() < 0.05
    assert (np.diff(calibrator(np.linspace(0, 1, 1000))) >= 0).all()
