"""End-to-end corpus pipeline tests. All toxic text and PII is synthetic."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import create_documents_df, prose
from tests.support.compare import assert_same_rows
from tillstar.llm.tokenization import TOKENIZER_FILE
from tillstar.operators.reshape import create_literal_df
from tillstar.scratch import materialize

BENCHMARK_ITEM = prose(900, 30)
CLEAN_DOCS = [(doc_id, prose(doc_id, 80)) for doc_id in range(60)] + [
    (60, prose(60, 20_000)),
    (61, None),
]
CLEAN_DOCS += [(None, prose(62, 80))]
TOXIC_DOCS = [
    (doc_id, f"you worthless idiot {prose(doc_id, 60)} moron")
    for doc_id in range(100, 130)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (200, CLEAN_DOCS[1][1].upper()),
    (201, CLEAN_DOCS[60][1] + " more"),
    (202, ""),
]
CONTAMINATED_DOCS = [(300, f"{prose(300, 50)} {BENCHMARK_ITEM}")]
PII_DOCS = [(400, f"{prose(400, 50)} a@example.org end")]
MASKED_DOCS = [(400, f"{prose(400, 50)} [EMAIL] end")]


def write_corpus(spark, corpus_dir, rows) -> str:
    labels = [(doc_id, int((doc_id, text) in TOXIC_DOCS)) for doc_id, text in rows]
    tables = {
        "documents": create_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": create_literal_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_literal_df(
            spark, [(1, BENCHMARK_ITEM)] if rows else [], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + PII_DOCS,
    )
    expected_outputs = [
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + PII_DOCS,
        CLEAN_DOCS + CONTAMINATED_DOCS + PII_DOCS,
        CLEAN_DOCS + PII_DOCS,
        CLEAN_DOCS + MASKED_DOCS,
    ]
    docs = source_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_outputs):
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == source_df.dtypes
        assert_same_rows(
            docs,
            create_documents_df(spark, expected).withColumn(
                "n_chars", F.length("text")
            ),
        )

    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
        .orderBy("piece")
        .collect()
    )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    for doc_id, text in CLEAN_DOCS + MASKED_DOCS:
        ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        )
        assert (tokenizer.decode(ids[:-1].tolist()), ids[-1]) == (text or "", 0)


@pytest.mark.parametrize(("rows", "pieces"), [([], 0), ([(None, None)] * 3, 1)])
def test_handles_empty_and_all_null_corpora(spark, tmp_path, rows, pieces):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows)).count()
        == pieces
    )
