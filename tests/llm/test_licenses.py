import re
from random import Random

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.support.compare import assert_same_rows, get_physical_plan
from tillstar.llm import queries
from tillstar.llm.license_templates import NOTICES, Template
from tillstar.llm.licenses import find_licenses

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICE_WORDS_BY_LABEL = {template.label: template.text.split() for template in NOTICES}


def build_reference_report(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return len(words), len(matches), *start_bounds, ",".join(labels)


def test_base_phrases_match_reference_search(spark):
    fragments = [
        "CC",
        "by",
        "cc by",
        "General Public",
        "license",
        "All rights",
        "RESERVED",
        "é",
        "nc",
    ]
    separators = [" ", " ", " ", "-", "_", ".\n", "", "\u00a0"]
    rng = Random(0)
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(separators)
            for _ in range(rng.randint(1, 25))
        )
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by " * 5000,
        f"{prose(0, 200_000)} all rights reserved",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]
    report_df = queries.license_report(
        spark, {"documents": create_documents_df(spark, rows)}
    )
    assert_same_rows(
        report_df.drop("labels", "score"),
        [(doc_id, *build_reference_report(text)) for doc_id, text in rows],
    )
    for row in report_df.collect():
        assert set(filter(None, row.base_labels.split(","))) <= set(
            row.labels.split(",")
        )
        assert row.score == bool(row.labels)
    assert not re.search("Python|Arrow", get_physical_plan(report_df))


def test_detects_edited_notices_across_adjacent_diagonals(spark, as_if_large):
    mit_words = NOTICE_WORDS_BY_LABEL["mit"]
    texts = [
        f"{prose(0, 10)} {' '.join(mit_words)}",
        " ".join(
            [
                *mit_words[:12],
                "or",
                "any",
                "company",
                *mit_words[12:30],
                *mit_words[32:],
            ]
        ),
        " ".join(NOTICE_WORDS_BY_LABEL["lgpl"]),
        " ".join(mit_words * 2),
        " ".join(mit_words[:20]),
        " ".join(mit_words[25:] + mit_words[:25]),
        " ".join([*mit_words[:25], prose(1, 100), *mit_words[25:]]),
    ]
    rows = (
        find_licenses(create_documents_df(spark, enumerate(texts)), NOTICES)
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        [(m.label, m.first_word, m.last_word, m.score) for m in row.matches]
        for row in rows
    ]
    assert actual == [
        [("mit", 10, 58, 1.0)],
        [("mit", 0, 49, pytest.approx(47 / 50))],
        [("lgpl", 0, 42, 1.0)],
        [("mit", 0, 48, 1.0), ("mit", 49, 97, 1.0)],
        [],
        [],
        [],
    ]


def test_empty_input_returns_empty_report(spark):
    assert queries.license_report(
        spark, {"documents": create_documents_df(spark, [])}
    ).isEmpty()


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="has no words"):
        find_licenses(create_documents_df(spark, []), [Template("blank", "...")])
