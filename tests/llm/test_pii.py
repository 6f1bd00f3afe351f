"""PII detection and masking tests. All names, numbers and addresses are synthetic."""

import hashlib
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows
from tillstar.llm import queries
from tillstar.llm.pii import mask_pii
from tillstar.llm.weak_supervision import estimate_accuracies, fit_logistic, log_odds


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_rules(spark):
    fragments = [
        "a@b.c",
        "x_y",
        "@",
        ".",
        "-",
        " ",
        " ",
        "+",
        "(",
        "1.2",
        ".3",
        "255",
        "256",
        "007",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111111",
        "378282246310005",
        "+1 (555) 010-0199",
    ]
    fragments += ["0", "10.0.0.1", "\U0001f600", "é", "\n", " version ", " and "]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "é u@example.org " * 3000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    report_df = queries.pii_report(
        spark, {"documents": create_documents_df(spark, rows)}
    )
    actual, expected = collect_rows(report_df), []
    for doc_id, text in rows:
        spans = find_reference_spans(text)
        counts = [sum(span.startswith(kind) for span in spans) for kind in RULES]
        expected.append(
            (doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest())
        )
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(
        set(find_reference_spans(dict(rows)[row[0]])) <= set(row[-1].split(","))
        for row in actual
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report_df))


MASKING_CASES = {
    "Please call (202) 555-0143 today": "Please call [LOCAL_PHONE] today",
    "SSN: 123-45-6789.": "SSN: [SSN].",
    "pay to GB82 WEST 1234 5698 7654 32 now": "pay to [IBAN] now",
    "she was born 03/04/1985 there": "she was born [BIRTH_DATE] there",
    "I live at 12 Maple Street, upstairs": "I live at [ADDRESS], upstairs",
    "write to ana [at] example [dot] org": "write to [SPELLED_EMAIL]",
    "\U0001f600 Dear Quilla Vorn, ask Maria Zentel": "\U0001f600 Dear [NAME], ask [NAME]",
    "a@example.org,10.0.0.1+386 1 555 0100": "[EMAIL],[IP][PHONE]",
    "+1 202 555 0100@example.org": "[PHONE]",
    "amex 3782 822463 10005": "amex [CARD]",
}
NON_PII_TEXTS = [
    "the meeting on 03/04/1985 in New York",
    "order 1234567890123456 and invoice 202-555-0143",
    "the GNU General Public License at George Washington University",
    "not a number 000-12-3456 or host 999.1.1.1",
    prose(0, 100_000),
    *EDGE_CASE_TEXTS,
]


def test_masks_weakly_supervised_spans_and_preserves_non_pii(spark):
    input_texts = [*MASKING_CASES, *NON_PII_TEXTS, "é u@example.org " * 3000]
    expected_texts = [*MASKING_CASES.values(), *NON_PII_TEXTS, "é [EMAIL] " * 3000]
    docs = create_documents_df(spark, enumerate(input_texts)).withColumn(
        "n_chars", F.lit(-1)
    )
    masked_df = mask_pii(docs, length_column="n_chars")
    assert masked_df.dtypes == docs.dtypes
    assert collect_rows(
        masked_df.orderBy("doc_id").select("text", "n_chars", "spans")
    ) == [
        (new, -1 if new == old else len(new), "extra")
        for old, new in zip(input_texts, expected_texts)
    ]


def test_empty_input_returns_empty_report(spark):
    assert queries.pii_report(
        spark, {"documents": create_documents_df(spark, [])}
    ).isEmpty()


def test_estimates_labelling_function_accuracies_without_ground_truth():
    rng = Random(0)
    accuracies = [0.95, 0.85, 0.75, 0.65]

    def sample_votes(label: int) -> tuple[int, ...]:
        votes = (
            label if rng.random() < accuracy else -label for accuracy in accuracies
        )
        return tuple(vote * (rng.random() < 0.7) for vote in votes)

    counts = Counter(sample_votes(rng.choice([-1, 1])) for _ in range(40_000))
    assert estimate_accuracies(counts, [0.8] * 4) == pytest.approx(accuracies, abs=0.02)


def test_logistic_regression_fits_soft_labels():
    weights = fit_logistic([((1, 0), 0.2, 10**6), ((1, 1), 0.9, 10**6)], prior=[0, 0])
    assert weights == pytest.approx(
        [log_odds(0.2), log_odds(0.9) - log_odds(0.2)], abs=0.01
    )
