"""Secret scanning tests. All credentials are synthetic."""

import re
from random import Random
from string import ascii_letters, ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows
from tillstar.llm.secret_examples import generate_example_findings
from tillstar.llm.secret_scan import find_secrets, train_secret_forest
from tillstar.operators.reshape import create_literal_df

HEX = "0123456789abcdef"
MIXED = ascii_letters + digits
FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


@pytest.fixture(scope="module")
def forest(spark):
    return train_secret_forest(generate_example_findings(spark))


def random_string(seed: int, alphabet: str, length: int) -> str:
    return "".join(Random(seed).choices(alphabet, k=length))


def generate_secrets(seed: int) -> list[tuple[str, str, str]]:
    return [
        (
            "provider_token",
            "{}",
            "AKIA" + random_string(seed, ascii_uppercase + digits, 16),
        ),
        ("provider_token", "token: {}", "ghp_" + random_string(seed, MIXED, 36)),
        ("assignment", "\U0001f511 PASSWORD={}", random_string(seed, HEX, 18)),
        ("assignment", "stripe.apiKey = '{}';", random_string(seed, MIXED, 32)),
        (
            "url_password",
            "mysql://root:{}@localhost/db",
            random_string(seed, MIXED, 14),
        ),
    ]


def generate_non_secrets(seed: int) -> list[str]:
    return [
        f"fixed in commit {random_string(seed, HEX, 40)}",
        f"SHA-256 digest {random_string(seed, HEX, 64)}",
        f"see https://example.org/watch/{random_string(seed, MIXED, 24)}",
        "password=your_password_here",
        "token = request.headers.get('token')",
        "api_key: xxxxxxxxxxxxxxxxxxxxxxxx",
        f"call default_connection_handler_{seed}",
    ]


def test_detects_unseen_secrets_with_few_false_positives(spark, forest):
    rows, expected = [], set()
    for seed in range(40):
        for kind, template, value in generate_secrets(seed):
            text = f"{prose(seed, 9)} {template.format(value)} {prose(seed, 5)}"
            expected.add(
                (len(rows), kind, text.index(value), text.index(value) + len(value))
            )
            rows.append((len(rows), text))
        rows += [
            (-1, f"{prose(seed, 9)} {text} {prose(seed, 5)}")
            for text in generate_non_secrets(seed)
        ]
    report_df = find_secrets(create_documents_df(spark, rows), forest)
    actual = set(collect_rows(report_df.drop("score")))
    assert len(expected - actual) <= 4 and len(actual - expected) <= 4
    assert not re.search("Python|Arrow|UDF", get_physical_plan(report_df))


def test_handles_edge_case_rows(spark, forest):
    secret_line = f"password={random_string(0, HEX, 20)}"
    long_text = f"{prose(0, 100_000)} {'x' * 100_000} {secret_line}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, secret_line),
        (10, secret_line),
        (None, secret_line),
        (11, long_text),
    ]
    findings_df = find_secrets(
        create_documents_df(spark, rows), forest, F.lit(None)
    ).select("doc_id", "end")
    assert_same_rows(findings_df, [(10, 29), (None, 29), (11, len(long_text))])
    assert find_secrets(create_documents_df(spark, []), forest).isEmpty()


def test_learns_dummy_credential_paths_from_labelled_findings(spark):
    def make_findings(seeds: range) -> list[tuple]:
        path_labels = (("tests/data.py", False), ("app/main.py", True), (None, None))
        return [
            (random_string(seed, HEX, 24), "token=", None, *path_label)
            for seed in seeds
            for path_label in path_labels
        ]

    forest = train_secret_forest(
        create_literal_df(spark, make_findings(range(50)), FINDING_SCHEMA)
    )
    scored_df = forest.score(
        create_literal_df(spark, make_findings(range(50, 70)), FINDING_SCHEMA)
    )
    assert scored_df.filter("is_secret <> (score >= 0.5)").isEmpty()
    with pytest.raises(ValueError, match="no labelled findings"):
        train_secret_forest(create_literal_df(spark, [], FINDING_SCHEMA))
