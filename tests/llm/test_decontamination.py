import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tillstar.llm.decontamination import drop_leaks, find_leaks
from tillstar.operators.reshape import create_literal_df

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market and {3} walks {4} {2} to the harbour. When {5} has come back "
    "along the same {6} {2}, how much farther than {7} has she walked in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ilka", 12, "miles", "Borut", 5, "Ilka", 12, "Borut"
)
SHORT_QUESTION = "Which planet has the longest day?"
PASSAGE = prose(1, 40)


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT_QUESTION),
        (None, PASSAGE),
    ]
    items += [(4, "one"), (5, None), (6, "")]
    return add_conflicting_columns(
        create_literal_df(spark, items, "item_id long, text string")
    )


def test_detects_copies_and_consistent_variants(spark, benchmark):
    def pad_with_filler(text: str) -> str:
        return f"{prose(2, 30)} {text} {prose(3, 30)}"

    words = PASSAGE.split()
    variant = QUESTION_TEMPLATE.format(
        "Tilen", "1,250.5", "km", "Ajda", "six", "Tilen", "1,250.5", "Ajda"
    )
    rows = [
        (1, pad_with_filler(ORIGINAL_QUESTION)),
        (2, pad_with_filler(variant.replace(" she ", " he "))),
        (3, ORIGINAL_QUESTION.upper().replace(" ", " \n* ")),
        (4, f"{prose(4, 200_000)} {ORIGINAL_QUESTION.lower()}"),
        (5, pad_with_filler(SHORT_QUESTION)),
        (None, pad_with_filler(" ".join(words[:20] + ["inserted"] + words[20:]))),
        (7, pad_with_filler(" ".join(words[10:23]))),
        (20, QUESTION_TEMPLATE.format("Nives", 3, "km", "Tilen", 4, "Ajda", 9, "Rok")),
        (21, pad_with_filler(" ".join(words[10:20]))),
        (22, "Which planet has"),
        (23, "the longest day?"),
        *enumerate(EDGE_CASE_TEXTS, start=30),
    ]
    leaks_df = find_leaks(create_documents_df(spark, [*rows, rows[0]]), benchmark)
    assert_same_rows(
        leaks_df.select(
            "doc_id", "item_id", "coverage", "first_token", "reparameterised"
        ),
        [
            (1, 1, 1.0, 30, False),
            (2, 1, 1.0, 30, True),
            (3, 1, 1.0, 0, False),
            (4, 1, 1.0, 200_000, False),
            (5, 2, 1.0, 30, False),
            (None, None, 1.0, 30, False),
            (7, None, 13 / 40, 30, False),
        ],
    )


def test_drops_only_contaminated_rows_for_duplicate_ids(spark, benchmark, as_if_large):
    clean_rows = [(1, prose(5, 30)), (None, None), (2, ""), (2, "")]
    docs = create_documents_df(
        spark,
        [
            *clean_rows,
            (1, ORIGINAL_QUESTION),
            (None, PASSAGE),
            (3, SHORT_QUESTION),
            (3, SHORT_QUESTION),
        ],
    )
    assert_same_rows(
        drop_leaks(docs, benchmark), create_documents_df(spark, clean_rows)
    )


def test_reports_all_ids_of_heavily_duplicated_benchmark_item(spark):
    items = [(item_id, ORIGINAL_QUESTION) for item_id in (None, *range(300))]
    benchmark_df = create_literal_df(spark, items, "item_id long, text string")
    leaks_df = find_leaks(
        create_documents_df(spark, [(1, ORIGINAL_QUESTION), (2, PASSAGE)]), benchmark_df
    )
    assert_same_rows(
        leaks_df.select("doc_id", "item_id"), [(1, item_id) for item_id, _ in items]
    )


def test_empty_documents_or_benchmark_returns_no_leaks(spark, benchmark):
    assert find_leaks(create_documents_df(spark, []), benchmark).isEmpty()
    assert find_leaks(
        create_documents_df(spark, [(1, ORIGINAL_QUESTION)]), benchmark.limit(0)
    ).isEmpty()
