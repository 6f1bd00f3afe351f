"""Test KPIs against hand-calculated results for a star schema with six fact rows."""

from decimal import Decimal

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import make_records, write_source_tables
from tillstar import kpis, loading
from tillstar.functions.text import format_ratio
from tillstar.operators.reshape import create_literal_df

FACTS = make_records(
    "fact_id date_id customer_id discount_id socio_id demo_id revenue spend_per_txn visits",
    (1, 1, 1, 1, 1, 1, 100, 10, 4),
    (2, 1, 1, 2, 2, 1, 200, 20, 6),
    (3, 2, 2, 1, 1, 2, 300, 30, 10),
    (4, 3, 3, 2, 3, 3, 400, None, 0),
    (5, 99, 4, 99, 99, 99, 500, 50, None),
    (6, 2, None, 1, 2, 2, None, 40, 5),
)
DIMENSIONS = {
    "dim_date": make_records(
        "date_id year month", (1, 2023, 1), (2, 2023, 2), (3, 2024, 1)
    ),
    "dim_customer": make_records(
        "customer_id customer_status",
        (1, "Vračajoč"),
        (2, "Nov"),
        (3, "Nov"),
        (5, "Nov"),
    ),
    "dim_discount": make_records("discount_id discount_used", (1, "Yes"), (2, "No")),
    "dim_socio": make_records(
        "socio_id education", (1, "secondary"), (2, "tertiary"), (3, None)
    ),
    "dim_demo": make_records(
        "demo_id gender age_group",
        (1, "Moski", "18-24"),
        (2, "Zenski", "25-34"),
        (3, "Skupno", None),
    ),
}

UNORDERED_CASES = {
    kpis.avg_spend_overall: [(30.0, "30.00")],
    kpis.avg_spend_by_discount: [("No", 20.0), ("Yes", 80 / 3), (None, 50.0)],
    kpis.avg_spend_by_customer_status: [
        ("Nov", 30.0),
        ("Vračajoč", 15.0),
        (None, 45.0),
    ],
    kpis.conversion_overall: [(24.0, "24.00%")],
    kpis.conversion_by_discount: [("No", 200 / 6), ("Yes", 300 / 19), (None, None)],
    kpis.distinct_customers: [(4,)],
    kpis.chart_share_by_education: [("secondary", 50.0), ("tertiary", 50.0)],
}
ORDERED_CASES = {
    kpis.conversion_by_month: [
        (1, 2023, 1, 20.0),
        (2, 2023, 2, 200 / 15),
        (3, 2024, 1, None),
        (4, None, None, None),
    ],
    kpis.customer_share_by_education: [
        (1, "secondary", 50.0),
        (2, "tertiary", 50.0),
        (3, None, 50.0),
    ],
    kpis.customer_share_by_age: [
        (1, "18-24", 25.0),
        (2, "25-34", 50.0),
        (3, None, 50.0),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("six"), fact_sales=FACTS, **DIMENSIONS
    )


@pytest.mark.parametrize("job", UNORDERED_CASES)
def test_returns_expected_values(spark, shop, job):
    assert_same_rows(job(spark, shop), UNORDERED_CASES[job])


@pytest.mark.parametrize("job", ORDERED_CASES)
def test_returns_sorted_values_with_nulls_last(spark, shop, job):
    assert collect_rows(job(spark, shop)) == ORDERED_CASES[job]


def test_wide_conversion_chart_has_a_column_per_year(spark, shop):
    chart_df = kpis.chart_conversion_by_year(spark, shop, wide=True)
    assert chart_df.columns == ["month", "2023", "2024"]
    assert_same_rows(chart_df, [(1, 20.0, None), (2, 200 / 15, None)])


def test_ordered_preview_returns_first_rows(spark, shop):
    preview_df = loading.preview_rows(spark, shop, rows=2, order_by=["visits"])
    assert collect_rows(preview_df.select("fact_id", "year")) == [(4, 2024), (1, 2023)]


def test_shares_are_null_when_all_customer_ids_are_null(spark, tmp_path):
    anonymous_facts = [{**fact, "customer_id": None} for fact in FACTS]
    source_dir = write_source_tables(tmp_path, fact_sales=anonymous_facts, **DIMENSIONS)
    report_df = (
        kpis.kpi_report(spark, source_dir)
        .filter("kpi LIKE '%customer%'")
        .select("kpi", "value")
    )
    assert_same_rows(
        report_df, [("total_customers", 0.0), *[("customer_share", None)] * 3]
    )


def test_duplicate_dimension_key_fans_out_fact_rows(spark, tmp_path):
    discounts = [
        *DIMENSIONS["dim_discount"],
        {"discount_id": 1, "discount_used": "Yes"},
    ]
    source_dir = write_source_tables(
        tmp_path, fact_sales=FACTS, **DIMENSIONS | {"dim_discount": discounts}
    )
    assert loading.star_rows(spark, source_dir).count() == 9
    assert collect_rows(kpis.avg_spend_overall(spark, source_dir)) == [
        (230 / 8, "28.75")
    ]


def test_kpis_count_dimension_duplicates_without_join_fan_out(spark, tmp_path):
    keys = {"customer_id": 1, "product_id": 1, "demo_id": 1}
    duplicated_dims = {
        f"dim_{key.removesuffix('_id')}": [{key: 1}] * 10_000 for key in keys
    }
    source_dir = write_source_tables(
        tmp_path, fact_sales=[{"fact_id": 1, "visits": 4, **keys}], **duplicated_dims
    )
    assert collect_rows(kpis.monthly_kpis(spark, source_dir)) == [
        (1, None, None, 10**12, None, 25.0)
    ]


def test_format_ratio_rounds_half_away_from_zero(spark):
    cases = {
        ("2.01", 2): "1.01",
        ("-2.01", 2): "-1.01",
        ("2.01", -2): "-1.01",
        ("1", 8): "0.13",
        ("2469", 2): "1234.50",
        ("-0.01", 3): "0.00",
        ("1004999999999999.99", 10**15): "1.00",
        ("5", 0): None,
        ("5", None): None,
    }
    rows = [(Decimal(numerator), denominator) for numerator, denominator in cases]
    ratios_df = create_literal_df(spark, rows, "part decimal(38,2), whole bigint")
    assert collect_rows(ratios_df.select(format_ratio("part", "whole"))) == list(
        zip(cases.values())
    )
