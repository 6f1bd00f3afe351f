"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from tests.support.compare import assert_same_rows, get_physical_plan, query, settings
from tillstar import analysis, estimates, kpis, loading, quality
from tillstar.operators.changes import get_latest_changes
from tillstar.plans import star
from tillstar.plans.shop import SHOP_STAR
from tillstar.quality import conform
from tillstar.quality.cleaning import with_rule_violations
from tillstar.sources import open_tables


def get_fact_scan_columns(df) -> list[set[str]]:
    """Return the columns read by each scan of the fact table."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    return [
        set(scan.requiredSchema().fieldNames())
        for scan in scans
        if scan.nodeName().startswith("Scan parquet")
        and "fact_sales" in scan.relation().inputFiles()[0]
    ]


@pytest.mark.parametrize(
    "job",
    [
        kpis.kpi_cube,
        kpis.customer_share_cube,
        kpis.kpi_rollup_geography,
        kpis.rolling_daily_kpis,
        quality.foreign_key_audit,
        analysis.spend_drivers,
        analysis.repurchase_gaps,
        analysis.spend_by_status_at_purchase,
    ],
)
def test_job_scans_facts_once_without_python_udfs_or_cross_joins(
    spark, awkward_shop, job
):
    result_df = job(spark, awkward_shop)
    assert len(get_fact_scan_columns(result_df)) == 1
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_fact_scan_prunes_unused_columns(spark, awkward_shop):
    shares_df = kpis.customer_share_by_education(spark, awkward_shop)
    assert get_fact_scan_columns(shares_df) == [{"customer_id", "socio_id"}]
    (scanned_columns,) = get_fact_scan_columns(
        kpis.conversion_overall(spark, awkward_shop)
    )
    assert {name for name in scanned_columns if not name.endswith("_id")} == {"visits"}


def test_joins_to_unique_key_dimensions_are_pruned_for_large_facts(
    spark, awkward_shop, monkeypatch
):
    tables = dict(open_tables(spark, awkward_shop))
    for dimension in SHOP_STAR.dimensions[:-1]:
        tables[dimension.table] = tables[dimension.table].dropDuplicates(
            [dimension.key]
        )
    unpruned_df = kpis.conversion_overall(spark, tables)
    monkeypatch.setattr(star, "PRUNE_JOINS_FROM_BYTES", 0)
    pruned_df = kpis.conversion_overall(spark, tables)
    assert get_fact_scan_columns(pruned_df) == [{"visits", "product_id"}]
    assert_same_rows(pruned_df, unpruned_df)


def test_changed_id_range_is_pushed_down_to_snapshot_scan(spark, awkward_shop):
    tables = dict(open_tables(spark, awkward_shop))
    tables["fact_changes"] = tables["fact_changes"].where("fact_id = 7")
    assert "GreaterThanOrEqual(fact_id,7)" in get_physical_plan(
        loading.fact_snapshot_diff(spark, tables)
    )


def test_view_filters_are_pushed_down_through_salted_joins(
    spark, sample_shop, as_if_large
):
    plan = get_physical_plan(
        loading.star_rows(spark, sample_shop).where("visits > 900")
    )
    assert "_lane" in plan
    assert "GreaterThan(visits,900)" in plan


def test_conformed_kpis_shuffle_aggregates_before_unpivoting(
    spark, awkward_shop, as_if_large
):
    plan = get_physical_plan(
        conform._compute_kpis_by_label(
            "raw", open_tables(spark, awkward_shop), SHOP_STAR
        )
    )
    assert not re.search(r"Exchange hashpartitioning\(attribute[^\n]*customer_id", plan)
    assert re.search(
        r"Exchange hashpartitioning\(customer_id[^\n]*\n[^\n]*HashAggregate", plan
    )


def test_rank_filters_apply_before_shuffle(spark, awkward_shop):
    latest_df = get_latest_changes(
        open_tables(spark, awkward_shop)["fact_changes"], "fact_id"
    )
    for df in (latest_df, analysis.top_products_by_category(spark, awkward_shop)):
        assert re.search("WindowGroupLimit.*Partial", get_physical_plan(df))


def test_sampling_filters_before_shuffling_full_rows(spark, awkward_shop, monkeypatch):
    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    estimates.stratified_fact_sample(spark, awkward_shop)
    full_row_shuffles = re.findall(
        r"Exchange \w+\([^\n]*return_rate.*?FileScan", "".join(plans), re.S
    )
    assert full_row_shuffles and all(
        "BroadcastHashJoin" in subplan for subplan in full_row_shuffles
    )


def test_large_orphan_key_set_does_not_disable_other_broadcast_joins(
    spark, awkward_shop
):
    tables = dict(open_tables(spark, awkward_shop))
    orphans_df = spark.range(50_000).selectExpr(
        "id AS fact_id", "xxhash64(id) AS customer_id"
    )
    tables["fact_sales"] = tables["fact_sales"].unionByName(
        orphans_df, allowMissingColumns=True
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        plan = get_physical_plan(with_rule_violations(tables))
    assert plan.count("BroadcastHashJoin") == 6
