"""Test that approximate jobs stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from tests.support.compare import assert_same_rows, query, collect_rows
from tillstar import estimates
from tillstar.sources import open_tables


@pytest.fixture(params=["sample_shop", "awkward_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows, num_key_columns: int) -> dict:
    return {row[:num_key_columns]: row[num_key_columns:] for row in collect_rows(rows)}


def test_approx_customer_share_is_within_tolerance(spark, shop):
    exact_sql = """
        SELECT attribute, label, 100 * count(DISTINCT [customer_id]) / (FROM customer_base)
        FROM profiled_purchases
        UNPIVOT INCLUDE NULLS (
            label FOR attribute IN (education, employment_status, gender, age_group)
        )
        GROUP BY attribute, label
    """
    assert index_by_key(estimates.approx_customer_share(spark, shop), 2) == {
        key: pytest.approx(share, rel=0.05)
        for key, share in index_by_key(query(shop, exact_sql), 2).items()
    }


def test_approx_hot_keys_match_exact_counts(spark, shop):
    exact_sql = """
        SELECT dimension[5:] || '_id', member_id, count(*) FROM fact_keys GROUP BY ALL
        HAVING 100 * count(*) >= (SELECT count(*) FROM fact_sales)
    """
    assert_same_rows(estimates.approx_hot_keys(spark, shop), query(shop, exact_sql))


def test_sample_is_subset_of_source_with_exact_stratum_sizes(spark, shop):
    sample_df = estimates.stratified_fact_sample(spark, shop)
    unmatched_rows_sql = "SELECT * EXCLUDE weight FROM drawn EXCEPT ALL FROM fact_sales"
    assert not query(shop, unmatched_rows_sql, drawn=sample_df)
    sample_size_expr = "least(count(*), greatest(30, (count(*) + 99) // 100))"
    assert_same_rows(
        query(
            shop,
            "SELECT demo_id, count(*), sum(weight) FROM drawn GROUP BY ALL",
            drawn=sample_df,
        ),
        query(
            shop,
            f"SELECT demo_id, {sample_size_expr}, count(*)::DOUBLE FROM fact_sales GROUP BY ALL",
        ),
    )


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_shop):
    facts_df = open_tables(spark, awkward_shop)["fact_sales"]

    def collect_sample(df, seed: int) -> list:
        sample_df = estimates.stratified_fact_sample(
            spark, {"fact_sales": df}, seed=seed
        )
        return sorted(collect_rows(sample_df), key=repr)

    assert (
        collect_sample(facts_df.repartition(5), seed=1)
        == collect_sample(facts_df, seed=1)
        != collect_sample(facts_df, seed=2)
    )


def test_duplicate_rows_are_sampled_independently(spark):
    facts_df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS fact_id", "1 AS demo_id"
    )
    sample_df = estimates.stratified_fact_sample(spark, {"fact_sales": facts_df})
    assert sample_df.count() == 600
    assert sample_df.where("fact_id = -1").count() == pytest.approx(200, abs=45)
