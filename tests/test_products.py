"""Test that product pairs and ranks stay exact and efficient when bulk buyers skew the data."""

from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    query,
    collect_rows,
)
from tests.support.tables import create_table_df, make_records, write_source_tables
from tillstar import products
from tillstar.operators.reshape import union_all
from tillstar.plans.history import build_purchase_sequences

CATALOGUE_SIZE = 60_000


def create_purchases(spark, customers_expr: str, product_count: int):
    """Create same-day purchases of the first ``product_count`` products.

    ``customers_expr`` is a SQL array of customer IDs and may reference the product as ``id``.
    """
    return spark.range(product_count).selectExpr(
        "id AS fact_id",
        "id AS product_id",
        "1 AS date_id",
        f"explode({customers_expr}) AS customer_id",
    )


@pytest.mark.parametrize("bulk_size", [0, 2])
def test_basket_counts_are_independent_of_bulk_threshold(spark, sample_shop, bulk_size):
    assert_matches_reference_sql(
        products.products_bought_together, spark, sample_shop, bulk_size=bulk_size
    )


def test_full_catalogue_baskets_avoid_pair_explosion(spark):
    """Expanding the two large baskets would generate 3.6 billion pairs."""
    tables = {
        "fact_sales": create_purchases(spark, "array(1, 2)", CATALOGUE_SIZE).union(
            create_purchases(spark, "array(3)", 2)
        ),
        "dim_date": create_table_df(
            spark, "dim_date", [{"date_id": 1, "full_date": date(2024, 1, 1)}]
        ),
    }
    tables["fact_sales"] = tables["fact_sales"].union(
        create_purchases(spark, "array(id + 10)", CATALOGUE_SIZE)
    )
    lift = 3 * (CATALOGUE_SIZE + 3) / (4 * 4)
    assert_same_rows(
        products.products_bought_together(spark, tables), [(0, 1, 3, 3, lift)]
    )


def test_full_catalogue_buyer_is_counted_without_pair_explosion(spark):
    """Products 0 and 1 reach the threshold only if the full-catalogue buyer is counted."""
    buyers_expr = (
        "array(-1, 4 * id, 4 * id + 1, 4 * id + 2, IF(id < 2, -2, 4 * id + 3))"
    )
    facts_df = create_purchases(spark, buyers_expr, CATALOGUE_SIZE)
    assert collect_rows(products.similar_products(spark, {"fact_sales": facts_df})) == [
        (0, 1, 2, 0.25)
    ]


def test_three_full_catalogue_buyers_avoid_pair_explosion(spark):
    """Each product has nine buyers. All share three, and only products 0 and 1 share a fourth."""
    exclusive_buyers = ", ".join(f"6 * id + {offset}" for offset in range(5))
    facts_df = create_purchases(
        spark,
        f"array(-1, -2, -3, {exclusive_buyers}, IF(id < 2, -4, 6 * id + 5))",
        CATALOGUE_SIZE,
    )
    assert collect_rows(products.similar_products(spark, {"fact_sales": facts_df})) == [
        (0, 1, 4, 4 / 14)
    ]


def test_bulk_pairs_are_generated_only_for_products_sharing_three_baskets(spark):
    """Two customers buy the catalogue over many days; a lower-volume one buys it in one basket."""
    day_exprs = {1: "product_id % 250", 2: "product_id DIV 250", 3: "0"}
    purchase_dfs = [
        create_purchases(spark, f"array({customer})", CATALOGUE_SIZE).selectExpr(
            "*", f"{day_expr} AS day"
        )
        for customer, day_expr in day_exprs.items()
    ]
    # Add baskets of other products so that the first two customers have the highest volume.
    for customer in (1, 2):
        extra_df = create_purchases(
            spark, f"array({customer})", CATALOGUE_SIZE + 2
        ).selectExpr("*", "999 AS day")
        purchase_dfs.append(
            extra_df.withColumn("product_id", extra_df.product_id + 10**6 * customer)
        )
    copurchase_df = create_purchases(spark, "array(1, 2, 3)", 1).selectExpr(
        "*", "0 AS day"
    )
    facts_df = union_all(
        [
            *purchase_dfs,
            copurchase_df.withColumn("product_id", copurchase_df.product_id - 1),
        ]
    )
    tables = {
        "fact_sales": facts_df.withColumn("date_id", facts_df.day).drop("day"),
        "dim_date": spark.range(1000).selectExpr(
            "id date_id", "date_from_unix_date(id) full_date"
        ),
    }
    assert collect_rows(
        products.products_bought_together(spark, tables).drop("lift")
    ) == [(-1, 0, 3, 3)]


@pytest.mark.parametrize("name", ["similar_products", "products_bought_together"])
def test_pairs_match_reference_with_many_bulk_buyers(spark, tmp_path, name):
    rng = Random(0)
    facts = [
        (0, customer, product, rng.randrange(1 + customer % 3))
        for customer, product_count in enumerate(
            [200, 150, 150, 90, 60, 60, 40, 30, 20, *[6] * 120]
        )
        for product in rng.sample(range(200), product_count)
    ]
    shop = write_source_tables(
        tmp_path,
        fact_sales=make_records("fact_id customer_id product_id date_id", *facts),
        dim_date=make_records(
            "date_id full_date", *[(n, date(2024, 1, n + 1)) for n in range(3)]
        ),
    )
    assert_matches_reference_sql(getattr(products, name), spark, shop)


def test_product_rank_matches_exact_solution(spark, awkward_shop):
    ids = [
        key
        for (key,) in query(
            awkward_shop, "SELECT DISTINCT product_id FROM purchase_steps"
        )
    ]
    transitions_sql = "SELECT previous_id, product_id FROM purchase_steps WHERE previous_id <> product_id"
    weights = np.zeros((len(ids), len(ids)), dtype=int)
    for source, target in query(awkward_shop, transitions_sql):
        weights[ids.index(target), ids.index(source)] += 1
    incoming_weights = weights.sum(axis=1)
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(ids)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, [0.15 / len(ids)] * len(ids))

    actual = {
        key: rest
        for key, *rest in collect_rows(products.product_rank(spark, awkward_shop))
    }
    assert actual == {
        key: [weight, pytest.approx(score, rel=1e-3)]
        for key, weight, score in zip(ids, incoming_weights, scores)
    }


def test_long_purchase_history_is_sequenced_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr("tillstar.operators.ordering.ROWS_PER_SLICE", 50, raising=False)
    sequences_df = build_purchase_sequences(
        create_purchases(spark, "array(1, 1, 2)", 510)
    )
    assert_same_rows(
        sequences_df.select("customer_id", "product_id", "previous_product_id"),
        [
            (customer, key, key - 1 if key else None)
            for customer in (1, 2)
            for key in range(510)
        ],
    )
    partition_sizes_df = sequences_df.groupBy(F.spark_partition_id()).agg(
        F.count("previous_product_id")
    )
    assert max(size for _, size in partition_sizes_df.collect()) == 50
