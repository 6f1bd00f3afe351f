"""Evaluate models on held-out outcomes and check for target leakage."""

import re
from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.support.awkward import GUEST
from tests.support.compare import assert_same_rows, query, collect_rows, written_plans
from tests.support.tables import make_records, write_source_tables
from tillstar import models
from tillstar.models.segments import CENTROIDS_TABLE
from tillstar.plans.history import get_dated_purchases
from tillstar.sources import open_tables
from tillstar.warehouse import Warehouse

PURCHASE_HISTORY_SQL = """
    SELECT DISTINCT customer_id, product_id FROM dated_purchases
    WHERE day < '2024-07-01' AND customer_id IS NOT NULL AND product_id IS NOT NULL
"""


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def test_repurchase_model_predicts_without_target_leakage(spark, sample_shop):
    scored_df = models.repurchase_model(spark, sample_shop)
    outcomes_sql = """
        SELECT
            customer_id, count(DISTINCT day) FILTER (day < '2024-07-01') AS past_days,
            bool_or(day BETWEEN '2024-07-01' AND '2024-12-31')
        FROM dated_purchases WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING past_days > 0
    """
    assert_same_rows(scored_df.drop("probability"), query(sample_shop, outcomes_sql))
    pdf = scored_df.toPandas()
    assert area_under_roc(pdf.bought_again, pdf.probability) > 0.85
    assert pdf.probability.mean() == pytest.approx(pdf.bought_again.mean(), abs=0.08)

    tables = dict(open_tables(spark, sample_shop))
    tables["fact_sales"] = (
        get_dated_purchases(tables).where("day < '2024-07-01'").drop("day")
    )
    history_only_df = models.repurchase_model(spark, tables)
    assert_same_rows(
        history_only_df.drop("bought_again"), scored_df.drop("bought_again")
    )


def test_segments_are_compact_and_centroids_are_saved(spark, sample_shop, location):
    segments_df = models.customer_segments(spark, sample_shop, location)
    features_sql = """
        SELECT
            customer_id, count(*), avg(spend_per_txn),
            count(*) FILTER (discount_id IN (
                SELECT discount_id FROM dim_discount WHERE discount_used = 'Yes'
            )) / count(*)
        FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(spend_per_txn) > 0
    """
    assert_same_rows(segments_df.drop("segment"), query(sample_shop, features_sql))
    pdf = segments_df.toPandas()
    features = np.column_stack(
        [np.log(pdf.purchases), pdf.avg_spend, pdf.discount_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = (
        Warehouse(spark, location)[CENTROIDS_TABLE].orderBy("segment").toPandas()
    )
    distances = (
        (features[:, None] - centroids.filter(like="standard_").values) ** 2
    ).sum(axis=2)
    assert (
        centroids.customers.tolist() == np.bincount(pdf.segment, minlength=5).tolist()
    )
    assert (distances.argmin(axis=1) == pdf.segment).mean() > 0.95
    assert distances[pdf.index, pdf.segment].sum() < 0.5 * (features**2).sum()


def test_identical_customers_form_one_segment(spark, tmp_path):
    purchases = make_records(
        "fact_id customer_id spend_per_txn", (1, 1, 10), (2, 2, 10)
    )
    segments_df = models.customer_segments(
        spark, write_source_tables(tmp_path, fact_sales=purchases)
    )
    assert_same_rows(segments_df.select("customer_id", "segment"), [(1, 0), (2, 0)])


def test_recommendations_are_top_unpurchased_products_in_score_order(
    spark, awkward_shop
):
    history = query(awkward_shop, PURCHASE_HISTORY_SQL)
    catalogue = {product for _, product in history}
    recs = (
        models.product_recommendations(spark, awkward_shop)
        .toPandas()
        .sort_values("position")
    )
    assert set(recs.customer_id) <= {customer for customer, _ in history}
    for customer in {customer for customer, _ in history}:
        eligible = catalogue - {
            product for buyer, product in history if buyer == customer
        }
        customer_recs = recs[recs.customer_id == customer]
        assert customer_recs.position.tolist() == list(
            range(1, min(10, len(eligible)) + 1)
        )
        assert (
            customer_recs.product_id.is_unique
            and set(customer_recs.product_id) <= eligible
        )
        assert customer_recs.score.is_monotonic_decreasing


def test_recommendations_repartition_before_aggregating_scores(
    spark, awkward_shop, monkeypatch
):
    baseline_df = models.product_recommendations(spark, awkward_shop)
    monkeypatch.setattr(
        "tillstar.models.recommendations.EVIDENCE_PER_TASK", 20, raising=False
    )
    with written_plans() as plans:
        assert_same_rows(
            models.product_recommendations(spark, awkward_shop), baseline_df
        )
    aggregate_input_plan = (
        plans[-1].partition("Union")[0].rpartition("HashAggregate")[2]
    )
    (num_partitions,) = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", aggregate_input_plan
    )
    assert int(num_partitions) > baseline_df.count() / 20


def test_recommendations_outperform_popularity_baseline(spark, sample_shop):
    hits_sql = f"""
        WITH history AS ({PURCHASE_HISTORY_SQL}),
        best_sellers AS (
            FROM (SELECT DISTINCT customer_id FROM history)
            JOIN (SELECT product_id, count(*) AS buyers FROM history GROUP BY ALL) ON true
            ANTI JOIN history USING (customer_id, product_id)
            WINDOW best AS (PARTITION BY customer_id ORDER BY buyers DESC, product_id)
            QUALIFY row_number() OVER best <= 10
        ),
        later AS (FROM dated_purchases WHERE day >= '2024-07-01')
        SELECT
            (SELECT count(*) FROM recommended SEMI JOIN later USING (customer_id, product_id)),
            (SELECT count(*) FROM best_sellers SEMI JOIN later USING (customer_id, product_id))
    """
    recommended_df = models.product_recommendations(spark, sample_shop)
    ((model_hits, best_seller_hits),) = query(
        sample_shop, hits_sql, recommended=recommended_df
    )
    assert model_hits > 1.1 * best_seller_hits


def test_education_imputation_outperforms_majority_class_baseline(spark, sample_shop):
    rows = collect_rows(models.impute_education(spark, sample_shop))
    label_counts = Counter(label for _, label, _ in rows if label is not None)
    assert {predicted for _, _, predicted in rows} <= set(label_counts)
    num_correct = sum(label == predicted for _, label, predicted in rows)
    assert num_correct > max(label_counts.values()) + 0.05 * label_counts.total()


def test_education_imputation_reports_known_label_without_leakage(
    spark, awkward_shop, tmp_path
):
    education_mode_sql = """
        SELECT customer_id, first(education ORDER BY education IS NULL, n DESC, education) FROM (
            SELECT customer_id, education, count(*) AS n FROM profiled_purchases GROUP BY ALL
        ) WHERE customer_id IS NOT NULL GROUP BY customer_id
    """
    actual_df = models.impute_education(spark, awkward_shop).drop("predicted_education")
    assert_same_rows(actual_df, query(awkward_shop, education_mode_sql))

    two_customer_shop = write_source_tables(
        tmp_path,
        fact_sales=make_records(
            "fact_id customer_id socio_id", (1, GUEST, 1), (2, 2, 2)
        ),
        dim_socio=make_records("socio_id education", (1, "primary"), (2, "master")),
    )
    assert_same_rows(
        models.impute_education(spark, two_customer_shop),
        [(GUEST, "primary", "master"), (2, "master", "primary")],
    )


def test_uplift_recovers_true_effects_despite_confounding(spark, tmp_path):
    rng, purchases = Random(5), []
    for customer in range(200):
        high_propensity = customer % 4 < 2
        effect = -20 if customer % 2 else 0
        for _ in range(60):
            expensive = rng.random() < 0.5
            treated = rng.random() < 0.1 + 0.5 * expensive + 0.3 * high_propensity
            spend = (
                100
                + 200 * expensive
                + 50 * high_propensity
                + effect * treated
                + rng.gauss(0, 5)
            )
            purchases.append(
                (
                    len(purchases),
                    customer,
                    int(expensive),
                    int(treated),
                    round(spend, 2),
                )
            )
    purchases.append((len(purchases), 1000, 0, 0, 100))
    shop = write_source_tables(
        tmp_path,
        fact_sales=make_records(
            "fact_id customer_id product_id discount_id spend_per_txn", *purchases
        ),
        dim_product=make_records("product_id product_price", (0, 10), (1, 500)),
        dim_discount=make_records("discount_id discount_used", (0, "No"), (1, "Yes")),
    )
    pdf = models.discount_uplift(spark, shop).toPandas().set_index("customer_id")
    new_customer, pdf = pdf.loc[1000], pdf.drop(1000)
    true_effects = np.where(pdf.index % 2, -20, 0)
    assert pdf.naive_difference.mean() > 50
    assert (
        new_customer.uplift == new_customer.pooled_uplift == pytest.approx(-10, abs=1.5)
    )
    assert (pdf.uplift - true_effects).abs().mean() < 2.5
    assert ((pdf.uplift - true_effects).abs() < 2 * pdf.std_error).mean() > 0.85


def test_randomized_trial_recovers_effect_despite_unobserved_confounder(
    spark, tmp_path
):
    rng, sales = Random(6), []
    for sale_id in range(12_000):
        customer = sale_id % 100
        randomized = rng.random() < 0.5
        confounder = rng.random() < 0.5
        treated = rng.random() < 0.5 if randomized else confounder
        spend = 100 + 10 * confounder - 20 * (customer % 2) * treated
        sales.append((sale_id, customer, int(treated), spend, randomized))
    shop = write_source_tables(
        tmp_path,
        campaign_sales=make_records(
            "sale_id customer_id discount_id spend_per_txn randomized", *sales
        ),
        dim_discount=make_records("discount_id discount_used", (0, "No"), (1, "Yes")),
    )
    pdf = models.campaign_uplift(spark, shop, trial_only=True).toPandas()
    assert (pdf.uplift + 20 * (pdf.customer_id % 2)).abs().mean() < 1.5
