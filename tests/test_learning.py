"""Tests for the ML jobs: holdout accuracy, label leakage and edge-case input."""

import math
from decimal import Decimal
from statistics import mean, median

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from keyloom.plans import learning
from keyloom.plans.inputs import read_customers
from keyloom.sales import matching
from keyloom.sales.model import PAIR_LABELS
from keyloom.sources.tables import read_table
from tests.datasets import card, sale
from tests.support import to_multiset, by_first, run_sql

UNAMBIGUOUS_CUSTOMER_PAIRS_SQL = """
WITH clear AS (SELECT customer_id FROM (SELECT DISTINCT * FROM customer_orig) GROUP BY ALL HAVING count(*) = 1)
SELECT pair_id, CASE WHEN same_person IS NULL THEN 'open' WHEN pair_id % 5 = 0 THEN 'test' ELSE 'train' END, same_person
FROM customer_pair_reviews WHERE customer_id_a IN (FROM clear) AND customer_id_b IN (FROM clear)"""


@pytest.fixture(scope="module")
def trained(spark, larger_sample_dir, tmp_path_factory):
    model_path = str(tmp_path_factory.mktemp("matcher") / "model")
    return model_path, by_first(
        learning.predict_customer_matches(spark, larger_sample_dir, model_path)
    )


def test_match_predictions_meet_f1_threshold_on_holdout(trained, larger_sample_dir):
    _, scored = trained
    _, pairs = run_sql(larger_sample_dir, UNAMBIGUOUS_CUSTOMER_PAIRS_SQL)
    assert {pair_id: role for pair_id, (role, _, _) in scored.items()} == {
        pair_id: role for pair_id, role, _ in pairs
    }
    confusion = to_multiset(
        (scored[pair_id][2], label) for pair_id, role, label in pairs if role == "test"
    )
    true_positives = confusion[True, True]
    errors = confusion[True, False] + confusion[False, True]
    assert 2 * true_positives / (2 * true_positives + errors) >= 0.9


def test_saved_model_scores_pairs_symmetrically(spark, trained, larger_sample_dir):
    model_path, scored = trained
    swapped_df = read_table(spark, larger_sample_dir, PAIR_LABELS).toDF(
        "pair_id", "customer_id_b", "customer_id_a", "x"
    )
    features_df = matching.build_pair_features(
        swapped_df, read_customers(spark, larger_sample_dir)
    )
    rescored_df = matching.score_pairs(PipelineModel.load(model_path), features_df)
    assert by_first(rescored_df.select("pair_id", "score")) == {
        pair_id: score for pair_id, (_, score, _) in scored.items()
    }


def test_holdout_labels_do_not_leak_into_training(
    spark, trained, larger_sample_dir, data_dir_of
):
    tables = {
        name: pq.read_table(f"{larger_sample_dir}/{name}.parquet").to_pylist()
        for name in ("customer_orig", "customer_pair_reviews")
    }
    for pair in tables["customer_pair_reviews"]:
        if pair["pair_id"] % 5 == 0 and pair["same_person"] is not None:
            pair["same_person"] = not pair["same_person"]
    scores = by_first(
        learning.predict_customer_matches(spark, data_dir_of(**tables)).select(
            "pair_id", "score"
        )
    )
    assert scores == pytest.approx(
        {pair_id: score for pair_id, (_, score, _) in trained[1].items()}, abs=1e-6
    )


def test_scores_every_unambiguous_pair_in_messy_data(spark, messy_dir, like_a_cluster):
    scored = learning.predict_customer_matches(spark, messy_dir).collect()
    assert to_multiset(row[:2] for row in scored) == to_multiset(
        row[:2] for row in run_sql(messy_dir, UNAMBIGUOUS_CUSTOMER_PAIRS_SQL)[1]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )


def test_scores_pairs_without_any_labels(spark, data_dir_of):
    customers = [card(1), card(2), {"customer_id": 3}]
    pairs = [{"pair_id": n, "customer_id_a": 1, "customer_id_b": n} for n in (2, 3)]
    scored_df = learning.predict_customer_matches(
        spark, data_dir_of(customer_orig=customers, customer_pair_reviews=pairs)
    )
    assert by_first(scored_df.select("pair_id", "predicted")) == {2: True, 3: False}


def test_industry_predictions_are_accurate_on_holdout(spark, larger_sample_dir):
    holdout_rows = (
        learning.predict_missing_industry(spark, larger_sample_dir)
        .where("role = 'test'")
        .collect()
    )
    assert len(holdout_rows) >= 500
    assert (
        mean(
            row.predicted_industry == row.job_industry_category for row in holdout_rows
        )
        >= 0.55
    )


def test_industry_uses_most_predictive_token_or_majority_class(spark, data_dir_of):
    train_rows = [(n, "Senior Baker", "Food") for n in (1, 2, 3, 4, None)]
    train_rows += [(n, "Senior Nurse", "Care") for n in (6, 7, 8)]
    inference_rows = [
        (10, "Pilot", "Air"),
        (11, "NURSE, senior", " N/A"),
        (12, None, None),
        (13, "", " "),
    ]
    customers = [
        card(n, job_title=title, job_industry_category=industry)
        for n, title, industry in train_rows + inference_rows + inference_rows
    ]
    predictions_df = learning.predict_missing_industry(
        spark, data_dir_of(customer_orig=customers)
    ).where("customer_id >= 10")
    assert by_first(predictions_df.drop("job_industry_category")) == {
        10: ("test", "Food"),
        11: ("open", "Care"),
        12: ("open", "Food"),
        13: ("open", "Food"),
    }


def test_cost_predictions_are_accurate_on_holdout(spark, larger_sample_dir):
    holdout_df = learning.predict_missing_cost(spark, larger_sample_dir).where(
        "role = 'test' AND standard_cost > 0"
    )
    relative_errors = [
        abs(row.predicted_cost / float(row.standard_cost) - 1)
        for row in holdout_df.collect()
    ]
    assert len(relative_errors) >= 1000 and median(relative_errors) <= 0.1


def test_cost_uses_product_variant_or_falls_back_to_margin(spark, data_dir_of):
    sales = [
        *[sale(n) for n in (1, 2, 3)],
        sale(5, standard_cost=Decimal(9999), list_price=Decimal(10_000)),
        sale(
            6, standard_cost=None, list_price=Decimal(50), product_id=None, brand=None
        ),
        sale(7, list_price=Decimal(0)),
    ]
    predictions_df = learning.predict_missing_cost(
        spark, data_dir_of(transaction_orig=sales)
    ).where("transaction_id > 3")
    assert by_first(
        predictions_df.select("transaction_id", "predicted_cost")
    ) == pytest.approx({5: 60, 6: 30})


def test_predicts_every_eligible_row_in_messy_data(spark, messy_dir, like_a_cluster):
    costs = learning.predict_missing_cost(spark, messy_dir).collect()
    priced_sales_sql = "SELECT transaction_id, list_price, standard_cost FROM transaction_orig WHERE list_price > 0"
    assert to_multiset(row[:3] for row in costs) == to_multiset(
        run_sql(messy_dir, priced_sales_sql)[1]
    )
    assert all(0 <= row.predicted_cost < math.inf for row in costs)

    industries = learning.predict_missing_industry(spark, messy_dir).collect()
    distinct_customers_sql = "SELECT customer_id, job_industry_category FROM (SELECT DISTINCT * FROM customer_orig)"
    assert to_multiset(row[:2] for row in industries) == to_multiset(
        run_sql(messy_dir, distinct_customers_sql)[1]
    )
    assert {row.predicted_industry for row in industries} <= {"Food", "Care"}


def test_predictions_are_null_without_training_data(spark, data_dir_of):
    data_dir = data_dir_of(transaction_orig=[sale(5)], customer_orig=[card(5)])
    assert [
        row.predicted_cost
        for row in learning.predict_missing_cost(spark, data_dir).collect()
    ] == [None]
    assert [
        row.predicted_industry
        for row in learning.predict_missing_industry(spark, data_dir).collect()
    ] == [None]
