"""Tests for model accuracy on held-out data and for data leakage."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from covermart import Book
from covermart.definitions import get_definition
from covermart.models import (
    clusters,
    forecast,
    lapse,
    lifetime_value,
    recommendations,
    uplift,
)
from covermart.models.upsell import upsell_premium_model, upsell_propensity
from covermart.plans.purchases import build_purchases
from covermart.rules import CLOSING_DATE
from tests.support import make_purchase_tables, rows_of, run_sql, write_book


@pytest.fixture(params=["sample_dir", "large_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def run_definition_as_pandas(folder, name):
    return run_sql(folder, get_definition(name)).to_pandas()


def test_propensity_auc_and_calibration_on_holdout(spark, folder):
    scored = upsell_propensity(spark, folder).toPandas()
    starts = run_definition_as_pandas(folder, "buyer_starts")
    assert sorted(scored.cli_num) == sorted(
        starts.cli_num[starts.start_date >= date(2022, 7, 1)]
    )
    assert (scored.converted.isna() == (scored.start_date > date(2023, 7, 4))).all()
    labeled = scored.dropna().merge(starts, on="cli_num")
    converted = labeled.days_to_upsell <= 180
    assert (labeled.converted == converted).all()
    assert roc_auc(labeled.propensity, converted) > 0.65
    assert labeled.propensity.mean() == pytest.approx(converted.mean(), abs=0.05)


def test_premium_model_beats_geometric_mean_baseline(spark, folder):
    starts = run_definition_as_pandas(folder, "buyer_starts")
    train = starts[(starts.start_date < date(2022, 7, 1)) & (starts.upsell_premium > 0)]
    scored = upsell_premium_model(spark, folder).toPandas().dropna()
    log_actual = np.log(scored.actual_premium.astype(float))
    baseline_mse = (
        (log_actual - np.log(train.upsell_premium.astype(float)).mean()) ** 2
    ).mean()
    assert (
        (log_actual - np.log(scored.predicted_premium)) ** 2
    ).mean() < 0.95 * baseline_mse


@pytest.mark.parametrize("query", [upsell_propensity, upsell_premium_model])
def test_future_purchases_do_not_leak_into_scores(spark, tmp_path, query):
    history = [(f"C{n}", "BIC01", "2021-05-01", 100 + n) for n in range(20)]
    history += [(f"C{n}", "UL001", "2021-06-01", 1000 * n) for n in range(12, 20)]
    history += [("NEW", "BIC01", "2022-08-01", None)]
    scores = []
    for name, future in {
        "without": [],
        "with": [("NEW", "UL001", "2022-08-02", 9000)],
    }.items():
        source_dir = write_book(
            tmp_path / name, **make_purchase_tables(history + future)
        )
        (row,) = query(spark, source_dir).collect()
        scores.append(row[-1])
    assert scores[0] == pytest.approx(scores[1])


@pytest.fixture(scope="module")
def single_example_dir(tmp_path_factory):
    purchases = [("C1", "BIC01", "2021-05-01"), ("C1", "UL001", "2021-06-01")]
    purchases += [("C2", "FDB01", "2023-09-30"), ("C3", "TM001", "2020-01-01")]
    return write_book(
        tmp_path_factory.mktemp("single"), **make_purchase_tables(purchases)
    )


@pytest.mark.parametrize(
    "query",
    [
        upsell_propensity,
        upsell_premium_model,
        lapse.lapse_risk,
        recommendations.next_plan_recommendations,
        clusters.customer_clusters,
        forecast.digital_sales_forecast,
        lifetime_value.partner_customer_value,
    ],
)
@pytest.mark.parametrize("sources", ["odd_dir", "single_example_dir"])
def test_scores_are_finite_on_edge_case_or_minimal_data(spark, request, sources, query):
    scores = query(spark, request.getfixturevalue(sources)).toPandas().iloc[:, -1]
    assert len(scores) and np.isfinite(scores).all()


def test_lapse_risk_out_of_fold_auc_and_calibration(spark, folder):
    scored = lapse.lapse_risk(spark, folder).toPandas()
    assert scored.pol_num.is_unique
    assert roc_auc(scored.risk, scored.has_ended) > 0.64
    assert scored.risk.mean() == pytest.approx(scored.has_ended.mean(), abs=0.01)


def test_policy_status_does_not_leak_into_its_own_risk_score(make_book):
    policies = make_purchase_tables([("C1", "UL001", "2020-01-01")] * 30)["policies"]
    risks = []
    for status in "1B":
        policies[0]["pol_stat_cd"] = status
        scores_df = lapse.score_lapse_risk(
            make_book(policies=policies).policies, CLOSING_DATE
        )
        risks.append(rows_of(scores_df)[0][-1])
    assert risks[0] == pytest.approx(risks[1])


def test_recommendations_beat_popularity_baseline(spark, folder):
    history = run_definition_as_pandas(folder, "purchase_history")
    is_train = history.issue_date < recommendations.TRAINING_CUTOFF
    owned = history[is_train].groupby("cli_num").plan_code.agg(set).to_dict()
    holdout = history[~is_train].groupby("cli_num").plan_code.agg(set).to_dict()
    buyer_counts = (
        history[is_train & ~history.is_digital].groupby("plan_code").cli_num.nunique()
    )
    best_sellers = list(buyer_counts.sort_values(ascending=False, kind="stable").index)

    offers = {client: [] for client in owned}
    recommendations_df = recommendations.next_plan_recommendations(spark, folder)
    for client, rank, plan, score in rows_of(recommendations_df):
        offers[client].append((plan, score))
        assert rank == len(offers[client]) and score <= offers[client][0][1]
        assert plan in best_sellers and plan not in owned[client]
    assert all(len(dict(ranked)) == 3 for ranked in offers.values())

    returning_clients = owned.keys() & holdout.keys()
    hits = sum(
        bool(holdout[client] & dict(offers[client]).keys())
        for client in returning_clients
    )
    baseline_hits = sum(
        bool(
            holdout[client]
            & set([plan for plan in best_sellers if plan not in owned[client]][:3])
        )
        for client in returning_clients
    )
    assert hits > 1.2 * baseline_hits


def test_clusters_are_compact(spark, folder):
    clients = clusters.customer_clusters(spark, folder).toPandas()
    features = np.column_stack(
        [
            np.log(clients.purchases),
            np.log1p(clients.premium.astype(float).clip(lower=0)),
            np.log1p(clients.recency_days),
            clients.digital_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clients.cluster_id) == set(range(5))
    centroids = np.array(
        [features[clients.cluster_id == n].mean(axis=0) for n in range(5)]
    )
    distances = ((features[:, None, :] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clients.cluster_id).mean() > 0.97
    assert ((features - centroids[clients.cluster_id]) ** 2).sum() < 0.4 * (
        features**2
    ).sum()


def test_forecast_beats_trailing_mean_baseline(spark, large_dir):
    history = run_definition_as_pandas(large_dir, "purchase_history")
    start = forecast.FORECAST_FROM
    recent = history[
        history.issue_date.between(start - timedelta(91), start - timedelta(1))
    ]
    daily_mean = recent.groupby("plan_code").pol_num.nunique() / 91
    forecasts = forecast.digital_sales_forecast(spark, large_dir).toPandas()
    assert len(forecasts) == 6 * 92
    actual_sales = history[
        history.is_digital & history.issue_date.between(start, CLOSING_DATE)
    ]
    assert forecasts.actual_policies.sum() == actual_sales.pol_num.nunique()
    baseline_sse = (
        (forecasts.actual_policies - forecasts.plan_code.map(daily_mean)) ** 2
    ).sum()
    assert (
        (forecasts.actual_policies - forecasts.forecast_policies) ** 2
    ).sum() < 0.5 * baseline_sse


def test_forecast_ignores_sales_in_forecast_horizon(spark, sample_dir):
    book = Book.from_folder(spark, sample_dir)
    start = forecast.FORECAST_FROM
    full_df, train_only_df = (
        forecast.forecast_sales(build_purchases(book, cutoff), start, CLOSING_DATE)
        for cutoff in (None, start - timedelta(1))
    )
    assert [row[-1] for row in rows_of(full_df)] == pytest.approx(
        [r[-1] for r in rows_of(train_only_df)]
    )


def test_uplift_recovers_simulated_effect_despite_confounder(spark, make_book):
    """Age raises both digital purchase probability and spend; the true treatment effect is 500."""
    rng = random.Random(3)
    purchases = []
    customers = []
    for i in range(300):
        client, is_older = f"C{i}", i % 2 == 0
        customers.append({"cli_num": client, "cur_age": 55 if is_older else None})
        for step in range(-3, 16):
            day = date(2021, 1, 1) + timedelta(60 * step)
            purchases.append((client, "UL001", day, 1000 if is_older else 100))
        if rng.random() < (0.7 if is_older else 0.2):
            start = date(2021, 1, 1) + timedelta(rng.randrange(500))
            purchases += [
                (client, "BIC01", start),
                (client, "TM001", start + timedelta(9), 500),
            ]
    book = make_book(customers=customers, **make_purchase_tables(purchases))
    result_df = uplift.estimate_matched_uplift(
        uplift.build_study_population(book, date(2022, 12, 31))
    )
    (overall,) = result_df.where("plan_code = 'all' AND segment = 'all'").collect()
    assert overall.matched_buyers == overall.buyers > 100
    assert overall.uplift == pytest.approx(500)


def test_uplift_finds_no_spurious_effect_when_clients_join_over_time(make_book):
    """Digital and non-digital purchases are independent, and only buyers appear in the data."""
    rng = random.Random(4)
    purchases = [
        (f"C{i}", plan, date(2020, 1, 1) + timedelta(rng.randrange(1461)), 1000)
        for i in range(5000)
        for plan in ("BIC01", "UL001", "UL001", "UL001", "UL001")
        if rng.random() < 0.3
    ]
    customers = [{"cli_num": client} for client in {client for client, *_ in purchases}]
    book = make_book(customers=customers, **make_purchase_tables(purchases))
    result_df = uplift.estimate_matched_uplift(
        uplift.build_study_population(book, CLOSING_DATE)
    )
    overall, new, returning = (
        result_df.where("plan_code = 'all'").orderBy("segment").collect()
    )
    assert overall.ci_low < 0 < overall.ci_high < 80
    assert overall.matched_buyers == returning.matched_buyers > 400
    assert (new.matched_buyers, new.uplift) == (0, None)
    assert new.buyers > 400 and new.observed_premium > 0


def test_forecast_uses_multi_year_sales_history(make_book):
    start = forecast.FORECAST_FROM
    steady_sales = [("C1", "BIC01", start - timedelta(days)) for days in range(1, 1100)]
    old_sales = [("C1", "BIC01", start - timedelta(days)) for days in range(900, 1040)]

    def forecast_total_sales(purchases):
        sales_df = build_purchases(make_book(**make_purchase_tables(purchases)))
        return sum(
            row[-1]
            for row in rows_of(forecast.forecast_sales(sales_df, start, CLOSING_DATE))
        )

    assert forecast_total_sales(steady_sales) == pytest.approx(92, rel=0.01)
    assert forecast_total_sales(steady_sales + old_sales) < 85


def test_uplift_counts_all_buyers_with_complete_outcome_window(spark, any_dir):
    result_df = uplift.digital_sale_uplift(spark, any_dir).where("segment = 'all'")
    starts = run_definition_as_pandas(any_dir, "buyer_starts")
    eligible = starts[starts.start_date <= date(2023, 7, 4)]
    expected = {**eligible.plan_code.value_counts(), "all": len(eligible)}
    assert dict(rows_of(result_df, "plan_code", "buyers")) == expected


def test_projected_nbv_matches_next_year_realized_nbv(spark, large_dir):
    book = Book.from_folder(spark, large_dir)
    assumptions = lifetime_value.Assumptions(
        horizon_days=365, discount_rate=0, attrition_rate=0
    )
    prior = lifetime_value.compute_lifetime_values(
        book, date(2022, 12, 31), assumptions
    ).toPandas()
    current = lifetime_value.compute_lifetime_values(book, CLOSING_DATE).toPandas()
    assert current.cli_num.is_unique
    actual_nbv = (
        current.realized_nbv[current.cli_num.isin(prior.cli_num)].sum()
        - prior.realized_nbv.sum()
    )
    assert prior.projected_nbv.sum() == pytest.approx(float(actual_nbv), rel=0.2)
