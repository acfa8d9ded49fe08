"""Tests for Markov attribution and bootstrap intervals against reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from covermart.definitions import get_definition, inline_dependencies
from covermart.plans.purchases import build_purchases
from covermart.upsell.bootstrap import bootstrap_means, upsell_value_bootstrap
from covermart.upsell.markov import compute_removal_effects, upsell_markov_attribution
from tests.support import make_purchase_tables, rows_of, run_sql


def reference_transition_counts(folder):
    upsells = run_sql(folder, get_definition("upsell_single_touch"))
    conversion_dates = dict(reversed(rows_of(upsells, "cli_num", "issue_date")))
    digital_purchases = run_sql(
        folder, inline_dependencies("SELECT * FROM purchase_history WHERE is_digital")
    )
    paths = defaultdict(list)
    for client, issue_date, _, plan in rows_of(
        digital_purchases, "cli_num", "issue_date", "pol_num", "plan_code"
    ):
        if client not in conversion_dates or issue_date < conversion_dates[client]:
            paths[client].append(plan)
    return Counter(
        transition
        for client, plans in paths.items()
        for transition in pairwise(
            ["start", *plans, "converted" if client in conversion_dates else "lost"]
        )
    )


def reference_conversion_probability(transitions, removed_state=None):
    outgoing_counts = Counter(source for source, _ in transitions.elements())
    probabilities = Counter()
    for _ in range(3000):
        updated = Counter(converted=1.0)
        for (source, target), count in transitions.items():
            if source != removed_state:
                updated[source] += (
                    count / outgoing_counts[source] * probabilities[target]
                )
        probabilities = updated
    return probabilities["start"]


def test_markov_attribution_matches_iterative_reference(spark, any_dir):
    transitions = reference_transition_counts(any_dir)
    result = upsell_markov_attribution(spark, any_dir).collect()
    assert {row.plan_code for row in result} == {
        source for source, _ in transitions
    } - {"start"}
    for row in result:
        assert row.conversion == pytest.approx(
            reference_conversion_probability(transitions)
        )
        assert row.conversion_without == pytest.approx(
            reference_conversion_probability(transitions, row.plan_code)
        )
        assert row.removal_effect == pytest.approx(
            1 - row.conversion_without / row.conversion
        )
    assert sum(row.credit_share for row in result) == pytest.approx(1)


def test_removal_effects_are_null_without_conversions(make_book):
    same_day_purchases = [("C1", "FDB01", "2023-01-01"), ("C1", "UL001", "2023-01-01")]
    effects_df = compute_removal_effects(
        build_purchases(make_book(**make_purchase_tables(same_day_purchases)))
    )
    assert rows_of(effects_df) == [("FDB01", 0.0, 0.0, None, None)]


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir", "odd_dir"])
def test_bootstrap_interval_matches_client_level_resampling(spark, request, folder):
    folder = request.getfixturevalue(folder)
    mature_buyers_sql = inline_dependencies(
        "SELECT * FROM buyer_starts WHERE start_date <= DATE '2023-07-04'"
    )
    premiums = defaultdict(list)
    for plan, premium in rows_of(
        run_sql(folder, mature_buyers_sql), "plan_code", "upsell_premium"
    ):
        premiums[plan].append(float(premium))

    result = upsell_value_bootstrap(spark, folder).collect()
    assert {row.plan_code for row in result} == premiums.keys()
    for plan, buyer_count, mean, ci_lower, ci_upper in result:
        assert (buyer_count, mean) == (
            len(premiums[plan]),
            pytest.approx(np.mean(premiums[plan])),
        )
        assert min(premiums[plan]) <= ci_lower <= ci_upper <= max(premiums[plan])
        if buyer_count >= 100:
            means = (
                np.random.default_rng(0)
                .choice(premiums[plan], (5000, buyer_count))
                .mean(axis=1)
            )
            assert 0.005 < (means < ci_lower).mean() < 0.06
            assert 0.94 < (means < ci_upper).mean() < 0.995


def test_bootstrap_does_not_depend_on_partitioning(spark):
    values_df = spark.range(500).selectExpr(
        "'BIC01' AS plan_code", "id AS cli_num", "decimal(id * id) AS value"
    )
    assert rows_of(bootstrap_means(values_df)) == rows_of(
        bootstrap_means(values_df.repartition(5))
    )
