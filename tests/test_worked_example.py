"""Tests against a small synthetic book with hand-calculated expected results.

C1 held a policy, bought two digital policies in January 2023 and two more policies in spring, the
first of those jointly with C2. C2 and C3 each bought one digital policy. The report values all
policies at the default margin of 0.5, while the mart uses margins lagged by two quarters.
"""

from datetime import date

import pytest

from covermart import Book
from covermart.models.lifetime_value import (
    Assumptions,
    compute_lifetime_values,
    average_values_by_partner,
)
from covermart.queries import discover_queries
from covermart.rules import MARGIN_COLUMNS
from tests.support import make_link, make_policy, rows_of, write_book

JANUARY, MARCH, APRIL, MAY = (
    date(2023, m, d) for m, d in ((1, 31), (3, 31), (4, 30), (5, 31))
)

# Query name -> (filter condition, columns to compare, expected rows).
EXPECTED = {
    "digital_buyer_lifetime_value": (
        "true",
        "cli_num realized_nbv",
        [("C1", 50 + 30 + 250 + 250), ("C2", 20 + 250), ("C3", 10)],
    ),
    "campaign_day_quality": (
        "true",
        "on_campaign_day buyers buyers_per_day held_rate upsell_rate upsell_premium_per_buyer",
        [(False, 2, 2, 0.5, 0.5, 500), (True, 1, 1, 1, 1, 1500)],
    ),
    "feed_import_lag": (
        "true",
        "source feed_rows median_days max_days after_month_end",
        [("Shop", 2, 2, 3, 0), ("shop ", 1, 25, 25, 1)],
    ),
    "new_customer_audit": (
        "true",
        "start_month flagged_new with_earlier_policy confirmed_new",
        [(JANUARY, 3, 1, 2)],
    ),
    "vip_tier_migration": (
        "true",
        "tier_then tier_now buyers ape_then ape_now",
        [("5.Not VIP", "3.Gold", 1, 0, 70_000), ("5.Not VIP", "5.Not VIP", 2, 0, 0)],
    ),
    "mart_overcount_audit": (
        "true",
        "measure plain_sum counted_once",
        [
            ("ape_upsell", 4_000_000, 1_500_000),
            ("batch_trxn_amt", 380, 220),
            ("nbv", 100, 60),
            ("nbv_upsell", 900, 350),
        ],
    ),
    "dashboard_sales_cube": (
        "rollup_level = 7",
        "policies buyers upsells premium nbv ape_upsell nbv_upsell",
        [(4, 3, 2, 220, 60, 1_500_000, 350)],
    ),
    "dashboard_buyer_profile": (
        "dimension = 'agent_ind'",
        "segment buyers upsold_buyers",
        [("N", 2, 1), ("Y", 1, 1)],
    ),
    "upsell_product_flows": ("true", "pairs clients median_days", [(5, 2, 59)]),
    "mart_report_reconciliation": (
        "cli_num = 'C1'",
        "pol_num mart_rows report_rows mart_nbv report_nbv",
        [("P1", 2, 2, 40, 50), ("P2", 2, 2, None, 30)],
    ),
    "feed_policy_reconciliation": (
        "outcome != 'equal'",
        "pol_num difference outcome",
        [("P2", None, "no_feed"), ("P4", -10, "differs")],
    ),
    "margin_coverage_audit": (
        "no_quarter_rate > 0",
        "issue_month policies uncovered_premium",
        [(date(2020, 6, 30), 1, 200)],
    ),
    "rolling_digital_buyers": (
        "buyers_1d > 0",
        "first_time_buyers buyers_1d buyers_30d",
        [(0, 1, 3), (1, 1, 1), (2, 2, 3)],
    ),
    "margin_restatement": (
        "true",
        "plan_code issue_year booked_nbv restated_nbv",
        [("BIC01", 2023, 110, 88), ("UL001", 2020, 100, 60), ("UL001", 2023, 750, 450)],
    ),
    "nbv_quarter_bridge": (
        "true",
        "issue_qtr premium nbv nbv_change",
        [("2023 Q1", 1220, 288, None), ("2023 Q2", 500, 150, -138)],
    ),
    "agent_leaderboard": (
        "true",
        "agent_rank agt_code policies nbv",
        [(1, "A1", 3, 60), (2, "A2", 1, 0)],
    ),
    "agent_self_purchases": (
        "true",
        "agt_code own_policies colleague_policies own_premium",
        [("A1", 1, 0, 40), ("A2", 0, 1, 0)],
    ),
    "upsell_agent_handoff": (
        "true",
        "upsell_month handoff mean_days",
        [(MARCH, "elsewhere", 50), (MARCH, "same_agent", 40), (MAY, "elsewhere", 101)],
    ),
    "upsell_replacements": (
        "replaced_policies > 0",
        "cli_num upsell_pol_num replaced_premium net_premium",
        [("C1", "P6", 200, 300)],
    ),
    "policy_persistency": (
        "dimension = 'plan' AND due_13 > 0",
        "segment due_13 held_13 due_25 held_25",
        [("UL001", 1, 0, 1, 1)],
    ),
    "inforce_movement": (
        "opening != closing",
        "month_end started reinstated ended closing_premium",
        [
            (date(2020, 6, 30), 1, 0, 0, 200),
            (date(2021, 7, 31), 0, 0, 1, 0),
            (date(2021, 8, 31), 0, 1, 0, 200),
            (APRIL, 0, 0, 1, 0),
        ],
    ),
    "partner_profitability": (
        "true",
        "partner sales_period buyers nbv commission other_costs net_value",
        [("shop", "2023-01", 3, 80, 7, 0, 73), ("shop", "all", 3, 80, 7, 3, 70)],
    ),
}


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_rate_row(plan, margin, **extra_fields):
    return {"plan_code": plan, **dict.fromkeys(MARGIN_COLUMNS, margin), **extra_fields}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    sales = [
        ("P0", "C1", "UL001", "2020-06-10", 200, None, "4"),
        ("P1", "C1", "BIC01", "2023-01-01", 100, "A1", "1"),
        ("P2", "C1", "BIC01", "2023-01-20", 60, "A2", "1"),
        ("P3", "C1 C2", "UL001", "2023-03-01", 1000, "A2", "1"),
        ("P4", "C2", "BIC01", "2023-01-10", 40, "A1", "4"),
        ("P5", "C3", "BIC01", "2023-01-10", 20, "A1", "1"),
        ("P6", "C1", "UL001", "2023-05-01", 500, "A1", "1"),
    ]
    return write_book(
        tmp_path_factory.mktemp("worked"),
        policies=[
            make_policy(
                pol_num,
                *sale,
                agt_code=agent,
                wa_cd_1=agent,
                pol_stat_cd=status,
                dist_chnl_cd="01",
            )
            for pol_num, _, *sale, agent, status in sales
        ],
        policy_clients=[
            make_link(pol_num, owner)
            for pol_num, owners, *_ in sales
            for owner in owners.split()
        ],
        customers=table("cli_num id_num", ("C1", "ID1"), ("C2", "ID2"), ("C3", "ID3")),
        policy_snapshot=table(
            "po_num pol_num frst_iss_dt pol_stat_cd tot_ape",
            ("C2", "P3", "2023-03-01", "1", 70_000),
        ),
        agent_identities=table("id_num agt_code", ("ID2", "A1")),
        submissions=table(
            "pol_num source api_import_time batch_trxn_dt batch_trxn_amt",
            ("P1", "Shop", "2023-01-02", "2023-01-01", 100),
            ("P4", "shop ", "2023-02-04", "2023-01-10", 30),
            ("P5", "Shop", "2023-01-13", "2023-01-10", 20),
        ),
        plan_map=[make_rate_row("BIC01", 0.5), make_rate_row("UL001", 0.5)],
        margin_history=[
            make_rate_row(
                "BIC01", 0.4, effective_qtr="2022 Q3", effective_date="2022-07-01"
            ),
            make_rate_row(
                "UL001", 0.2, effective_qtr="2022 Q3", effective_date="2022-07-01"
            ),
            make_rate_row(
                "UL001", 0.3, effective_qtr="2022 Q4", effective_date="2022-10-01"
            ),
        ],
        policy_status_history=table(
            "pol_num pol_stat_cd change_dt",
            ("P0", "1", "2020-06-10"),
            ("P0", "4", "2021-07-10"),
            ("P0", "1", "2021-08-02"),
            ("P0", "4", "2023-04-20"),
        ),
        partner_costs=table(
            "entry_id source cost_dt cost_type amount",
            (1, " SHOP", "2023-01-31", "commission", 7),
            (1, " SHOP", "2023-01-31", "commission", 7),
            (2, "shop", None, "fee", 3),
        ),
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_results(spark, folder, name):
    condition, columns, expected = EXPECTED[name]
    result_df = discover_queries()[name](spark, folder).filter(condition)
    assert rows_of(result_df, *columns.split()) == expected


def test_partner_lifetime_value_is_mean_of_realized_plus_projected_value(spark, folder):
    """As of 1 March, the buyers' second phase totals 69 days of exposure and 500 in value."""
    assumptions = Assumptions(horizon_days=10, discount_rate=0, attrition_rate=0)
    buyers_df = compute_lifetime_values(
        Book.from_folder(spark, folder), date(2023, 3, 1), assumptions
    )
    ((partner, is_new, *metrics),) = rows_of(average_values_by_partner(buyers_df))
    assert (partner, is_new) == ("shop", "Y")
    assert metrics == pytest.approx([3, 610 / 3, 5000 / 69, 610 / 3 + 5000 / 69])
