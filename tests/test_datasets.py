"""Test the mart and report against a hand-computed customer scenario and check query plans."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from covermart import Book
from covermart.plans.mart import build_mart
from covermart.plans.report import build_report
from tests.support import make_link, make_policy, rows_of

RUN_DATE = date(2023, 12, 31)


@pytest.fixture
def story():
    """Return source rows for a digital sale and other policies bought 0, 180 and 181 days later."""
    other_fields = {"pmt_mode": "06", "dist_chnl_cd": "51", "wa_cd_1": "A9"}
    sale_fields = {"pmt_mode": "03", "dist_chnl_cd": "01", "wa_cd_1": "A1"}

    def make_margin(plan, quarter, start, **margins):
        columns = {f"nbv_margin_{route}": margin for route, margin in margins.items()}
        return {
            "plan_code": plan,
            "effective_qtr": quarter,
            "effective_date": start,
            **columns,
        }

    return {
        "policies": [
            make_policy("P1", "FDB01", "2023-02-10", "100.10", **sale_fields),
            make_policy("P2", "UL001", "2023-08-09", 500, **other_fields),
            make_policy("P3", "UL001", "2023-08-10", 500, **other_fields),
            make_policy("P4", "UL001", "2023-02-10 18:00:00", 500, **other_fields),
        ],
        "policy_clients": [
            make_link(number, "C1") for number in ("P1", "P2", "P3", "P4")
        ],
        "submissions": [
            {"pol_num": "P1", "batch_trxn_amt": 90, "agent_location_code": "NOR01"}
        ],
        "agents": [{"agt_code": "A1", "loc_code": "NOR01"}],
        "margin_history": [
            make_margin(
                "FDB01", "2022 Q3", "2022-07-01", agency=0.5, other_channel=0.2
            ),
            make_margin(
                "FDB01", "2023 Q1", "2023-01-01", agency=0.6, other_channel=0.25
            ),
            make_margin(
                "UL001",
                "2023 Q1",
                "2023-01-01",
                banca_other_banks=0.3,
                other_channel=0.1,
            ),
        ],
        "plan_map": [
            {
                "plan_code": "UL001",
                "nbv_factor_group": "G1",
                "nbv_margin_banca_other_banks": 0.4,
            }
        ],
        "customers": [
            {"cli_num": "C1", "id_num": "I1", "cur_age": 45, "frst_iss_age": 33}
        ],
        "agent_identities": [{"id_num": "I1", "agt_code": "A1"}],
        "policy_snapshot": [
            {
                "po_num": "C1",
                "pol_num": "P1",
                "frst_iss_dt": "2023-02-10",
                "pol_stat_cd": "1",
                "tot_ape": 20_000,
            }
        ],
    }


def collect_mart_and_report(book, *columns):
    return [
        rows_of(build(book, RUN_DATE), *columns) for build in (build_mart, build_report)
    ]


def test_mart_row(make_book, story):
    (row,) = build_mart(make_book(**story), RUN_DATE).collect()
    assert (row.pol_num, row.cc_upsell, row.cc_productgroup) == ("P1", "P2", "G1")
    assert (row.batch_trxn_amt, row.nbv) == (Decimal("400.40"), 18)
    assert (row.ape_upsell, row.nbv_upsell) == (1_000_000, 100)
    assert (row.vip_cat, row.tenure, row.no_pols, row.agent_ind) == (
        "4.Silver",
        12,
        1,
        "Y",
    )
    assert (row.agent_tier, row.case_count, row.new_ind) == ("Unknown", 1, "Y")
    assert row.reporting_date == date(2023, 2, 28)


def test_report_row(make_book, story):
    (row,) = build_report(make_book(**story), RUN_DATE).collect()
    assert (row.pol_num, row.cc_upsell, row.reporting_date) == ("P1", "P2", None)
    assert (row.batch_trxn_amt, row.nbv) == (400, Decimal("240.24"))
    assert (row.ape_upsell, row.nbv_upsell) == (1_000_000, 400)


def test_owner_links_are_deduplicated_for_sales_but_not_upsells(make_book, story):
    story["policy_clients"] += [
        make_link("P1", "C1"),
        make_link("P1", "C1"),
        make_link("P2", "C1"),
    ]
    assert (
        collect_mart_and_report(make_book(**story), "pol_num", "cc_upsell")
        == [[("P1", "P2")] * 2] * 2
    )


def test_duplicate_agent_identity_duplicates_rows_only_in_mart(make_book, story):
    story["agent_identities"] *= 2
    assert collect_mart_and_report(make_book(**story), "pol_num") == [
        [("P1",), ("P1",)],
        [("P1",)],
    ]


def test_missing_submission_gives_null_nbv_only_in_mart(make_book, story):
    story["submissions"] = []
    assert collect_mart_and_report(make_book(**story), "nbv") == [
        [(None,)],
        [(Decimal("240.24"),)],
    ]


def test_inactive_owner_link_is_included_only_in_mart(make_book, story):
    story["policy_clients"] = [make_link("P1", "C1", status="D")]
    assert collect_mart_and_report(make_book(**story), "cc_upsell", "ape_upsell") == [
        [(None, 0)],
        [],
    ]


def test_unmatched_customer_is_included_only_in_report(make_book, story):
    story["customers"] = []
    assert collect_mart_and_report(make_book(**story), "pol_num") == [[], [("P1",)]]


def test_unlisted_digital_family_plan_is_both_sale_and_upsell_in_mart(make_book, story):
    story["policies"][1]["plan_code_base"] = "FDB02"
    mart, report = collect_mart_and_report(
        make_book(**story), "pol_num", "cc_upsell", "nbv_upsell"
    )
    assert mart == [("P1", "P2", 0), ("P2", "P3", 100)]
    assert report == [("P1", "P2", 0)]


def test_run_date_defaults_to_today_and_has_no_upper_bound(make_book, story):
    year = date.today().year
    days = [
        f"{year - 3}-12-31",
        f"{year - 2}-01-01",
        f"{year - 1}-01-01",
        f"{year + 1}-01-01",
    ]
    story["policies"] = [
        make_policy(f"P{n}", "BIC01", day) for n, day in enumerate(days, start=1)
    ]
    book = make_book(**story)
    assert rows_of(build_mart(book), "pol_num") == [("P3",), ("P4",)]
    assert rows_of(build_report(book), "pol_num") == [("P2",), ("P3",), ("P4",)]


@pytest.mark.parametrize("build", [build_mart, build_report])
def test_query_plans_use_only_equi_joins_and_push_down_filters(
    spark, sample_dir, capsys, monkeypatch, build
):
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args):
        writer._df.explain("formatted")
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    build(Book.from_folder(spark, sample_dir), RUN_DATE).explain("formatted")
    plan = capsys.readouterr().out
    for disallowed in ("Cartesian", "NestedLoop", "EvalPython", "SinglePartition"):
        assert disallowed not in plan
    assert "GreaterThanOrEqual(pol_iss_dt" in plan
    assert "EqualTo(link_typ,O)" in plan
