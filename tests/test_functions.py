"""Test the business rules against hand-computed expected values."""

from datetime import date
from decimal import Decimal

import pytest

from covermart import rules
from covermart.functions import codes, dates, margins, money, segments


@pytest.fixture
def evaluate(spark):
    def evaluate_cases(expression, schema, cases):
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        values = spark.createDataFrame(rows, schema).select(expression).collect()
        return {case: value for case, (value,) in zip(cases, values, strict=True)}

    return evaluate_cases


def test_payment_mode_parses_to_integer_or_null(evaluate):
    cases = {
        "12": 12,
        "06": 6,
        " 3\t": 3,
        "+4": 4,
        "-2": -2,
        "00": 0,
        "000000000000012": 12,
    }
    cases |= dict.fromkeys(
        ["XX", "", "1.0", "1e1", "1 2", "2147483648", "\x011", "١٢", None]
    )
    assert evaluate(money.mode_months(), "pmt_mode string", cases) == cases


def test_annual_premium(evaluate):
    cases = {
        ("12", Decimal(100)): 100,
        ("6", Decimal(100)): 200,
        ("01", Decimal(-100)): -1200,
        ("7", Decimal(100)): Decimal("171.428571"),
        ("240000", Decimal("-0.01")): Decimal("-0.000001"),
        ("01", Decimal("9999999999999999.99")): Decimal("119999999999999999.88"),
        ("00", Decimal(100)): None,
        ("12", None): None,
    }
    schema = "pmt_mode string, mode_prem decimal(18,2)"
    assert evaluate(money.annual_premium(), schema, cases) == cases


def test_upsell_premium_treats_nonstandard_modes_as_monthly(evaluate):
    factors = {"12": 1, "06": 2, "03": 4, "01": 12, "6": 12, " 12": 12, None: 12}
    cases = {(mode, Decimal(100)): 100_000 * factor for mode, factor in factors.items()}
    assert (
        evaluate(money.upsell_ape(), "pmt_mode string, mode_prem decimal(18,2)", cases)
        == cases
    )


def test_business_value_is_rounded_only_once(evaluate):
    cases = {
        (Decimal("0.01"), Decimal("0.5")): Decimal("0.01"),
        (Decimal("0.01"), Decimal("-0.5")): Decimal("-0.01"),
        # The exact product, 0.00499999999999999950, would round up if first rounded to scale 17.
        (Decimal("99.999999"), Decimal("0.0000500000005")): 0,
        (Decimal("1e17"), Decimal("0.25")): Decimal("2.5e16"),
        (None, Decimal("0.5")): None,
    }
    schema = "amount decimal(24,6), margin decimal(16,14)"
    assert evaluate(money.business_value("amount"), schema, cases) == cases


def test_margin_quarter_lags_by_two_quarters(evaluate):
    labels = ["2022 Q3", "2022 Q4", "2023 Q1", "2023 Q2"]
    cases = {date(2023, month, 28): labels[(month - 1) // 3] for month in range(1, 13)}
    assert evaluate(dates.quarter_label("day", 2), "day date", cases) == cases


@pytest.mark.parametrize("months", [1, 3, 12])
def test_whole_months_after_is_consistent_with_months_between(spark, months):
    start_df = spark.range(1500).selectExpr(
        "date_add(DATE '2021-01-01', int(id)) AS start"
    )
    end_df = start_df.withColumn("end", dates.whole_months_after("start", months))
    elapsed_months = [
        f"floor(months_between({day}, start))" for day in ("end - 1", "end")
    ]
    assert end_df.selectExpr(*elapsed_months).distinct().collect() == [
        (months - 1, months)
    ]


def test_vip_tiers(evaluate):
    cases = {
        (19_999.99, 10): "5.Not VIP",
        (20_000.0, 9): "5.Not VIP",
        (20_000.0, None): "5.Not VIP",
        (None, 10): "5.Not VIP",
        (20_000.0, 10): "4.Silver",
        (65_000.0, None): "3.Gold",
        (150_000.0, 0): "2.Platinum",
        (300_000.0, 30): "1.Platinum Elite",
    }
    assert (
        evaluate(segments.vip_category(), "tot_ape double, tenure int", cases) == cases
    )


def test_customer_is_new_unless_first_issue_date_precedes_sale(evaluate):
    sale_date = date(2023, 5, 2)
    flags = {date(2023, 5, 1): "N", sale_date: "Y", date(2023, 5, 3): "Y", None: "Y"}
    cases = {
        (sale_date, first_issue_date): flag for first_issue_date, flag in flags.items()
    }
    flag = segments.new_customer_flag("sale")
    assert evaluate(flag, "sale date, frst_iss_dt date", cases) == cases


def test_digital_family_includes_unlisted_plans(evaluate):
    plans = ["FDB01", "FDB02", "BIC01 ", "fdb01", None]
    is_digital = evaluate(codes.is_digital(), "plan_code_base string", plans)
    in_family = evaluate(codes.in_digital_family(), "plan_code_base string", plans)
    assert list(is_digital.values()) == [True, False, False, False, None]
    assert list(in_family.values()) == [True, True, True, False, None]


# Map (channel, writing location, feed location) to the expected route for each valuation.
VALUATIONS = (
    rules.MART_ANCHOR,
    rules.MART_UPSELL,
    rules.REPORT_ANCHOR,
    rules.REPORT_UPSELL,
)
BANKS = "banca_other_banks"
OTHER = "other_channel"
EXPECTED_ROUTES = {
    ("03", None, None): (BANKS,) * 4,
    ("51", None, None): (BANKS, OTHER, BANKS, BANKS),
    ("48", None, None): ("other_channel_affinity",) * 4,
    ("34", None, None): ("dmtm",) * 4,
    ("09", None, None): ("mi",) * 4,
    (None, None, None): (OTHER,) * 4,
    ("09", "", ""): (OTHER,) * 4,
    ("*", "TCB01", "TCB01"): ("agency",) * 4,
    ("01", "TCB01", "SAG01"): ("banca_scb", "banca_tcb", "agency", "agency"),
    ("03", "TCB01", None): (OTHER, "banca_tcb", BANKS, "banca_tcb"),
    ("03", None, "SAG01"): (BANKS, BANKS, "banca_scb", BANKS),
    ("03", "tcb01", "tcb01"): (OTHER,) * 4,
}


@pytest.mark.parametrize("index", range(len(VALUATIONS)))
def test_margin_routes(evaluate, index):
    cases = {case: routes[index] for case, routes in EXPECTED_ROUTES.items()}
    schema = "dist_chnl_cd string, loc_code string, feed_location string"
    assert evaluate(margins.margin_route(VALUATIONS[index]), schema, cases) == cases
