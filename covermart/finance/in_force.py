"""Policy persistency and monthly in-force movements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.finance.partners import get_partner_sales
from covermart.functions.codes import is_valid_sale
from covermart.functions.money import MONEY, reported_premium, total
from covermart.plans.statuses import (
    get_daily_statuses,
    is_held_on_sql,
    build_status_timelines,
)
from covermart.rules import CLOSING_DATE
from covermart.sources.book import Book

# Months after issue by which the second and third annual premiums have been paid.
CHECKPOINT_MONTHS = (13, 25)


def compute_persistency(book: Book, run_date: date) -> DataFrame:
    """Compute persistency at each checkpoint, by issue month and plan, channel or partner.

    A policy counts as due once its checkpoint has passed, provided it has a status on that date.
    """
    outcome_exprs, metric_exprs = [], []
    for months in CHECKPOINT_MONTHS:
        due_date = f"add_months(issue_date, {months})"
        outcome_col = f"outcome_{months}"
        outcome_exprs.append(
            f"if({due_date} <= DATE '{run_date}', {is_held_on_sql(due_date)}, NULL) AS {outcome_col}"
        )
        metric_exprs += [
            f"count({outcome_col}) AS due_{months}",
            f"count_if({outcome_col}) AS held_{months}",
            f"avg(int({outcome_col})) AS persistency_{months}",
        ]
    segments_sql = (
        "stack(3, 'plan', plan_code, 'channel', dist_chnl_cd, 'partner', partner)"
    )
    return (
        _sold_policies(book, run_date)
        .join(build_status_timelines(book, run_date), "pol_num", "left")
        .join(get_partner_sales(book).select("pol_num", "partner"), "pol_num", "left")
        .selectExpr("*", *outcome_exprs)
        .selectExpr("*", f"{segments_sql} AS (dimension, segment)")
        .groupBy(expr("last_day(issue_date) AS cohort_month"), "dimension", "segment")
        .agg(expr("count(*) AS policies"), *map(expr, metric_exprs))
    )


def compute_monthly_movements(book: Book, run_date: date) -> DataFrame:
    """Compute opening and closing in-force counts and movements by plan and month.

    To avoid a row per policy per month, only transitions into and out of force are counted. A
    running sum over each plan's calendar then gives the balances.
    """
    policies = _sold_policies(book, run_date)
    lookback_window = (
        "OVER (PARTITION BY pol_num ORDER BY month_end ROWS BETWEEN {} AND 1 PRECEDING)"
    )
    movements = (
        policies.join(get_daily_statuses(book, run_date), "pol_num")
        .withColumn("month_end", expr("last_day(greatest(change_dt, issue_date))"))
        .groupBy("pol_num", "plan_code", "premium", "month_end")
        .agg(expr("max_by(held, change_dt) AS held"))
        .selectExpr(
            "plan_code",
            "month_end",
            "premium",
            f"int(held) - int(nvl(max(held) {lookback_window.format('1 PRECEDING')}, false)) AS step",
            f"nvl(max(held) {lookback_window.format('UNBOUNDED PRECEDING')}, false) AS held_before",
        )
    )
    months_sql = (
        f"explode(sequence(trunc(launch, 'MM'), DATE '{run_date}', INTERVAL 1 MONTH))"
    )
    calendar = (
        policies.groupBy("plan_code")
        .agg(expr("min(issue_date) AS launch"))
        .selectExpr("plan_code", f"{months_sql} AS month")
        .selectExpr("plan_code", "last_day(month) AS month_end", "0 AS step")
    )
    cumulative_window = "OVER (PARTITION BY plan_code ORDER BY month_end)"
    return (
        movements.unionByName(calendar, allowMissingColumns=True)
        .groupBy("plan_code", "month_end")
        .agg(
            expr("count_if(step = 1 AND NOT held_before) AS started"),
            expr("count_if(step = 1 AND held_before) AS reinstated"),
            expr("count_if(step = -1) AS ended"),
            expr("sum(step) AS gain"),
            total("if(step = -1, premium, NULL)").alias("ended_premium"),
            total("step * premium").alias("premium_gain"),
        )
        .selectExpr(
            "plan_code",
            "month_end",
            f"sum(gain) {cumulative_window} - gain AS opening",
            "started",
            "reinstated",
            "ended",
            f"sum(gain) {cumulative_window} AS closing",
            "ended_premium",
            f"cast(sum(premium_gain) {cumulative_window} AS {MONEY}) AS closing_premium",
        )
    )


def policy_persistency(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Return 13- and 25-month persistency for each issue cohort in ``data_dir``."""
    return compute_persistency(Book.from_folder(spark, data_dir), run_date)


def inforce_movement(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Return the monthly in-force roll-forward for each plan in ``data_dir``."""
    return compute_monthly_movements(Book.from_folder(spark, data_dir), run_date)


def _sold_policies(book: Book, run_date: date) -> DataFrame:
    sales = book.policies.filter(is_valid_sale()).filter(
        f"date(pol_iss_dt) <= DATE '{run_date}'"
    )
    return sales.withColumn("premium", reported_premium()).selectExpr(
        "pol_num",
        "plan_code_base AS plan_code",
        "dist_chnl_cd",
        "date(pol_iss_dt) AS issue_date",
        "premium",
    )
