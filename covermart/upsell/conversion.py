"""Measure how many digital buyers convert to a non-digital policy, and their time to conversion."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, product

from covermart.functions.dates import is_window_over
from covermart.functions.money import total
from covermart.functions.segments import new_customer_flag
from covermart.plans.customers import get_first_purchases
from covermart.plans.purchases import build_buyer_journeys, build_purchases
from covermart.rules import CLOSING_DATE, DIGITAL_PLANS, UPSELL_DAYS
from covermart.sources.book import Book

COHORT_DAYS = (30, 90, UPSELL_DAYS)
SENSITIVITY_WINDOWS = (30, 60, 90, 180, 365)


def compute_cohort_conversion(book: Book, run_date: date) -> DataFrame:
    """Count conversions for new and returning buyers by month of first digital purchase."""
    first_purchases_df = get_first_purchases(book).withColumnRenamed(
        "po_num", "cli_num"
    )
    return (
        build_buyer_journeys(build_purchases(book))
        .join(first_purchases_df, "cli_num", "left")
        .groupBy(
            expr("last_day(start_date) AS cohort_month"),
            new_customer_flag("start_date").alias("new_ind"),
        )
        .agg(
            expr("count(*) AS buyers"),
            *[
                expr(f"count_if(days_to_upsell <= {n}) AS converted_{n}d")
                for n in COHORT_DAYS
            ],
            total("upsell_premium").alias("upsell_premium"),
        )
        .withColumn("is_complete", is_window_over("cohort_month", run_date))
    )


def compute_survival_curve(book: Book, run_date: date) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of days to conversion per first digital plan.

    Buyers who have not converted by ``run_date`` are right-censored at that date.
    """
    cumulative_window = Window.partitionBy("plan_code").orderBy("duration_days")
    at_risk_window = "PARTITION BY plan_code ORDER BY duration_days DESC"
    observed_days_sql = f"datediff(DATE '{run_date}', start_date)"
    return (
        build_buyer_journeys(build_purchases(book, up_to=run_date))
        .groupBy(
            "plan_code",
            expr(f"nvl(days_to_upsell, {observed_days_sql}) AS duration_days"),
        )
        .agg(expr("count(*) AS ended"), expr("count(days_to_upsell) AS converted"))
        .selectExpr(
            "plan_code",
            "duration_days",
            f"sum(ended) OVER ({at_risk_window}) AS at_risk",
            "converted",
            "ended - converted AS censored",
        )
        .withColumn(
            "survival", product(expr("1 - converted / at_risk")).over(cumulative_window)
        )
    )


def compute_window_sensitivity(
    purchases_df: DataFrame, window_days: Sequence[int] = SENSITIVITY_WINDOWS
) -> DataFrame:
    """Count upsells, and digital sales followed or preceded by a non-digital purchase.

    Results are per digital plan and window length. Only the gap to the nearest purchase of the
    opposite type matters, so one pass over each client's daily totals covers all window lengths.
    """
    preceding_frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    lookback_window = f"(PARTITION BY cli_num ORDER BY day {preceding_frame})"
    lookahead_window = f"(PARTITION BY cli_num ORDER BY day DESC {preceding_frame})"
    days_since_plan_sql = ", ".join(
        f"'{plan}', day - max(if(sold = '{plan}', day, NULL)) OVER {lookback_window}"
        for plan in DIGITAL_PLANS
    )
    gaps_df = (
        purchases_df.groupBy(
            "cli_num",
            expr("unix_date(issue_date) AS day"),
            expr("if(is_digital, plan_code, NULL) AS sold"),
        )
        .agg(expr("count(*) AS bought"), expr("sum(premium) AS premium"))
        .selectExpr(
            "*",
            f"min(if(sold IS NULL, day, NULL)) OVER {lookahead_window} - day AS until_other",
            f"day - max(if(sold IS NULL, day, NULL)) OVER {lookback_window} AS since_other",
            f"map({days_since_plan_sql}) AS since_plans",
        )
    )
    # Digital rows count toward their own plan; non-digital rows toward each plan bought earlier.
    explode_plans_sql = "explode(if(sold IS NULL, since_plans, map(sold, NULL))) AS (plan_code, since_sale)"
    return (
        gaps_df.selectExpr("*", explode_plans_sql)
        .filter("sold IS NOT NULL OR since_sale IS NOT NULL")
        .selectExpr(
            "*",
            "nvl2(sold, bought, 0) AS sales",
            f"explode(array({', '.join(map(str, window_days))})) AS window_days",
        )
        .groupBy("plan_code", "window_days")
        .agg(
            expr("sum(sales) AS anchors"),
            expr("sum(if(until_other <= window_days, sales, 0)) AS followed"),
            expr("sum(if(since_other <= window_days, sales, 0)) AS preceded"),
            expr("sum(if(since_sale <= window_days, bought, 0)) AS upsells"),
            total("if(since_sale <= window_days, premium, NULL)").alias(
                "upsell_premium"
            ),
        )
    )


def upsell_cohort_conversion(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Return conversions within 30, 90 and 180 days for the monthly cohorts in ``data_dir``."""
    return compute_cohort_conversion(Book.from_folder(spark, data_dir), run_date)


def time_to_upsell_curve(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Return the time-to-upsell survival curves for the digital buyers in ``data_dir``."""
    return compute_survival_curve(Book.from_folder(spark, data_dir), run_date)


def upsell_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upsell metrics by window length for the purchases in ``data_dir``."""
    return compute_window_sensitivity(
        build_purchases(Book.from_folder(spark, data_dir))
    )
