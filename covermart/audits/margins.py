"""Checks for gaps and overlaps in the manually maintained margin history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from covermart.functions.money import reported_premium, total
from covermart.plans.enrichment import with_effective_rates, with_quarter_rates
from covermart.rules import MART_UPSELL
from covermart.sources.book import Book


def audit_margin_coverage(book: Book) -> DataFrame:
    """Count policies with no rate or multiple rates under each lookup rule, by plan and issue month.

    Policies with the same plan and issue date share rates, so only daily totals are joined.
    """
    daily_totals = (
        book.policies.filter("pol_iss_dt IS NOT NULL")
        .groupBy("plan_code_base", expr("date(pol_iss_dt) AS pol_iss_dt"))
        .agg(expr("count(*) AS sold"), F.sum(reported_premium()).alias("premium"))
    )
    quarter_rate_counts = (
        with_quarter_rates(daily_totals, book, MART_UPSELL.lagged_quarters)
        .groupBy(daily_totals.columns)
        .agg(expr("count(effective_qtr) AS quarter_rates"))
    )
    return (
        with_effective_rates(quarter_rate_counts, book)
        .groupBy(quarter_rate_counts.columns)
        .agg(expr("count(effective_date) AS effective_rates"))
        .groupBy(
            expr("plan_code_base AS plan_code"),
            expr("last_day(pol_iss_dt) issue_month"),
        )
        .agg(
            expr("sum(sold) AS policies"),
            expr("sum(if(quarter_rates = 0, sold, 0)) AS no_quarter_rate"),
            expr("sum(if(quarter_rates > 1, sold, 0)) AS many_quarter_rates"),
            expr("sum(if(effective_rates = 0, sold, 0)) AS no_effective_rate"),
            expr("sum(if(effective_rates > 1, sold, 0)) AS many_effective_rates"),
            total("if(0 IN (quarter_rates, effective_rates), premium, NULL)").alias(
                "uncovered_premium"
            ),
        )
    )


def margin_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit margin coverage for the policies in ``data_dir``."""
    return audit_margin_coverage(Book.from_folder(spark, data_dir))
