"""Attribute changes in new business value (NBV) to sales volume and margins."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from covermart.functions.codes import is_valid_sale
from covermart.functions.dates import quarter_label
from covermart.functions.margins import margins_by_route, route_margin
from covermart.functions.money import MONEY, business_value, total
from covermart.operators.joins import lookup_join
from covermart.plans.valuation import compute_policy_nbv
from covermart.rules import CLOSING_DATE, MARGIN_COLUMNS, MART_UPSELL, REPORT_UPSELL
from covermart.sources.book import Book


def build_quarterly_bridge(book: Book) -> DataFrame:
    """Split each route's quarter-over-quarter NBV change into volume and margin effects.

    The volume effect is the change in premium times the previous quarter's average margin.
    """
    sales = book.policies.filter(is_valid_sale()).filter("pol_iss_dt IS NOT NULL")
    prev_totals = (
        "lag(struct(quarter, premium, nbv)) OVER (PARTITION BY route ORDER BY quarter)"
    )
    prev_margin = "try_divide(double(before.nbv), double(before.premium))"
    return (
        compute_policy_nbv(sales, book, MART_UPSELL)
        .filter("nbv IS NOT NULL")
        .groupBy("route", expr("trunc(pol_iss_dt, 'quarter') AS quarter"))
        .agg(
            total("round(annual_premium, 2)").alias("premium"),
            total("nbv").alias("nbv"),
        )
        .withColumns(
            {"before": expr(prev_totals), "issue_qtr": quarter_label("quarter")}
        )
        .withColumn(
            "before", expr("if(before.quarter = add_months(quarter, -3), before, NULL)")
        )
        .selectExpr(
            "route",
            "issue_qtr",
            "premium",
            "nbv",
            f"cast(nbv - before.nbv AS {MONEY}) AS nbv_change",
            f"double(premium - before.premium) * {prev_margin} AS volume_effect",
        )
        .withColumn("margin_effect", expr("nbv_change - volume_effect"))
    )


def compute_restatement(book: Book, run_date: date) -> DataFrame:
    """Compare booked NBV with NBV at the latest margins as of the run date, by plan and issue year.

    A sale falls back to its booked NBV if its plan and route have never had a margin.
    """
    latest_margins = (
        book.margin_history.filter(f"effective_date <= DATE '{run_date}'")
        .groupBy(expr("plan_code AS plan_code_base"))
        .agg(
            *[
                expr(
                    f"max(nvl2({col}, struct(effective_date, {col}), NULL)).{col} AS {col}"
                )
                for col in MARGIN_COLUMNS
            ]
        )
        .select("plan_code_base", margins_by_route().alias("margins"))
    )
    sales = book.policies.filter(is_valid_sale()).filter(
        "plan_code_base IS NOT NULL AND pol_iss_dt IS NOT NULL"
    )
    booked_sales = compute_policy_nbv(sales, book, REPORT_UPSELL)
    return (
        lookup_join(
            booked_sales, latest_margins, ["plan_code_base"], like=book.policies
        )
        .withColumn("margin", route_margin(REPORT_UPSELL, "margins"))
        .withColumn("restated", coalesce(business_value("annual_premium"), "nbv"))
        .groupBy(
            expr("plan_code_base AS plan_code"), expr("year(pol_iss_dt) AS issue_year")
        )
        .agg(
            expr("count(*) AS policies"),
            total("nbv").alias("booked_nbv"),
            total("restated").alias("restated_nbv"),
        )
        .withColumn("difference", expr(f"cast(restated_nbv - booked_nbv AS {MONEY})"))
    )


def nbv_quarter_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly volume and margin effects for each route in ``data_dir``."""
    return build_quarterly_bridge(Book.from_folder(spark, data_dir))


def margin_restatement(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Restate historical sales at current margins so that years are comparable."""
    return compute_restatement(Book.from_folder(spark, data_dir), run_date)
