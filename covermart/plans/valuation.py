"""New business value (NBV) of policies under each of the four in-house valuation methods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.functions.margins import margin_route, route_margin
from covermart.functions.money import (
    annual_premium,
    business_value,
    mode_months,
    upsell_ape,
)
from covermart.plans.enrichment import (
    with_default_margins,
    with_effective_rates,
    with_quarter_rates,
    with_submissions,
    with_writing_location,
)
from covermart.rules import (
    MART_ANCHOR,
    MART_UPSELL,
    REPORT_ANCHOR,
    REPORT_UPSELL,
    Valuation,
)
from covermart.sources.book import Book


def with_value(rows: DataFrame, book: Book, valuation: Valuation) -> DataFrame:
    """Add ``annual_premium``, ``route``, ``margin`` and ``nbv``, with one row per matching rate.

    ``rows`` must be policies with the location and feed columns referenced by ``valuation``.
    """
    if valuation.lagged_quarters is None:
        rated = with_default_margins(with_effective_rates(rows, book), book)
        margin = route_margin(valuation, "margins", "default_margins")
    else:
        rated = with_quarter_rates(rows, book, valuation.lagged_quarters)
        margin = route_margin(valuation, "margins")
    return (
        rated.withColumns(
            {"annual_premium": annual_premium(), "route": margin_route(valuation)}
        )
        .withColumn("margin", margin)
        .withColumn("nbv", business_value(valuation.amount))
    )


def compute_policy_nbv(
    policies: DataFrame, book: Book, valuation: Valuation
) -> DataFrame:
    """Compute each policy's maximum ``nbv`` across matching rates, routed by its writing agent."""
    return (
        with_value(with_writing_location(policies, book), book, valuation)
        .groupBy("pol_num", "plan_code_base", "pol_iss_dt", "route", "annual_premium")
        .agg(expr("max(nbv) AS nbv"))
    )


def policy_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualize premiums with both in-house formulas, which differ on nonstandard payment modes."""
    return Book.from_folder(spark, data_dir).policies.select(
        "pol_num",
        mode_months().alias("mode_months"),
        annual_premium().alias("annual_premium"),
        upsell_ape().alias("ape_upsell"),
    )


def margin_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's upsell margin route under the report and mart valuations."""
    book = Book.from_folder(spark, data_dir)
    return with_writing_location(book.policies, book).select(
        "pol_num",
        "loc_code",
        margin_route(REPORT_UPSELL).alias("report_route"),
        margin_route(MART_UPSELL).alias("mart_route"),
    )


def nbv_mart_upsell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value all policies at annual premium times the margin from two quarters before issue."""
    book = Book.from_folder(spark, data_dir)
    valued = with_value(with_writing_location(book.policies, book), book, MART_UPSELL)
    return valued.select("pol_num", "margin_qtr", "route", "margin", "nbv")


def nbv_mart_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value all policies at the feed amount times the margin from two quarters before issue."""
    book = Book.from_folder(spark, data_dir)
    enriched = with_writing_location(with_submissions(book.policies, book), book)
    valued = with_value(enriched, book, MART_ANCHOR)
    return valued.select("pol_num", "feed_amt", "route", "margin", "nbv")


def nbv_report_upsell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value all policies at annual premium times the effective margin, or else the plan default."""
    book = Book.from_folder(spark, data_dir)
    valued = with_value(with_writing_location(book.policies, book), book, REPORT_UPSELL)
    return valued.select("pol_num", "effective_date", "route", "margin", "nbv")


def nbv_report_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value all policies as in ``nbv_report_upsell``, but routed by the feed's location."""
    book = Book.from_folder(spark, data_dir)
    return with_value(
        with_submissions(book.policies, book), book, REPORT_ANCHOR
    ).selectExpr(
        "pol_num",
        "feed_location AS agent_location_code",
        "effective_date",
        "route",
        "margin",
        "nbv",
    )
