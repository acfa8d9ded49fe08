"""The customer mart: recent digital sales with their buyers' profiles and follow-on purchases.

It is assembled from five independent stages, which ``covermart.jobs.mart`` persists as tables.
"""

from collections.abc import Callable, Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.functions.codes import in_digital_family
from covermart.functions.dates import in_recent_years
from covermart.functions.money import MONEY
from covermart.functions.segments import new_customer_flag
from covermart.operators.joins import lookup_join
from covermart.plans import customers, enrichment
from covermart.plans.follow_on import (
    FollowOns,
    join_buyers_and_upsells,
    build_upsell_candidates,
)
from covermart.plans.valuation import with_value
from covermart.rules import CLOSING_DATE, MART_ANCHOR, MART_UPSELL, MART_YEARS_BACK
from covermart.sources.book import Book
from covermart.threads import run_in_parallel

COLUMNS = (
    "source",
    "api_import_time",
    "cli_num",
    "gender",
    "age_curr",
    "vip_cat",
    "city",
    "tenure",
    "tot_ape",
    "agent_ind",
    "pol_num",
    "agent_code",
    "agent_tier",
    "agent_location_code",
    "batch_trxn_dt",
    "batch_trxn_amt",
    "nbv",
    "marketplace_order_id",
    "plan_code",
    "vers_num",
    "pol_iss_dt",
    "policy_effective_date",
    "policy_status_code",
    "case_status",
    "agent_code_level_6",
    "agent_name_level_6",
    "case_count",
    "reporting_date",
    "no_pols",
    "cc_upsell",
    "cc_plancode",
    "cc_productgroup",
    "iss_dt_upsell",
    "ape_upsell",
    "new_ind",
    "nbv_upsell",
)
_COLUMN_ALIASES = {
    "sex_code": "gender",
    "cur_age": "age_curr",
    "agt_code": "agent_code",
    "plan_code_base": "plan_code",
    "vers_num_base": "vers_num",
    "pol_eff_dt": "policy_effective_date",
    "pol_stat_cd": "policy_status_code",
}


def anchors(book: Book, run_date: date) -> DataFrame:
    """Return recent digital-family policies of any status, with their current and past owners.

    The reported amount is the annual premium, but NBV is based on the submission feed's amount,
    so it is null for policies missing from the feed.
    """
    return _build_anchors(
        enrichment.filter_recent_book(book, run_date, MART_YEARS_BACK)
    )


def _build_anchors(book: Book) -> DataFrame:
    """Build anchor sales, joining agents while rows are narrow, then shuffling once by policy."""
    return (
        book.policies.filter(in_digital_family())
        .transform(enrichment.with_agent_tier, book)
        .transform(enrichment.with_writing_location, book)
        .transform(enrichment.with_owners, book, active_only=False)
        .transform(enrichment.with_submissions, book, like=book.policy_clients)
        .transform(enrichment.with_region_head, book)
        .transform(with_value, book, MART_ANCHOR)
        .selectExpr(
            "source",
            "date(api_import_time) AS api_import_time",
            "cli_num",
            "pol_num",
            "agt_code",
            "agent_tier",
            "loc_code AS agent_location_code",
            "batch_trxn_dt",
            f"cast(annual_premium AS {MONEY}) AS batch_trxn_amt",
            "marketplace_order_id",
            "plan_code_base",
            "vers_num_base",
            "dist_chnl_cd",
            "date(pol_iss_dt) AS pol_iss_dt",
            "pol_eff_dt",
            "pol_stat_cd",
            "case_status",
            "rh_code AS agent_code_level_6",
            "rh_name AS agent_name_level_6",
            "coalesce(case_count, 1) AS case_count",
            "last_day(pol_iss_dt) AS reporting_date",
            "nbv",
        )
        .distinct()
    )


def build_candidates(book: Book) -> DataFrame:
    """Build upsell candidates for current and past owners, with their product group."""
    candidates = build_upsell_candidates(book, MART_UPSELL, active_owners_only=False)
    return enrichment.with_product_group(candidates, book).selectExpr(
        "cli_num",
        "pol_num",
        "plan_code_base",
        "nbv_factor_group",
        "pol_iss_dt",
        "agt_code",
        "ape_upsell",
        "nbv_upsell",
    )


STAGES: Mapping[str, Callable[[Book, date], DataFrame]] = {
    "mart_anchors": anchors,
    "agent_customers": lambda book, _: customers.find_agent_customers(book),
    "first_purchase": lambda book, _: customers.get_first_purchases(book),
    "customer_holdings": lambda book, _: customers.aggregate_holdings(book),
    "mart_upsell_candidates": lambda book, _: build_candidates(book),
}


def build_follow_ons_from_stages(
    book: Book,
    stages: Mapping[str, DataFrame],
    run_date: date,
    columns: Collection[str] = COLUMNS,
) -> FollowOns:
    """Build sales and upsells from the five lazy or persisted stages, dropping unknown buyers.

    Spark cannot prune columns through materialized intermediates, so callers pass the ``columns``
    they need. Sales retain those columns plus the client number and issue date.
    """
    required_columns = {"cli_num", "pol_iss_dt", *columns}
    anchor_sales = stages["mart_anchors"]
    anchor_sales = anchor_sales.select(
        [
            name
            for name in anchor_sales.columns
            if _COLUMN_ALIASES.get(name, name) in required_columns
        ]
    )
    sales = _to_output_columns(
        lookup_join(
            anchor_sales, _build_client_profiles(book, stages), ["cli_num"], "inner"
        )
    )
    return FollowOns.of(
        sales.select(
            [
                name
                for name in COLUMNS
                if name in required_columns and name in sales.columns
            ]
        ),
        _filter_recent_candidates(stages, run_date),
    )


def build_follow_ons(
    book: Book, run_date: date, columns: Collection[str] = COLUMNS
) -> FollowOns:
    """Build the mart's sales and upsells from the sources, pruning sales to ``columns``."""
    return build_follow_ons_from_stages(
        book, _build_lazy_stages(book, run_date), run_date, columns
    )


def assemble_mart(
    book: Book, stages: Mapping[str, DataFrame], run_date: date
) -> DataFrame:
    """Join the five lazy or persisted stages into the mart, dropping unknown buyers."""
    upsells = _filter_recent_candidates(stages, run_date)
    pairs = join_buyers_and_upsells(
        stages["mart_anchors"], _build_client_profiles(book, stages), "inner", upsells
    )
    return _to_output_columns(pairs).select(*COLUMNS)


def build_mart(book: Book, run_date: date | None = None) -> DataFrame:
    """Build the mart directly from the sources, as of ``run_date`` (default today)."""
    run_date = run_date or date.today()
    return assemble_mart(book, _build_lazy_stages(book, run_date), run_date)


def _build_lazy_stages(book: Book, run_date: date) -> dict[str, DataFrame]:
    book = enrichment.filter_recent_book(book, run_date, MART_YEARS_BACK)
    builders = {
        **STAGES,
        "mart_anchors": lambda recent_book, _: _build_anchors(recent_book),
    }
    stage_dfs = run_in_parallel(
        book.spark, lambda builder: builder(book, run_date), builders.values()
    )
    return dict(zip(builders, stage_dfs, strict=True))


def _build_client_profiles(book: Book, stages: Mapping[str, DataFrame]) -> DataFrame:
    """Combine all client attributes so that sales need one join instead of four."""
    first_purchases = stages["first_purchase"].withColumnRenamed("po_num", "cli_num")
    return (
        book.customers.transform(customers.with_vip_tier, stages["customer_holdings"])
        .join(first_purchases, "cli_num", "left")
        .transform(customers.with_agent_flag, stages["agent_customers"])
        .drop("id_num", "frst_iss_age")
    )


def _filter_recent_candidates(
    stages: Mapping[str, DataFrame], run_date: date
) -> DataFrame:
    is_recent = in_recent_years("pol_iss_dt", run_date, MART_YEARS_BACK)
    return stages["mart_upsell_candidates"].filter(is_recent)


def _to_output_columns(sales: DataFrame) -> DataFrame:
    flagged = sales.withColumn("new_ind", new_customer_flag("pol_iss_dt"))
    return flagged.withColumnsRenamed(_COLUMN_ALIASES)


def compute_control_totals(mart: DataFrame) -> DataFrame:
    """Compute monthly counts and sums, including duplicates, to reconcile copies of the mart."""
    return mart.groupBy("reporting_date").agg(
        expr("count(*) AS mart_rows"),
        expr("count(DISTINCT pol_num) AS policies"),
        expr("count(DISTINCT cc_upsell) AS upsells"),
        expr(f"cast(sum(nbv) AS {MONEY}) AS nbv"),
        expr(f"cast(sum(ape_upsell) AS {MONEY}) AS ape_upsell"),
    )


def customer_mart(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Return the rows a mart refresh would produce, without writing any tables."""
    return build_mart(Book.from_folder(spark, data_dir), run_date)
