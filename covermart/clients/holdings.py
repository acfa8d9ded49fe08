"""Distribution of holdings across owners, and cumulative holdings at the time of a sale."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.functions.codes import is_held
from covermart.functions.money import MONEY, total
from covermart.functions.segments import vip_category
from covermart.operators.ordering import add_running_columns
from covermart.operators.temporal import join_as_of
from covermart.plans.customers import aggregate_holdings, with_vip_tier
from covermart.plans.purchases import build_purchases
from covermart.rules import CLOSING_DATE
from covermart.sources.book import Book


def rank_owners_by_value(holdings: DataFrame) -> DataFrame:
    """Rank owners with positive holdings by descending value, with decile and cumulative share."""
    owners = holdings.filter("po_num IS NOT NULL AND tot_ape > 0").selectExpr(
        "po_num", "tot_ape", "-tot_ape AS largest_first"
    )
    ranked = add_running_columns(
        owners, group=None, order=["largest_first", "po_num"], sums=["tot_ape"]
    )
    return ranked.selectExpr(
        "po_num",
        "tot_ape",
        "position AS value_rank",
        "int(1 + 10 * (position - 1) div group_rows) AS decile",
        "double(running_tot_ape) / double(total_tot_ape) AS cumulative_share",
    )


def with_prior_holdings(df: DataFrame, book: Book, date_col: str) -> DataFrame:
    """Add aggregates of the client's currently held policies issued before ``date_col``.

    Adds ``prior_policies``, ``prior_ape`` and ``last_prior_dt``. A policy with multiple snapshot
    rows is counted once, from its earliest date, but every row contributes its amount.
    """
    holdings = book.policy_snapshot.filter(is_held()).selectExpr(
        "po_num AS cli_num",
        "pol_num",
        f"date_add(frst_iss_dt, 1) AS {date_col}",
        "tot_ape AS prior_ape",
        "frst_iss_dt AS last_prior_dt",
    )
    acquisitions = holdings.groupBy("cli_num", "pol_num").agg(
        expr(f"min({date_col}) AS {date_col}"), expr("1 AS prior_policies")
    )
    events = holdings.unionByName(acquisitions, allowMissingColumns=True).drop(
        "pol_num"
    )
    joined = join_as_of(
        df,
        events,
        "cli_num",
        date_col,
        prior_policies="sum",
        prior_ape="sum",
        last_prior_dt="max",
    )
    return joined.withColumns(
        {
            "prior_policies": expr("nvl(prior_policies, 0)"),
            "prior_ape": expr(f"nvl(cast(prior_ape AS {MONEY}), 0)"),
        }
    )


def compute_tier_migration(book: Book, run_date: date) -> DataFrame:
    """Aggregate digital buyers by VIP tier just before their first digital purchase and today.

    The earlier tier only counts prior policies that are still held, because the snapshot does not
    record when the others ended.
    """
    first_digital_dates = (
        build_purchases(book, up_to=run_date)
        .filter("is_digital")
        .groupBy("cli_num")
        .agg(expr("min(issue_date) AS start_date"))
    )
    prior_tenure = f"tenure - datediff(DATE '{run_date}', start_date) div 365"
    return (
        with_prior_holdings(first_digital_dates, book, "start_date")
        .join(with_vip_tier(book.customers, aggregate_holdings(book)), "cli_num")
        .groupBy(
            vip_category("prior_ape", prior_tenure).alias("tier_then"),
            expr("vip_cat AS tier_now"),
        )
        .agg(
            expr("count(*) AS buyers"),
            total("prior_ape").alias("ape_then"),
            total("tot_ape").alias("ape_now"),
        )
    )


def vip_tier_migration(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Report whether digital buyers became VIPs before or after their first digital purchase."""
    return compute_tier_migration(Book.from_folder(spark, data_dir), run_date)


def customer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank owners by held premium to measure portfolio concentration."""
    return rank_owners_by_value(aggregate_holdings(Book.from_folder(spark, data_dir)))


def holdings_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each digital purchase with the buyer's prior holdings."""
    book = Book.from_folder(spark, data_dir)
    sales = (
        build_purchases(book)
        .filter("is_digital")
        .select("cli_num", "pol_num", "issue_date")
    )
    return with_prior_holdings(sales, book, "issue_date").select(
        *sales.columns, "prior_policies", "prior_ape", "last_prior_dt"
    )
