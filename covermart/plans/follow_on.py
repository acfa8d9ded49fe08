"""Upsell matching and attribution, shared by the customer mart and the submission report."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, to_date

from covermart.functions.codes import is_digital, is_valid_sale
from covermart.functions.money import upsell_ape
from covermart.operators.joins import build_hot_key_predicate, lookup_join
from covermart.operators.sizing import computed_once, is_small
from covermart.operators.temporal import join_following, join_upcoming
from covermart.plans.enrichment import with_owners, with_writing_location
from covermart.plans.valuation import with_value
from covermart.rules import UPSELL_DAYS, Valuation
from covermart.sources.book import Book
from covermart.storage.scratch import materialize
from covermart.threads import run_in_parallel

_UPSELL_COLUMN_ALIASES = {
    "pol_num": "cc_upsell",
    "plan_code_base": "cc_plancode",
    "nbv_factor_group": "cc_productgroup",
    "pol_iss_dt": "iss_dt_upsell",
}


def build_upsell_candidates(
    book: Book, valuation: Valuation, active_owners_only: bool
) -> DataFrame:
    """Return valid non-digital policies with their owner, ``ape_upsell`` and ``nbv_upsell``.

    No date filter is applied.
    """
    return (
        book.policies.filter(is_valid_sale() & ~is_digital())
        .transform(with_owners, book, active_owners_only)
        .transform(with_writing_location, book)
        .transform(with_value, book, valuation)
        .withColumns({"pol_iss_dt": to_date("pol_iss_dt"), "ape_upsell": upsell_ape()})
        .withColumnRenamed("nbv", "nbv_upsell")
    )


@dataclass(frozen=True)
class FollowOns:
    """Digital sales and their buyers' candidate upsells, before they are joined.

    A corporate client with many policies of both kinds causes a large join fan-out. Only ``pairs``
    produces the full join; the other methods compute aggregates that scale linearly with the number
    of policies.
    """

    sales: DataFrame
    upsells: DataFrame

    @classmethod
    def of(cls, sales: DataFrame, candidates: DataFrame) -> "FollowOns":
        """Create an instance, materializing both inputs as needed since each method reuses them."""
        upsells = candidates.drop("agt_code").withColumnsRenamed(_UPSELL_COLUMN_ALIASES)
        return cls(
            *run_in_parallel(sales.sparkSession, computed_once, [sales, upsells])
        )

    def pairs(self) -> DataFrame:
        """Left-join each sale to the buyer's purchases within its upsell window.

        Unmatched sales get upsell amounts of 0. An upsell is attributed in full to every sale it
        matches, so the amounts are not additive across rows.
        """
        joined = join_following(
            self.sales,
            self.upsells,
            "cli_num",
            "pol_iss_dt",
            "iss_dt_upsell",
            UPSELL_DAYS,
        )
        return _fill_null_amounts(joined)

    def counted_sales(self) -> DataFrame:
        """Return each sale with its ``upsells`` count and ``copies``, its row count in ``pairs``."""
        events = self.upsells.selectExpr(
            "cli_num", "iss_dt_upsell AS pol_iss_dt", "1 AS upsells"
        )
        return (
            join_upcoming(
                self.sales, events, "cli_num", "pol_iss_dt", UPSELL_DAYS, upsells="sum"
            )
            .fillna({"upsells": 0})
            .withColumn("copies", expr("greatest(upsells, 1)"))
        )

    def credited_upsells(self, *group_cols: str) -> DataFrame:
        """Return each upsell once per ``sale_month`` and ``group_cols`` of its matching sales.

        ``waits`` holds the count of matching ``sales`` for each lag in ``days`` before the upsell.
        Each upsell is replicated to the half-years that its lookback window overlaps, so it is
        shuffled about twice.
        """

        def half_year_sql(date_expr: str) -> str:
            return f"year({date_expr}) * 2 + int(month({date_expr}) > 6)"

        monthly_sales = (
            self.sales.groupBy("cli_num", "pol_iss_dt", *group_cols)
            .count()
            .groupBy("cli_num", expr("last_day(pol_iss_dt) AS sale_month"), *group_cols)
            .agg(expr("collect_list(struct(pol_iss_dt, count)) AS sold"))
            .withColumn("_half", expr(half_year_sql("sale_month")))
        )
        first, last = (
            half_year_sql(f"iss_dt_upsell - {days}") for days in (UPSELL_DAYS, 1)
        )
        lags_sql = (
            "filter(transform(sold, day -> struct(datediff(iss_dt_upsell, day.pol_iss_dt) AS days,"
            f" day.count AS sales)), wait -> wait.days BETWEEN 1 AND {UPSELL_DAYS})"
        )
        exploded = self.upsells.withColumn(
            "_half", expr(f"explode(sequence({first}, {last}))")
        )
        return (
            lookup_join(exploded, monthly_sales, ["cli_num", "_half"], "inner")
            .withColumn("waits", expr(lags_sql))
            .filter("size(waits) > 0")
            .drop("sold", "_half")
        )


def join_buyers_and_upsells(
    sales: DataFrame, buyers: DataFrame, how: str, candidates: DataFrame
) -> DataFrame:
    """Join sales to ``buyers``, which has few rows per client, and then to their upsells.

    Sales rows are wide, so both joins share a single shuffle by client. Only hot client keys use
    the more expensive salted join in ``FollowOns.pairs``.
    """
    if is_small(sales) and is_small(candidates):
        return FollowOns.of(
            lookup_join(sales, buyers, ["cli_num"], how), candidates
        ).pairs()
    inputs = FollowOns.of(sales, candidates)
    is_hot = build_hot_key_predicate(inputs.sales, inputs.upsells, ["cli_num"])
    if is_hot is None:
        return _join_upsells_by_client(
            inputs.sales.join(buyers, "cli_num", how), inputs.upsells
        )
    regular_sales = inputs.sales.filter(~is_hot).join(buyers, "cli_num", how)
    hot_buyers = materialize(buyers.filter(is_hot))
    hot_sales = lookup_join(inputs.sales.filter(is_hot), hot_buyers, ["cli_num"], how)
    return _join_upsells_by_client(
        regular_sales, inputs.upsells.filter(~is_hot)
    ).unionByName(FollowOns(hot_sales, inputs.upsells.filter(is_hot)).pairs())


def _join_upsells_by_client(sales: DataFrame, upsells: DataFrame) -> DataFrame:
    on_sql = f"cli_num = buyer AND datediff(iss_dt_upsell, pol_iss_dt) BETWEEN 1 AND {UPSELL_DAYS}"
    joined = sales.join(
        upsells.withColumnRenamed("cli_num", "buyer"), expr(on_sql), "left"
    )
    return _fill_null_amounts(joined.drop("buyer"))


def _fill_null_amounts(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            column: expr(f"coalesce({column}, 0)")
            for column in ("ape_upsell", "nbv_upsell")
        }
    )
