"""Profitability of each online partner, net of costs and refunds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date

from covermart.functions.codes import is_valid_sale, normalize_partner_name
from covermart.functions.money import MONEY, total
from covermart.operators.joins import lookup_join
from covermart.operators.sizing import materialize_if_needed
from covermart.plans.enrichment import get_first_imports, with_submissions
from covermart.plans.purchases import build_purchases
from covermart.plans.valuation import with_value
from covermart.rules import REPORT_ANCHOR
from covermart.sources.book import Book


def get_partner_sales(book: Book) -> DataFrame:
    """Return each valid, issued policy in the feed with the ``partner`` that first submitted it."""
    issued_policies = book.policies.filter(is_valid_sale()).filter(
        "pol_iss_dt IS NOT NULL"
    )
    partners = get_first_imports(book).select(
        "pol_num", normalize_partner_name().alias("partner")
    )
    return issued_policies.join(partners, "pol_num")


def compute_profitability(book: Book) -> DataFrame:
    """Compute NBV, costs and net value per partner, by month and for ``all`` time.

    Sales, buyers, refunds and costs are unioned into one ledger and aggregated together. Undated
    entries count only towards ``all``. Refunds and costs are deduplicated.
    """
    sales = materialize_if_needed(
        get_partner_sales(book).withColumn("day", to_date("pol_iss_dt"))
    )
    policy_nbv = (
        with_value(
            with_submissions(sales, book, like=book.policies), book, REPORT_ANCHOR
        )
        .groupBy("pol_num", "partner", "day")
        .agg(expr("max(nbv) AS nbv"))
    )
    owners = build_purchases(book).select("pol_num", "cli_num")
    buyers = lookup_join(owners, sales, ["pol_num"], "inner", like=book.policy_clients)
    refunds = book.submissions.filter("batch_trxn_amt < 0").distinct()
    entry_dfs = [
        buyers.select("partner", "day", "cli_num"),
        refunds.withColumn("partner", normalize_partner_name()).selectExpr(
            "partner", "date(api_import_time) AS day", "-batch_trxn_amt AS refunds"
        ),
        book.partner_costs.distinct()
        .withColumn("partner", normalize_partner_name())
        .selectExpr(
            "partner",
            "cost_dt AS day",
            "if(cost_type = 'commission', amount, NULL) AS commission",
            "if(cost_type = 'commission', NULL, amount) AS other_costs",
        ),
    ]
    ledger = policy_nbv
    for df in entry_dfs:
        ledger = ledger.unionByName(df, allowMissingColumns=True)
    periods_sql = "explode(array_compact(array('all', left(string(day), 7))))"
    return (
        ledger.withColumn("sales_period", expr(periods_sql))
        .groupBy("partner", "sales_period")
        .agg(
            expr("count(pol_num) AS policies"),
            expr("count(DISTINCT cli_num) AS buyers"),
            *[
                total(name).alias(name)
                for name in ("nbv", "refunds", "commission", "other_costs")
            ],
        )
        .selectExpr(
            "*",
            f"cast(nbv - refunds - commission - other_costs AS {MONEY}) AS net_value",
            "try_divide(double(net_value), buyers) AS net_per_buyer",
        )
    )


def partner_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net value of each partner in ``data_dir``, for comparison with customer value."""
    return compute_profitability(Book.from_folder(spark, data_dir))
