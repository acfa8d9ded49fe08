"""Deterministic audit sampling of policies, weighted by premium."""

from pyspark.sql import DataFrame, SparkSession

from covermart.functions.codes import is_valid_sale
from covermart.functions.money import MONEY, reported_premium
from covermart.operators.ordering import add_running_columns
from covermart.sources.book import Book


def monetary_unit_sample(policies: DataFrame, num_points: int = 500) -> DataFrame:
    """Sample policies at evenly spaced points of cumulative premium, ordered by policy number.

    Point k lies at (k - 1/2) * total / num_points. Points up to an amount are counted with exact
    decimal division, so rounding cannot move one across a policy boundary. That division is slow,
    so a floating-point prefilter with a tolerance first drops policies far from any point.
    """

    def exact_count_sql(amount: str) -> str:
        return f"(({2 * num_points} * {amount} + book_total) div (2 * book_total))"

    def approx_count_sql(amount: str, tolerance: float) -> str:
        return f"floor({num_points} * double({amount}) / double(book_total) + {0.5 + tolerance}D)"

    premiums = (
        policies.filter(is_valid_sale())
        .select("pol_num", reported_premium().alias("premium"))
        .filter("premium > 0")
    )
    hits_sql = (
        f"{exact_count_sql('premium_after')} - {exact_count_sql('premium_before')}"
    )
    return (
        add_running_columns(premiums, group=None, order=["pol_num"], sums=["premium"])
        .selectExpr(
            "pol_num",
            "premium",
            f"cast(running_premium - premium AS {MONEY}) AS premium_before",
            f"cast(running_premium AS {MONEY}) AS premium_after",
            f"cast(total_premium AS {MONEY}) AS book_total",
        )
        .filter(
            f"{approx_count_sql('premium_before', -1e-6)} < {approx_count_sql('premium_after', 1e-6)}"
        )
        .selectExpr("pol_num", "premium", "premium_before", f"int({hits_sql}) AS hits")
        .filter("hits > 0")
    )


def premium_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 500-point monetary-unit sample of the policies in ``data_dir``."""
    return monetary_unit_sample(Book.from_folder(spark, data_dir).policies)
