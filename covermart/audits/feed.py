"""Checks on partner-reported amounts, which the mart uses to compute new business value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, lit

from covermart.functions.codes import is_digital
from covermart.functions.money import MONEY, reported_premium
from covermart.operators.joins import lookup_join
from covermart.operators.ordering import exact_median
from covermart.sources.book import Book
from covermart.storage.scratch import materialize

_OUTCOME = """CASE
    WHEN feed_rows IS NULL THEN 'no_feed'
    WHEN is_known IS NULL THEN 'no_policy'
    WHEN difference IS NULL THEN 'not_comparable'
    WHEN difference = 0 THEN 'equal'
    ELSE 'differs'
END"""


def compare_with_premiums(book: Book) -> DataFrame:
    """Compare each policy's latest reported amount with its annual premium.

    Covers all policies that appear in the feed or are digital.
    """
    latest_amounts = (
        book.submissions.filter("pol_num IS NOT NULL")
        .groupBy("pol_num")
        .agg(
            expr("count(*) AS feed_rows"),
            expr(
                "max(struct(api_import_time, batch_trxn_amt)).batch_trxn_amt AS feed_amt"
            ),
        )
    )
    policies = book.policies.withColumns(
        {"premium": reported_premium(), "is_known": lit(True)}
    )
    return (
        latest_amounts.join(policies, "pol_num", "full")
        .filter(isnotnull("feed_rows") | is_digital())
        .withColumn("difference", expr(f"cast(feed_amt - premium AS {MONEY})"))
        .selectExpr(
            "pol_num",
            "nvl(feed_rows, 0) AS feed_rows",
            "feed_amt",
            "premium",
            "difference",
            f"{_OUTCOME} AS outcome",
        )
    )


def find_amount_outliers(book: Book, mad_threshold: int = 10) -> DataFrame:
    """Find outliers among positive reported amounts using the median absolute deviation (MAD).

    An outlier is more than ``mad_threshold`` MADs from its plan's median.
    """
    reported = book.submissions.filter("batch_trxn_amt > 0").select(
        "pol_num", "batch_trxn_amt"
    )
    plans = book.policies.selectExpr("pol_num", "plan_code_base AS plan_code").filter(
        "plan_code IS NOT NULL"
    )
    amounts = materialize(
        lookup_join(reported.distinct(), plans, ["pol_num"], "inner", like=reported)
    )
    medians = materialize(exact_median(amounts, "plan_code", "batch_trxn_amt"))
    deviations = lookup_join(amounts, medians, ["plan_code"], "inner").withColumn(
        "distance", expr("abs(batch_trxn_amt - median)")
    )
    mads = materialize(
        exact_median(deviations, "plan_code", "distance").toDF("plan_code", "mad")
    )
    return (
        lookup_join(deviations, mads, ["plan_code"], "inner", like=amounts)
        .filter(f"distance > {mad_threshold} * mad")
        .selectExpr(
            "pol_num",
            "batch_trxn_amt",
            "plan_code",
            "double(median) AS median_amt",
            "double(mad) AS mad",
        )
    )


def feed_policy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported amounts with annual premiums for the sources in ``data_dir``."""
    return compare_with_premiums(Book.from_folder(spark, data_dir))


def feed_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported amounts that are outliers for their plan, such as amounts in the wrong unit."""
    return find_amount_outliers(Book.from_folder(spark, data_dir))
