"""Checks for buyers incorrectly flagged as new customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.clients.identity import find_shared_identities
from covermart.functions.segments import new_customer_flag
from covermart.plans.customers import get_first_purchases
from covermart.plans.purchases import build_purchases
from covermart.sources.book import Book

_FINDING = """CASE
    WHEN first_date < start_date THEN 'earlier_policy'
    WHEN person_first_dt < start_date THEN 'other_client_number'
    ELSE 'confirmed'
END"""


def check_new_customers(book: Book) -> DataFrame:
    """Count confirmed and incorrect new-customer flags by month of first digital purchase.

    The flag is derived from the snapshot only. It is incorrect if the policy system has an earlier
    purchase by the client, or else if the same person bought earlier under another client number.
    """
    return (
        build_purchases(book)
        .groupBy("cli_num")
        .agg(
            expr("min(if(is_digital, issue_date, NULL)) AS start_date"),
            expr("min(issue_date) AS first_date"),
        )
        .filter("start_date IS NOT NULL")
        .join(
            get_first_purchases(book).withColumnRenamed("po_num", "cli_num"),
            "cli_num",
            "left",
        )
        .filter(new_customer_flag("start_date") == "Y")
        .join(find_shared_identities(book), "cli_num", "left")
        .withColumn("finding", expr(_FINDING))
        .groupBy(expr("last_day(start_date) AS start_month"))
        .agg(
            expr("count(*) AS flagged_new"),
            expr("count_if(finding = 'earlier_policy') AS with_earlier_policy"),
            expr("count_if(finding = 'other_client_number') AS with_other_number"),
            expr("count_if(finding = 'confirmed') AS confirmed_new"),
        )
    )


def new_customer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the accuracy of the monthly new-customer counts in ``data_dir``."""
    return check_new_customers(Book.from_folder(spark, data_dir))
