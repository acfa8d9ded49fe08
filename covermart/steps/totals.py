"""Per-owner aggregates used for the new-customer flag and VIP tiers."""

from pyspark.sql import DataFrame, SparkSession

from covermart.plans.customers import get_first_purchases, aggregate_holdings
from covermart.sources.book import Book


def owner_first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's earliest issue date without writing the staging table."""
    return get_first_purchases(Book.from_folder(spark, data_dir))


def owner_policy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct policies held by each owner."""
    return aggregate_holdings(Book.from_folder(spark, data_dir)).select(
        "po_num", "no_pols"
    )


def owner_premium_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the annual premium of each owner's held policies; null if all amounts are null."""
    return aggregate_holdings(Book.from_folder(spark, data_dir)).select(
        "po_num", "tot_ape"
    )
