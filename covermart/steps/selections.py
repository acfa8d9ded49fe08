"""Individual filters, showing the rows each one selects."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from covermart import rules
from covermart.functions.codes import (
    in_digital_family,
    is_digital,
    is_held,
    is_valid_sale,
)
from covermart.functions.dates import in_recent_years
from covermart.operators.joins import lookup_join
from covermart.plans.customers import get_first_purchases, aggregate_holdings
from covermart.plans.enrichment import get_owner_links, with_writing_location
from covermart.sources.book import Book


def active_owner_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active client-policy links the report uses to identify owners."""
    return get_owner_links(Book.from_folder(spark, data_dir), active_only=True)


def distinct_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates caused by feed resends; a policy can still have multiple rows."""
    return Book.from_folder(spark, data_dir).submissions.distinct()


def held_digital_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return currently held policies on the configured digital plans."""
    return Book.from_folder(spark, data_dir).policies.filter(is_digital() & is_held())


def valid_non_digital_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return policies eligible as upsells, excluding those with a null plan or status."""
    return Book.from_folder(spark, data_dir).policies.filter(
        is_valid_sale() & ~is_digital()
    )


def digital_family_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return policies the mart classifies as digital sales by plan code prefix."""
    return Book.from_folder(spark, data_dir).policies.filter(in_digital_family())


def recent_policies(
    spark: SparkSession, data_dir: str, run_date: date = rules.CLOSING_DATE
) -> DataFrame:
    """Return policies in the mart's lookback window, including future-dated ones."""
    is_recent = in_recent_years("pol_iss_dt", run_date, rules.MART_YEARS_BACK)
    return Book.from_folder(spark, data_dir).policies.filter(is_recent)


def partner_bank_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agents located at partner banks that have bank-specific margins."""
    is_partner_bank = " OR ".join(
        f"loc_code LIKE '{prefix}%'" for prefix in rules.PARTNER_BANK_ROUTES
    )
    return Book.from_folder(spark, data_dir).agents.filter(is_partner_bank)


def unlocated_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return policies with an unknown writing agent or location, whose margin is set by channel."""
    book = Book.from_folder(spark, data_dir)
    joined_df = with_writing_location(book.policies, book)
    return joined_df.filter("loc_code IS NULL").select(
        "pol_num", "wa_cd_1", "dist_chnl_cd"
    )


def lowest_band_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return owners in the APE band of the lowest VIP tier, which also has a tenure requirement."""
    *_, next_tier, lowest_tier = rules.VIP_TIERS
    in_band = f"tot_ape >= {lowest_tier.min_ape} AND tot_ape < {next_tier.min_ape}"
    return aggregate_holdings(Book.from_folder(spark, data_dir)).filter(in_band)


def first_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot rows that match their owner's first purchase date."""
    book = Book.from_folder(spark, data_dir)
    joined_df = lookup_join(
        book.policy_snapshot,
        get_first_purchases(book),
        ["po_num", "frst_iss_dt"],
        "inner",
    )
    return joined_df.select("po_num", "pol_num", "frst_iss_dt")
