"""Identify upsells that replace a terminated policy and therefore overstate the premium added."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.functions.money import MONEY, total
from covermart.operators.joins import lookup_join
from covermart.operators.sizing import computed_once
from covermart.plans.purchases import build_purchases
from covermart.plans.statuses import get_daily_statuses
from covermart.rules import CLOSING_DATE
from covermart.sources.book import Book
from covermart.upsell.attribution import attribute_single_touch

# Maximum days before or after a policy's termination for an upsell to count as its replacement.
REPLACEMENT_DAYS = 180


def compute_net_upsells(book: Book, run_date: date) -> DataFrame:
    """Return each upsell with the count and premium of policies it replaces, and its net premium.

    Each terminated non-digital purchase is matched to the client's later upsell closest to its end
    date, with ties going to the earliest. The match uses an array of the client's upsell days,
    bounded at one entry per calendar day, which avoids a many-to-many join of purchases to upsells.
    """
    purchases_df = computed_once(build_purchases(book))
    upsells_df = computed_once(attribute_single_touch(purchases_df))
    end_dates_df = (
        get_daily_statuses(book, run_date)
        .groupBy("pol_num")
        .agg(
            expr("max(change_dt) AS end_date"), expr("max_by(held, change_dt) AS held")
        )
        .filter("NOT held")
    )
    upsell_days_df = (
        upsells_df.groupBy("cli_num", "issue_date")
        .agg(expr("min(upsell_pol_num) AS pol_num"))
        .groupBy("cli_num")
        .agg(expr("collect_list(struct(issue_date, pol_num)) AS days"))
    )
    nearest_upsell_sql = """array_min(transform(
        filter(days, day -> day.issue_date > issue_date),
        day -> struct(abs(datediff(day.issue_date, end_date)) AS distance, day AS day)
    ))"""
    terminated_df = lookup_join(
        purchases_df.filter("NOT is_digital"),
        end_dates_df,
        ["pol_num"],
        "inner",
        like=purchases_df,
    )
    replaced_df = (
        lookup_join(
            terminated_df, upsell_days_df, ["cli_num"], "inner", like=purchases_df
        )
        .withColumn("nearest", expr(nearest_upsell_sql))
        .filter(f"nearest.distance <= {REPLACEMENT_DAYS}")
        .groupBy("cli_num", expr("nearest.day.pol_num AS upsell_pol_num"))
        .agg(expr("count(*) AS policies"), total("premium").alias("lost"))
    )
    return upsells_df.join(
        replaced_df, ["cli_num", "upsell_pol_num"], "left"
    ).selectExpr(
        "cli_num",
        "upsell_pol_num",
        "premium",
        "nvl(policies, 0) AS replaced_policies",
        "nvl(lost, 0) AS replaced_premium",
        f"cast(premium - nvl(lost, 0) AS {MONEY}) AS net_premium",
    )


def upsell_replacements(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Return the upsells in ``data_dir`` with their premium net of replaced policies."""
    return compute_net_upsells(Book.from_folder(spark, data_dir), run_date)
