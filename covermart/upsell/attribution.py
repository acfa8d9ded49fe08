"""Attribute upsells to preceding digital sales.

A digital purchase is a *touch* for each non-digital purchase that follows within the upsell window.
Range frames over each client's daily totals give the same results without materializing the pairs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.functions.money import MONEY
from covermart.operators.joins import lookup_join
from covermart.operators.sizing import materialize_if_needed
from covermart.plans.purchases import aggregate_daily_purchases, build_purchases
from covermart.rules import UPSELL_DAYS
from covermart.sources.book import Book

_CLIENT_DAY_WINDOW = "PARTITION BY cli_num ORDER BY day"
_LOOKBACK_WINDOW = (
    f"({_CLIENT_DAY_WINDOW} RANGE BETWEEN {UPSELL_DAYS} PRECEDING AND 1 PRECEDING)"
)
_LOOKAHEAD_WINDOW = (
    f"({_CLIENT_DAY_WINDOW} RANGE BETWEEN 1 FOLLOWING AND {UPSELL_DAYS} FOLLOWING)"
)


def count_daily_touches(purchases_df: DataFrame) -> DataFrame:
    """Aggregate purchases by client and day, and count the ``touches`` in each lookback window."""
    return aggregate_daily_purchases(purchases_df).withColumn(
        "touches", expr(f"nvl(sum(digital) OVER {_LOOKBACK_WINDOW}, 0)")
    )


def attribute_single_touch(purchases_df: DataFrame) -> DataFrame:
    """Return one row per upsell with its first and last touch, so totals are not double-counted."""
    purchases_df = materialize_if_needed(purchases_df)
    upsell_days_df = (
        count_daily_touches(purchases_df)
        .selectExpr(
            "cli_num",
            "issue_date",
            "others",
            "touches",
            f"first(opener.pol_num, true) OVER {_LOOKBACK_WINDOW} AS first_touch_pol_num",
            f"last(closer, true) OVER {_LOOKBACK_WINDOW} AS last_touch_pol_num",
            f"day - max(if(digital > 0, day, NULL)) OVER {_LOOKBACK_WINDOW} AS days_since_last_touch",
        )
        .filter("others > 0 AND touches > 0")
    )
    non_digital_df = purchases_df.filter("NOT is_digital")
    return lookup_join(
        non_digital_df, upsell_days_df, ["cli_num", "issue_date"], "inner"
    ).selectExpr(
        "cli_num",
        "pol_num AS upsell_pol_num",
        "issue_date",
        "premium",
        "touches",
        "first_touch_pol_num",
        "last_touch_pol_num",
        "days_since_last_touch",
    )


def shared_credit(purchases_df: DataFrame) -> DataFrame:
    """Attribute upsell premium to each digital purchase, in full and split evenly across touches."""
    purchases_df = materialize_if_needed(purchases_df)
    daily_credit_df = (
        count_daily_touches(purchases_df)
        .selectExpr(
            "cli_num",
            "issue_date",
            "digital",
            f"sum(others) OVER {_LOOKAHEAD_WINDOW} AS upsells",
            f"sum(other_premium) OVER {_LOOKAHEAD_WINDOW} AS in_full",
            f"sum(try_divide(double(other_premium), touches)) OVER {_LOOKAHEAD_WINDOW} AS shared",
        )
        .filter("digital > 0 AND upsells > 0")
    )
    digital_df = purchases_df.filter("is_digital")
    return lookup_join(
        digital_df, daily_credit_df, ["cli_num", "issue_date"]
    ).selectExpr(
        "cli_num",
        "pol_num",
        "nvl(upsells, 0) AS upsells",
        f"nvl(cast(in_full AS {MONEY}), 0) AS full_credit",
        "nvl(shared, 0) AS shared_credit",
    )


def upsell_single_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-touch and last-touch attribution for the upsells in ``data_dir``."""
    return attribute_single_touch(build_purchases(Book.from_folder(spark, data_dir)))


def upsell_shared_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full-credit and linear attribution for the digital sales in ``data_dir``."""
    return shared_credit(build_purchases(Book.from_folder(spark, data_dir)))
