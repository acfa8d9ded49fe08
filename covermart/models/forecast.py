"""Daily sales forecasts for the digital plans."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermart.functions.dates import is_campaign_day
from covermart.plans.purchases import build_purchases
from covermart.rules import CLOSING_DATE
from covermart.sources.book import Book
from covermart.storage.scratch import materialize

FORECAST_FROM = date(2023, 10, 1)

# Days of history at which a plan's trend slope is shrunk by half. Shrinkage fades quickly after.
_SHRINKAGE_DAYS = 180


def count_daily_sales(
    purchases: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count policies per digital plan and day through ``last_day``, filling gaps with zero.

    Only plans first sold before ``first_day`` are included.
    """
    daily_sales = materialize(
        purchases.filter("is_digital")
        .groupBy("plan_code", F.expr("issue_date AS calendar_date"))
        .agg(F.expr("count(DISTINCT pol_num) AS actual_policies"))
    )
    return (
        daily_sales.groupBy("plan_code")
        .agg(F.expr("min(calendar_date) AS launch"))
        .filter(f"launch < DATE '{first_day}'")
        .selectExpr(
            "plan_code",
            f"explode(sequence(launch, DATE '{last_day}')) AS calendar_date",
        )
        .join(daily_sales, ["plan_code", "calendar_date"], "left")
        .fillna(0)
    )


def forecast_sales(purchases: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Forecast each plan's daily policy count for a date range, using only earlier history.

    Sales are modelled as a per-plan linear trend multiplied by weekday and campaign factors. The
    factors are shared by all plans and estimated against a 13-week moving average. All window
    functions run on data aggregated to one row per plan and day.
    """

    def smoothed_ratio_sql(actual: str, expected: str, partition_by: str) -> str:
        sums = [
            f"sum({expr}) OVER (PARTITION BY {partition_by})"
            for expr in (actual, expected)
        ]
        return f"({sums[0]} + 1) / ({sums[1]} + 1)"

    moving_window = "PARTITION BY plan_code ORDER BY day RANGE BETWEEN 45 PRECEDING AND 45 FOLLOWING"
    weekday_factor = smoothed_ratio_sql(
        "ordinary", "nvl2(ordinary, level, NULL)", "weekday(calendar_date)"
    )
    campaign_factor = smoothed_ratio_sql(
        "seen", "nvl2(seen, level * weekday_factor, NULL)", "is_campaign"
    )
    plan_window = "OVER (PARTITION BY plan_code)"
    regularized_sxx = (
        f"regr_sxx(adjusted, day) {plan_window} + {_SHRINKAGE_DAYS**3 / 12}D"
    )
    slope = f"regr_sxy(adjusted, day) {plan_window} / ({regularized_sxx})"
    trend = f"(avg(adjusted) {plan_window} + (day - regr_avgx(adjusted, day) {plan_window}) * {slope})"
    return (
        count_daily_sales(purchases, first_day, last_day)
        .withColumn("is_campaign", is_campaign_day("calendar_date"))
        .withColumn("day", F.expr(f"datediff(calendar_date, DATE '{first_day}')"))
        .withColumn("seen", F.expr("if(day < 0, actual_policies, NULL)"))
        .withColumn("ordinary", F.expr("if(is_campaign, NULL, seen)"))
        .withColumn("level", F.expr(f"avg(ordinary) OVER ({moving_window})"))
        .withColumn("weekday_factor", F.expr(f"nvl({weekday_factor}, 1)"))
        .withColumn("factor", F.expr(f"weekday_factor * nvl({campaign_factor}, 1)"))
        .withColumn("adjusted", F.expr("seen / factor"))
        .selectExpr(
            "plan_code",
            "calendar_date",
            "actual_policies",
            f"greatest({trend} * factor, 0) AS forecast_policies",
        )
        .filter(f"calendar_date >= DATE '{first_day}'")
    )


def digital_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FORECAST_FROM,
    last_day: date = CLOSING_DATE,
) -> DataFrame:
    """Return forecast and actual daily digital sales, for one quarter by default."""
    return forecast_sales(
        build_purchases(Book.from_folder(spark, data_dir)), first_day, last_day
    )
