"""Digital sales and buyers over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.functions.codes import is_held
from covermart.functions.dates import is_campaign_day, is_window_over
from covermart.functions.money import MONEY, total
from covermart.operators.joins import lookup_join
from covermart.operators.temporal import fill_calendar
from covermart.plans.customers import with_new_customer_flag
from covermart.plans.purchases import build_buyer_journeys, build_purchases
from covermart.rules import CLOSING_DATE, UPSELL_DAYS
from covermart.sources.book import Book

ROLLING_DAYS = (1, 30, UPSELL_DAYS)


def summarize_monthly_sales(book: Book) -> DataFrame:
    """Return gap-filled monthly sales per digital plan, with YTD and prior-year premium."""
    digital_purchases = build_purchases(book).filter("is_digital")
    monthly_sales = (
        with_new_customer_flag(digital_purchases, book, "issue_date")
        .groupBy("pol_num", "plan_code", "issue_date", "premium")
        .agg(expr("bool_or(new_ind = 'Y') AS has_new_buyer"))
        .groupBy("plan_code", expr("last_day(issue_date) AS sales_month"))
        .agg(
            expr("count(*) AS policies"),
            expr("count_if(has_new_buyer) AS new_customer_policies"),
            total("premium").alias("premium"),
        )
    )
    ytd_window = "PARTITION BY plan_code, year(sales_month) ORDER BY sales_month"
    return fill_calendar(
        monthly_sales, "sales_month", "month", series="plan_code"
    ).selectExpr(
        "*",
        f"cast(sum(premium) OVER ({ytd_window}) AS {MONEY}) AS premium_ytd",
        "lag(premium, 12) OVER (PARTITION BY plan_code ORDER BY sales_month) AS premium_prior_year",
    )


def count_rolling_buyers(purchases: DataFrame) -> DataFrame:
    """Return exact daily counts of distinct digital buyers over the last 1, 30 and 180 days.

    Each purchase date opens an interval that ends by the client's next one. A client's intervals
    never overlap, so plain sums replace distinct counts. Intervals are pre-aggregated before being
    exploded into the days they cover.
    """
    client_window = "PARTITION BY cli_num ORDER BY issue_date"
    days_to_next = f"datediff(lead(issue_date) OVER ({client_window}), issue_date)"
    daily_counts = (
        purchases.filter("is_digital")
        .select("cli_num", "issue_date")
        .distinct()
        .selectExpr(
            "issue_date",
            f"least({days_to_next}, {max(ROLLING_DAYS)}) AS span",
            f"row_number() OVER ({client_window}) = 1 AS is_first",
        )
        .groupBy("issue_date", "span")
        .agg(expr("count(*) AS clients"), expr("count_if(is_first) AS newcomers"))
        .withColumn("age", expr("explode(sequence(0, span - 1))"))
        .groupBy(expr("date_add(issue_date, age) AS calendar_date"))
        .agg(
            expr("sum(if(age = 0, newcomers, 0)) AS first_time_buyers"),
            *[
                expr(f"sum(if(age < {n}, clients, 0)) AS buyers_{n}d")
                for n in ROLLING_DAYS
            ],
        )
    )
    return fill_calendar(daily_counts, "calendar_date", "day", spanning="buyers_1d > 0")


def compare_campaign_buyers(book: Book, run_date: date) -> DataFrame:
    """Compare buyers acquired on campaign days with other buyers, by first plan.

    Only buyers whose upsell window has closed are included. ``buyers_per_day`` averages over days
    with at least one buyer, and ``held_rate`` is the share whose first digital policy is in force.
    """
    buyers = build_buyer_journeys(build_purchases(book)).filter(
        is_window_over("start_date", run_date)
    )
    statuses = book.policies.select(
        expr("pol_num AS start_pol_num"), is_held().alias("is_held")
    )
    return (
        lookup_join(buyers, statuses, ["start_pol_num"], "inner")
        .groupBy("plan_code", is_campaign_day("start_date").alias("on_campaign_day"))
        .agg(
            expr("count(*) AS buyers"),
            expr("count(*) / count(DISTINCT start_date) AS buyers_per_day"),
            expr("count_if(is_held) / count(*) AS held_rate"),
            expr(
                f"count_if(days_to_upsell <= {UPSELL_DAYS}) / count(*) AS upsell_rate"
            ),
            expr("double(sum(upsell_premium)) / count(*) AS upsell_premium_per_buyer"),
        )
    )


def campaign_day_quality(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Compare retention and upsell rates between campaign-day buyers and other buyers."""
    return compare_campaign_buyers(Book.from_folder(spark, data_dir), run_date)


def digital_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly digital sales per plan in ``data_dir``."""
    return summarize_monthly_sales(Book.from_folder(spark, data_dir))


def rolling_digital_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of recent digital buyers, who are candidates for an upsell."""
    return count_rolling_buyers(build_purchases(Book.from_folder(spark, data_dir)))
