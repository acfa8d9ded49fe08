"""Measure the overcounting caused by summing amounts directly over the mart's rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.functions.money import total
from covermart.plans.follow_on import FollowOns
from covermart.plans.mart import build_follow_ons
from covermart.rules import CLOSING_DATE
from covermart.sources.book import Book


def measure_overcounts(mart: FollowOns) -> DataFrame:
    """Compare the sum over all rows with the sum of per-policy maximums, by month and measure.

    Each amount is multiplied by its row count, which avoids expanding the mart's rows.
    """
    sales = mart.counted_sales().selectExpr(
        "reporting_date",
        "pol_num AS item",
        "copies",
        "stack(2, 'batch_trxn_amt', batch_trxn_amt, 'nbv', nbv) AS (measure, amount)",
    )
    upsells = mart.credited_upsells().selectExpr(
        "sale_month",
        "cc_upsell",
        "aggregate(waits, 0L, (copies, wait) -> copies + wait.sales)",
        "stack(2, 'ape_upsell', nvl(ape_upsell, 0), 'nbv_upsell', nvl(nbv_upsell, 0))",
    )
    return (
        sales.union(upsells)
        .groupBy("reporting_date", "measure", "item")
        .agg(expr("sum(amount * copies) AS repeated"), expr("max(amount) AS once"))
        .groupBy("reporting_date", "measure")
        .agg(total("repeated").alias("plain_sum"), total("once").alias("counted_once"))
        .withColumn(
            "inflation", expr("try_divide(double(plain_sum), double(counted_once))")
        )
    )


def mart_overcount_audit(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Measure how much a dashboard would overcount by summing the mart built from ``data_dir``."""
    return measure_overcounts(
        build_follow_ons(Book.from_folder(spark, data_dir), run_date)
    )
