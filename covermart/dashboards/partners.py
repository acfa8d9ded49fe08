"""Application funnel and import lag metrics for each online partner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, expr, isnotnull, lit

from covermart.functions.codes import is_held, is_valid_sale
from covermart.plans.enrichment import get_first_imports
from covermart.sources.book import Book


def build_funnel(book: Book) -> DataFrame:
    """Count imported, matched, issued and in-force cases by source and first import month."""
    is_issued = is_valid_sale() & isnotnull("pol_iss_dt")
    policies = book.policies.withColumns(
        {"is_known": lit(True), "is_issued": is_issued, "is_held": is_held()}
    )
    return (
        get_first_imports(book)
        .join(policies, "pol_num", "left")
        .groupBy("source", expr("last_day(api_import_time) AS import_month"))
        .agg(
            expr("count(*) AS cases"),
            expr("count(is_known) AS with_policy"),
            expr("count_if(is_issued) AS issued"),
            expr("count_if(is_issued AND is_held) AS held"),
            expr(
                "avg(datediff(pol_iss_dt, api_import_time)) FILTER (WHERE is_issued)"
                " AS mean_days_to_issue"
            ),
        )
    )


def compute_import_lag(submissions: DataFrame) -> DataFrame:
    """Compute import lag in days and count late-arriving rows by source and payment month.

    A row is late if it was imported after its payment month ended. The exact percentiles store one
    count per distinct lag, so the date range bounds their memory use.
    """
    return (
        submissions.withColumn("days", datediff("api_import_time", "batch_trxn_dt"))
        .filter("days IS NOT NULL")
        .groupBy("source", expr("last_day(batch_trxn_dt) AS paid_month"))
        .agg(
            expr("count(*) AS feed_rows"),
            expr("median(days) AS median_days"),
            expr("percentile(days, 0.95) AS p95_days"),
            expr("max(days) AS max_days"),
            expr(
                "count_if(date(api_import_time) > last_day(batch_trxn_dt)) AS after_month_end"
            ),
        )
    )


def feed_import_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's import lag, which shows how long monthly figures stay provisional."""
    return compute_import_lag(Book.from_folder(spark, data_dir).submissions)


def submission_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's application funnel, from import to in-force policy."""
    return build_funnel(Book.from_folder(spark, data_dir))
