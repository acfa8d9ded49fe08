"""Build the mart and the report in one run, for example from existing warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from covermart.functions.money import total
from covermart.jobs.mart import MartRefresh
from covermart.jobs.report import store_report
from covermart.sources.book import Book
from covermart.storage.database import Database
from covermart.threads import run_in_parallel


def refresh_datasets(
    book: Book, database: Database, output: str, run_date: date | None = None
) -> DataFrame:
    """Refresh the mart, store the report under ``output``, and return monthly totals of both.

    All source schemas are validated before either dataset is written.
    """
    refresh = MartRefresh.begin(book, database, run_date)
    jobs = (refresh.finish, lambda: store_report(book, output, refresh.run_date))
    mart, report = run_in_parallel(book.spark, lambda job: job(), jobs)
    return _monthly_totals(mart, "mart").unionByName(_monthly_totals(report, "report"))


def _monthly_totals(df: DataFrame, dataset: str) -> DataFrame:
    """Return monthly totals and counts that reveal timestamp, month-end or first-purchase errors."""
    issue_month = expr("last_day(pol_iss_dt) AS issue_month")
    return df.groupBy(lit(dataset).alias("dataset"), issue_month).agg(
        expr("count(*) AS row_count"),
        expr("count(api_import_time) AS imported_rows"),
        expr("count_if(agent_tier != 'Unknown') AS tiered_rows"),
        expr("count_if(new_ind = 'Y') AS new_rows"),
        *[
            total(column).alias(column)
            for column in ("batch_trxn_amt", "nbv", "nbv_upsell")
        ],
    )
