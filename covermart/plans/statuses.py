"""Point-in-time policy status, derived from the status change history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from covermart.functions.codes import is_held
from covermart.sources.book import Book


def get_daily_statuses(book: Book, run_date: date) -> DataFrame:
    """Return each policy's ``held`` flag effective from each ``change_dt`` up to the run date.

    Same-day changes are deduplicated by latest ``recorded_at``, then by highest status code.
    """
    return (
        book.policy_status_history.filter("pol_stat_cd IS NOT NULL")
        .filter(f"change_dt <= DATE '{run_date}'")
        .groupBy("pol_num", "change_dt")
        .agg(expr("max(struct(recorded_at, pol_stat_cd)).pol_stat_cd AS pol_stat_cd"))
        .select("pol_num", "change_dt", is_held().alias("held"))
    )


def build_status_timelines(book: Book, run_date: date) -> DataFrame:
    """Collect each policy's statuses into a sorted ``timeline``, bounded to one entry per day."""
    timeline = expr("sort_array(collect_list(struct(change_dt, held))) AS timeline")
    return get_daily_statuses(book, run_date).groupBy("pol_num").agg(timeline)


def is_held_on_sql(as_of_date: str) -> str:
    """Return SQL for the ``timeline``'s held flag as of a date, null if there is no status yet."""
    return f"try_element_at(filter(timeline, step -> step.change_dt <= {as_of_date}), -1).held"
