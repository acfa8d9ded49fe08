"""Date arithmetic, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

from covermart.rules import UPSELL_DAYS


def in_recent_years(date_col: str, run_date: date, years_back: int) -> Column:
    """Check whether the date is on or after 1 January, ``years_back`` years before the run date."""
    return expr(f"{date_col} >= DATE '{date(run_date.year - years_back, 1, 1)}'")


def quarter_label(date_col: str, quarters_back: int = 0) -> Column:
    """Format the date's quarter, shifted back by ``quarters_back``, like ``2022 Q3``."""
    shifted = f"add_months({date_col}, {-3 * quarters_back})"
    return expr(f"concat(year({shifted}), ' Q', quarter({shifted}))")


def calendar_months_between(end_col: str, start_col: str) -> Column:
    """Count the month boundaries between two dates."""
    return expr(
        f"12 * (year({end_col}) - year({start_col})) + month({end_col}) - month({start_col})"
    )


def whole_months_after(start_col: str, months: int) -> Column:
    """Return the first date by which ``months`` whole months have elapsed since ``start_col``.

    This is normally the same day of the month. If the target month is too short, the result is its
    last day when ``start_col`` is also a month end, and the first of the next month otherwise.
    """
    shifted = f"add_months({start_col}, {months})"
    needs_extra_day = (
        f"day({shifted}) < day({start_col}) AND {start_col} != last_day({start_col})"
    )
    return expr(f"date_add({shifted}, int({needs_extra_day}))")


def is_window_over(start_col: str, run_date: date) -> Column:
    """Check whether the upsell window starting on ``start_col`` has elapsed by the run date."""
    return expr(f"{start_col} <= DATE '{run_date - timedelta(days=UPSELL_DAYS)}'")


def is_campaign_day(date_col: str) -> Column:
    """Check whether the day equals the month (e.g. 11/11), when online partners run campaigns."""
    return expr(f"day({date_col}) = month({date_col})")
