"""Temporal joins and date gap filling.

Window partitions hold one row per key and date, so the date range bounds their size even for hot
keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from covermart.functions.dates import whole_months_after
from covermart.operators.joins import lookup_join, many_to_many_join
from covermart.operators.sizing import computed_once, materialize_if_needed
from covermart.storage.scratch import materialize
from covermart.threads import run_in_parallel


def join_following(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_date: str,
    right_date: str,
    days: int,
    how: str = "left",
) -> DataFrame:
    """Range-join each left row to right rows with the same key dated 1 to ``days`` days later.

    Dates are grouped into bins of ``days`` days, and each right row is replicated to the one or two
    bins that can contain its matches. Rows are therefore compared within a bin rather than across
    the key's full history. Skewed bins are salted.
    """

    def bin_sql(day: str, days_before: int = 0) -> str:
        return f"floor((unix_date({day}) - {days_before}) / {days})"

    candidate_bins = (
        f"explode(sequence({bin_sql(right_date, days)}, {bin_sql(right_date, 1)}))"
    )
    left, right = run_in_parallel(left.sparkSession, computed_once, [left, right])
    return many_to_many_join(
        left.withColumn("_period", expr(bin_sql(left_date))),
        right.withColumn("_period", expr(candidate_bins)),
        [key, "_period"],
        how,
        condition=expr(f"datediff({right_date}, {left_date}) BETWEEN 1 AND {days}"),
        condition_reads=[right_date],
    ).drop("_period")


def join_effective_rates(
    df: DataFrame,
    rates: DataFrame,
    key: str,
    day: str,
    start: str,
    months: int,
    like: DataFrame | None = None,
) -> DataFrame:
    """Left-join the key's rates that took effect less than ``months`` whole months before ``day``.

    Rates expire and may overlap, so a row can match zero or more. Each rate is exploded into the
    calendar months it covers, which turns the range join into an equi-join.
    """
    month_ends = f"explode(transform(sequence(0, {months}), n -> last_day(add_months({start}, n))))"
    rates_with_expiry = rates.withColumn("_expiry", whole_months_after(start, months))
    return lookup_join(
        df.withColumn("_month", expr(f"last_day({day})")),
        rates_with_expiry.withColumn("_month", expr(month_ends)),
        [key, "_month"],
        condition=expr(f"{day} >= {start} AND {day} < _expiry"),
        like=like,
    ).drop("_month", "_expiry")


def join_as_of(
    df: DataFrame, events: DataFrame, key: str, day: str, **aggs: str
) -> DataFrame:
    """Left-join cumulative aggregates of the key's ``events`` as of each row's ``day``, inclusive.

    ``day`` names the date column on both sides. ``aggs`` maps each value column of ``events`` to
    ``sum``, ``min`` or ``max``. To avoid a many-to-many join, the lookup dates are unioned with the
    events and aggregated in a single window pass per key.
    """
    return _join_window_aggregates(
        df, events, key, day, "UNBOUNDED PRECEDING AND CURRENT ROW", aggs
    )


def join_upcoming(
    df: DataFrame, events: DataFrame, key: str, day: str, days: int, **aggs: str
) -> DataFrame:
    """Like ``join_as_of``, but for the events 1 to ``days`` days after the row's ``day``."""
    return _join_window_aggregates(
        df, events, key, day, f"1 FOLLOWING AND {days} FOLLOWING", aggs
    )


def _join_window_aggregates(
    df: DataFrame,
    events: DataFrame,
    key: str,
    day: str,
    frame: str,
    aggs: dict[str, str],
) -> DataFrame:
    df = materialize_if_needed(df)
    over_clause = (
        f"OVER (PARTITION BY {key} ORDER BY unix_date({day}) RANGE BETWEEN {frame})"
    )
    aggregated = (
        df.selectExpr(key, day, "true AS _asked")
        .unionByName(events, allowMissingColumns=True)
        .filter(f"{key} IS NOT NULL AND {day} IS NOT NULL")
        .groupBy(key, day)
        .agg(
            *[
                expr(f"{func}({c}) AS {c}")
                for c, func in {**aggs, "_asked": "max"}.items()
            ]
        )
        .withColumns(
            {c: expr(f"{func}({c}) {over_clause}") for c, func in aggs.items()}
        )
        .filter("_asked")
        .drop("_asked")
    )
    return lookup_join(df, aggregated, [key, day])


def fill_calendar(
    totals: DataFrame,
    day: str,
    unit: str,
    series: str | None = None,
    spanning: str = "true",
) -> DataFrame:
    """Join ``totals`` to a daily or month-end date spine, filling gaps with zeros.

    The spine runs from the earliest to the latest date among rows matching ``spanning``. If
    ``series`` names a low-cardinality column, each of its values gets the full date range.
    """
    totals = materialize(totals)
    date_sequences = {
        "day": "sequence(_first, _last)",
        "month": "transform(sequence(trunc(_first, 'MM'), _last, INTERVAL 1 MONTH),"
        " month -> last_day(month))",
    }
    keys = [series] if series else []
    date_bounds = [f"min({day}) AS _first", f"max({day}) AS _last"]
    date_spine = (
        totals.filter(spanning)
        .selectExpr(*date_bounds, *[f"collect_set({key}) AS {key}" for key in keys])
        .selectExpr(*keys, f"explode({date_sequences[unit]}) AS {day}")
    )
    if series:
        date_spine = date_spine.withColumn(series, explode(series))
    return date_spine.join(totals, [*keys, day], "left").fillna(0)
