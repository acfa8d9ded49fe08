"""Apply margin revisions to the stored mart."""

from datetime import date
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from covermart.functions.codes import in_digital_family
from covermart.functions.dates import quarter_label
from covermart.functions.money import total
from covermart.jobs.mart import MART
from covermart.jobs.mart_merge import MartMerge
from covermart.jobs.report import get_affected_months
from covermart.operators.joins import semi_join
from covermart.rules import MARGIN_COLUMNS, MART_UPSELL
from covermart.sources.book import Book
from covermart.storage.database import Database
from covermart.storage.scratch import materialize

_RATE_KEY = ["plan_code", "effective_qtr"]


def with_revised_margins(book: Book, up_to: date) -> Book:
    """Return the book with the latest revision per plan and quarter published by ``up_to``.

    Revisions are upserted: all rows for the plan and quarter are replaced by a single row with
    their earliest effective date, or a new row is inserted. Ties within a release are broken by
    the highest ``revision_id``.
    """
    latest_revision_sql = f"max_by(struct({', '.join(MARGIN_COLUMNS)}), struct(published_dt, revision_id))"
    effective_dates = book.margin_history.groupBy(_RATE_KEY).agg(
        expr("min(effective_date) AS effective_date")
    )
    latest_revisions = (
        book.margin_revisions.filter(f"published_dt <= DATE '{up_to}'")
        .dropna(subset=_RATE_KEY)
        .groupBy(_RATE_KEY)
        .agg(expr(f"{latest_revision_sql} AS newest"))
        .select(*_RATE_KEY, "newest.*")
    )
    unchanged_margins = book.margin_history.join(
        latest_revisions, _RATE_KEY, "left_anti"
    )
    margins = unchanged_margins.unionByName(
        latest_revisions.join(effective_dates, _RATE_KEY, "left")
    )
    return book.replace(margin_history=materialize(margins))


def with_merged_revisions(book: Book, database: Database) -> Book:
    """Return the book with the revisions already in the mart, so later merges don't revert them."""
    revised_up_to = database.note("revised_up_to", MART)
    return (
        with_revised_margins(book, date.fromisoformat(revised_up_to))
        if revised_up_to
        else book
    )


def merge_release(book: Book, database: Database, release_date: date) -> None:
    """Rebuild each sale for which a release revises its own margin or that of an upsell.

    Sales are rebuilt rather than adjusted, so the merge is idempotent.
    """
    book.check_schemas("margin_revisions")
    up_to = max(release_date.isoformat(), database.note("revised_up_to", MART))
    merge = MartMerge(with_revised_margins(book, date.fromisoformat(up_to)), database)
    keyed_policies = book.policies.withColumns(
        {
            "plan_code": col("plan_code_base"),
            "effective_qtr": quarter_label("pol_iss_dt", MART_UPSELL.lagged_quarters),
        }
    )
    release = book.margin_revisions.filter(f"published_dt = DATE '{release_date}'")
    revised_policies = materialize(semi_join(keyed_policies, release.select(_RATE_KEY)))
    sales_with_revised_upsells = semi_join(
        merge.stored_rows(get_affected_months(revised_policies)),
        revised_policies.selectExpr("pol_num AS cc_upsell"),
    )
    database.set_notes(MART, revised_up_to=up_to)
    revised_sales = revised_policies.filter(in_digital_family())
    merge.rebuild(
        revised_sales.select("pol_num").union(
            sales_with_revised_upsells.select("pol_num")
        )
    )


def merge_releases(book: Book, database: Database, since: date = date.min) -> DataFrame:
    """Merge the releases published on or after ``since``, oldest first.

    Returns:
        Row counts and NBV totals per plan and reporting month, before and after all the merges.
    """
    merge = MartMerge(book, database)

    def aggregate_totals(suffix: str) -> DataFrame:
        return (
            merge.stored_rows()
            .groupBy("plan_code", "reporting_date")
            .agg(
                expr(f"count(*) AS rows_{suffix}"),
                total("nbv").alias(f"nbv_{suffix}"),
                total("nbv_upsell").alias(f"nbv_upsell_{suffix}"),
            )
        )

    totals_before = materialize(aggregate_totals("before"))
    releases = (
        book.margin_revisions.select("published_dt").dropna().distinct().collect()
    )
    for release_date in sorted(
        published_dt for (published_dt,) in releases if published_dt >= since
    ):
        merge_release(book, database, release_date)
    metric_columns = map(
        "_".join, product(("rows", "nbv", "nbv_upsell"), ("before", "after"))
    )
    return (
        aggregate_totals("after")
        .join(totals_before, ["plan_code", "reporting_date"], "left")
        .selectExpr(
            "plan_code",
            "reporting_date",
            *[f"nvl({c}, 0) AS {c}" for c in metric_columns],
        )
    )
