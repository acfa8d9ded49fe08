"""Store the submission report and incrementally update its monthly partitions."""

from calendar import monthrange
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, last_day

from covermart.functions.codes import is_digital
from covermart.plans.purchases import filter_valid_sales
from covermart.plans.report import build_report
from covermart.rules import REPORT_YEARS_BACK, UPSELL_DAYS
from covermart.sources.book import Book
from covermart.storage.monthly import BY_ISSUE_MONTH
from covermart.storage.notes import MetadataStore
from covermart.storage.scratch import materialize

SOURCES = (
    "policies",
    "policy_clients",
    "submissions",
    "policy_snapshot",
    "agents",
    "agent_scorecard",
    "margin_history",
    "plan_map",
)
_REPORT = "submission_report"


def store_report(book: Book, output: str, run_date: date | None = None) -> DataFrame:
    """Store the report by issue month as ``<output>/submission_report``, and read it back."""
    book.check_schemas(*SOURCES)
    run_date = run_date or date.today()
    report = build_report(book, run_date)
    BY_ISSUE_MONTH.write(report, _folder(output))
    _notes(book, output).write(_REPORT, {"run_date": run_date.isoformat()})
    return BY_ISSUE_MONTH.read(book.spark, _folder(output), report.schema)


def apply_new_policies(
    book: Book, output: str, new_policies: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Overwrite the partitions affected by ``new_policies``, which must already be in ``book``.

    Months that have entered or left the reporting window since the last run are also overwritten.
    Partitions are rebuilt from the sources rather than patched, so the job is idempotent and safe
    to retry after a failure. Returns the full stored report.
    """
    book.check_schemas(*SOURCES)
    run_date = run_date or date.today()
    metadata = _notes(book, output)
    if not (last_run_date := metadata.read(_REPORT).get("run_date")):
        raise RuntimeError(f"No report has been stored in {output}.")
    shifted_months = _get_shifted_months(date.fromisoformat(last_run_date), run_date)
    months = get_affected_months(new_policies) | shifted_months
    relevant_policies = _get_policies_for_months(book.policies, months)
    rebuilt_rows = materialize(
        build_report(book.replace(policies=relevant_policies), run_date)
    )
    BY_ISSUE_MONTH.replace_months(rebuilt_rows, _folder(output), months)
    metadata.write(_REPORT, {"run_date": run_date.isoformat()})
    return BY_ISSUE_MONTH.read(book.spark, _folder(output), rebuilt_rows.schema)


def get_affected_months(new_policies: DataFrame) -> set[date]:
    """Return the issue months of digital sales and the upsell lookback months of other sales."""
    window_start = f"if(is_digital, issue_date, date_sub(issue_date, {UPSELL_DAYS}))"
    window_end = "if(is_digital, issue_date, date_sub(issue_date, 1))"
    months_sql = f"explode(sequence(trunc({window_start}, 'MM'), {window_end}, INTERVAL 1 MONTH))"
    return BY_ISSUE_MONTH.months(
        filter_valid_sales(new_policies).selectExpr(f"{months_sql} AS pol_iss_dt")
    )


def diff_reports_by_month(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of the report as multisets of rows, for each issue month in ``after``.

    Each row is reduced to a SHA-256 digest of all its values before the shuffle.
    """
    string_casts = ", ".join(f"string({column})" for column in after.columns)
    digest_sql = f"unhex(sha2(to_json(array({string_casts})), 256)) AS digest"
    versions = before.selectExpr("*", "1 AS was", "0 AS now").unionByName(
        after.selectExpr("*", "0 AS was", "1 AS now")
    )
    return (
        versions.selectExpr(
            "last_day(pol_iss_dt) AS issue_month", digest_sql, "was", "now"
        )
        .groupBy("issue_month", "digest")
        .agg(expr("sum(was) AS was"), expr("sum(now) AS now"))
        .groupBy("issue_month")
        .agg(
            expr("sum(was) AS rows_before"),
            expr("sum(now) AS rows_after"),
            expr("sum(greatest(now - was, 0)) AS rows_added"),
            expr("sum(greatest(was - now, 0)) AS rows_removed"),
        )
        .filter("rows_after > 0")
    )


def _get_policies_for_months(
    policies: DataFrame, months: Collection[date]
) -> DataFrame:
    """Return the digital policies issued in the given months and their candidate upsells."""
    if not months:
        return policies.limit(0)
    date_range_sql = (
        f"DATE '{min(months).replace(day=1)}' AND DATE '{max(months)}' + {UPSELL_DAYS}"
    )
    in_months = last_day("pol_iss_dt").isin(list(months))
    return policies.filter(f"date(pol_iss_dt) BETWEEN {date_range_sql}").filter(
        ~is_digital() | in_months
    )


def _get_shifted_months(*run_dates: date) -> set[date]:
    """Return the month ends between the starts of the two run dates' reporting windows."""
    start_year, end_year = sorted(
        run_date.year - REPORT_YEARS_BACK for run_date in run_dates
    )
    return {
        date(y, m, monthrange(y, m)[1])
        for y in range(start_year, end_year)
        for m in range(1, 13)
    }


def _folder(output: str) -> str:
    return f"{output}/{_REPORT}"


def _notes(book: Book, output: str) -> MetadataStore:
    return MetadataStore(book.spark, f"{output}/_notes")
