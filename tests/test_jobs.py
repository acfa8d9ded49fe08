"""Tests for batch job reruns, failures, restarts and incremental updates."""

from datetime import date
from pathlib import Path

import pytest

from covermart import Book, Database
from covermart.audits.profile import build_table_inventory
from covermart.definitions import get_definition
from covermart.jobs import feed_intake, late_feed, leads, margin_revisions, mart, report
from covermart.plans.mart import build_mart, compute_control_totals
from covermart.plans.report import build_report
from covermart.rules import CLOSING_DATE
from covermart.sources.schemas import SchemaMismatchError
from covermart.storage.monthly import MonthlyPartitioning
from covermart.storage.scratch import new_scratch_database_name
from tests.support import assert_same_table, make_purchase_tables, rows_of, run_sql

NEW_IMPORTS_FILTER = "api_import_time >= TIMESTAMP_NTZ '2023-12-01'"
NEW_POLICIES_FILTER = "pol_iss_dt >= TIMESTAMP_NTZ '2023-12-01'"


@pytest.fixture
def book(spark, odd_dir):
    return Book.from_folder(spark, odd_dir)


@pytest.fixture
def database(spark):
    return Database.scratch(spark)


@pytest.fixture
def check(odd_dir):
    return lambda df, name: assert_same_table(
        df, run_sql(odd_dir, get_definition(name))
    )


@pytest.fixture
def mart_without_new_imports(book, database):
    initial_book = book.replace(
        submissions=book.submissions.filter(f"({NEW_IMPORTS_FILTER}) IS NOT TRUE")
    )
    return mart.refresh_mart(initial_book, database, CLOSING_DATE)


def with_failing_column(book, table, column):
    """Return a copy of the book in which reading the given column raises an error."""
    failing_expr = f"if(rand() < 2, raise_error('executor lost'), {column}) AS {column}"
    return book.replace(
        **{table: book.table(table).selectExpr(f"* EXCEPT ({column})", failing_expr)}
    )


def test_refresh_is_idempotent_and_empty_result_clears_mart(book, database, check):
    mart.refresh_mart(book, database, CLOSING_DATE)
    mart.refresh_mart(book, database, CLOSING_DATE)
    for table in mart.TABLES:
        check(database.read(table), table)
    assert mart.refresh_mart(book, database, date(2040, 1, 1)).isEmpty()


@pytest.mark.parametrize(
    "table, column",
    [("agent_scorecard", "agent_tier"), ("customers", "city")],
    ids=["while storing a stage", "while storing the mart"],
)
def test_restart_resumes_failed_refresh(spark, book, database, check, table, column):
    initial_totals = rows_of(
        compute_control_totals(mart.refresh_mart(book, database, date(2022, 12, 31)))
    )
    with pytest.raises(Exception, match="executor lost"):
        mart.refresh_mart(
            with_failing_column(book, table, column), database, CLOSING_DATE
        )
    assert rows_of(compute_control_totals(database.read(mart.MART))) == initial_totals
    completed_stage_files = database.read("first_purchase").inputFiles()

    mart.restart_mart(book, Database(spark, database.name))
    assert database.read("first_purchase").inputFiles() == completed_stage_files
    for table_name in mart.TABLES:
        check(database.read(table_name), table_name)


def test_restart_and_merge_need_only_database_location(spark, book, database, check):
    def open_in_empty_catalog():
        return Database(spark, new_scratch_database_name(), database.location)

    initial_book = book.replace(
        submissions=book.submissions.filter(f"({NEW_IMPORTS_FILTER}) IS NOT TRUE")
    )
    published_files = mart.refresh_mart(
        initial_book, database, date(2022, 12, 31)
    ).inputFiles()
    mart.refresh_stage(initial_book, database, "first_purchase", CLOSING_DATE)
    mart.restart_mart(initial_book, open_in_empty_catalog())
    assert all(Path(file.removeprefix("file:")).exists() for file in published_files)
    late_feed.merge_feed(
        book, open_in_empty_catalog(), book.submissions.filter(NEW_IMPORTS_FILTER)
    )
    check(open_in_empty_catalog().read(mart.MART), "customer_mart")


def test_renamed_source_column_fails_every_job_before_writing(book, database, tmp_path):
    invalid_book = book.replace(
        policies=book.policies.withColumnRenamed("pol_stat_cd", "status")
    )
    for job, target in [
        (mart.refresh_mart, database),
        (mart.recreate_mart, database),
        (report.store_report, str(tmp_path)),
        (feed_intake.validate_feed, str(tmp_path)),
        (leads.export_leads, str(tmp_path)),
    ]:
        with pytest.raises(SchemaMismatchError, match="policies.pol_stat_cd"):
            job(invalid_book, target)
    assert not database.note("run_id") and not any(tmp_path.iterdir())


def test_restart_fails_without_prior_refresh(book, database):
    with pytest.raises(RuntimeError, match="No refresh"):
        mart.restart_mart(book, database)


def test_recreate_replaces_outdated_schema_and_preserves_other_tables(
    spark, book, database, check
):
    database.replace(mart.MART, spark.range(3))
    database.replace(
        "bystander", spark.range(2).selectExpr("id", "nullif(id, 0) AS maybe")
    )
    check(mart.recreate_mart(book, database, CLOSING_DATE), "customer_mart")
    assert rows_of(build_table_inventory(database, ["bystander"])) == [
        ("bystander", "id", 1, 2, 0),
        ("bystander", "maybe", 2, 2, 1),
    ]


def test_repeated_merge_matches_full_refresh(
    book, database, check, mart_without_new_imports
):
    initial_files = set(mart_without_new_imports.inputFiles())
    changes = late_feed.merge_imports_since(book, database, date(2023, 12, 1)).collect()
    check(database.read(mart.MART), "customer_mart")
    assert any(row.rows_after > row.rows_before for row in changes)
    assert initial_files & set(database.read(mart.MART).inputFiles())

    late_feed.merge_feed(book, database, book.submissions.filter(NEW_IMPORTS_FILTER))
    check(database.read(mart.MART), "customer_mart")


@pytest.mark.usefixtures("mart_without_new_imports", "as_on_a_cluster")
def test_merge_with_prefiltered_inputs_matches_full_refresh(book, database, check):
    late_feed.merge_feed(book, database, book.submissions.filter(NEW_IMPORTS_FILTER))
    check(database.read(mart.MART), "customer_mart")


@pytest.mark.usefixtures("mart_without_new_imports")
def test_merge_retry_after_publish_failure_loses_no_data(
    book, database, check, monkeypatch
):
    original_replace_months = MonthlyPartitioning.replace_months

    def clear_partitions_then_fail(partitioning, rows, folder, months):
        original_replace_months(partitioning, rows.limit(0), folder, months)
        raise OSError("executor lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(MonthlyPartitioning, "replace_months", clear_partitions_then_fail)
        late_feed.merge_feed(
            book, database, book.submissions.filter(NEW_IMPORTS_FILTER)
        )
    late_feed.merge_feed(book, database, book.submissions.filter(NEW_IMPORTS_FILTER))
    check(database.read(mart.MART), "customer_mart")


def test_merge_reads_only_affected_partitions(book, database, mart_without_new_imports):
    sale = mart_without_new_imports.first()
    for file in mart_without_new_imports.inputFiles():
        if f"issue_month={sale.reporting_date}" not in file:
            # Corrupt the other partitions so that the merge fails if it reads them.
            Path(file.removeprefix("file:")).write_text("not Parquet")
    late_feed.merge_feed(
        book, database, book.policies.filter(f"pol_num = '{sale.pol_num}'")
    )


@pytest.mark.usefixtures("mart_without_new_imports")
def test_repeated_releases_and_feed_merge_preserve_revised_margins(book, database):
    initial_book = book.replace(
        submissions=book.submissions.filter(f"({NEW_IMPORTS_FILTER}) IS NOT TRUE")
    )
    changes = margin_revisions.merge_releases(initial_book, database).collect()
    assert any(row.nbv_upsell_before != row.nbv_upsell_after for row in changes)
    margin_revisions.merge_release(initial_book, database, date(2023, 10, 15))
    late_feed.merge_feed(book, database, book.submissions.filter(NEW_IMPORTS_FILTER))
    expected_df = build_mart(
        margin_revisions.with_revised_margins(book, date.max), CLOSING_DATE
    )
    assert rows_of(database.read(mart.MART)) == rows_of(expected_df)


def test_merge_fails_when_refresh_is_unfinished(book, database):
    mart.MartRefresh.begin(book, database, CLOSING_DATE)
    with pytest.raises(RuntimeError, match="unfinished"):
        late_feed.merge_feed(book, database, book.submissions)


def test_report_update_rewrites_only_affected_partitions(book, check, tmp_path):
    output_dir = str(tmp_path)
    new_policies_df = book.policies.filter(NEW_POLICIES_FILTER)
    initial_book = book.replace(
        policies=book.policies.filter(f"({NEW_POLICIES_FILTER}) IS NOT TRUE")
    )
    stored_df = report.store_report(initial_book, output_dir, CLOSING_DATE)
    unaffected_files = {
        f for f in stored_df.inputFiles() if Path(f).parent.name < "issue_month=2023-06"
    }
    for policies_df in (new_policies_df, new_policies_df, new_policies_df.limit(0)):
        updated_df = report.apply_new_policies(
            book, output_dir, policies_df, CLOSING_DATE
        )
        check(updated_df, "submission_report")
        assert unaffected_files and unaffected_files <= set(updated_df.inputFiles())


def test_report_update_across_year_boundary_matches_full_rebuild(book, tmp_path):
    report.store_report(book, str(tmp_path), CLOSING_DATE)
    for run_date in (date(2024, 1, 31), CLOSING_DATE):
        updated_df = report.apply_new_policies(
            book, str(tmp_path), book.policies.limit(0), run_date
        )
        assert rows_of(updated_df) == rows_of(build_report(book, run_date))


def test_report_versions_are_compared_as_multisets(spark):
    def make_report(*values):
        rows = [(date(2023, 1, 5), value) for value in values]
        return spark.createDataFrame(rows, "pol_iss_dt date, cc_upsell string")

    diff_df = report.diff_reports_by_month(
        make_report("a", None, None), make_report("a", "a", "b", None)
    )
    assert rows_of(diff_df) == [(date(2023, 1, 31), 3, 4, 2, 1)]


def test_feed_validation_preserves_records_and_overwrites_on_rerun(book, tmp_path):
    stored_df = feed_intake.validate_feed(book, str(tmp_path))
    assert rows_of(stored_df.drop("verdict")) == rows_of(book.submissions)
    assert (tmp_path / "accepted" / "import_month=2023-03-31").is_dir()
    subset_df = book.submissions.filter(NEW_IMPORTS_FILTER)
    stored_df = feed_intake.validate_feed(
        book.replace(submissions=subset_df), str(tmp_path)
    )
    assert rows_of(stored_df.drop("verdict")) == rows_of(subset_df)


def test_lead_export_overwrites_only_its_run_date_partition(book, tmp_path):
    october_df = leads.export_leads(book, str(tmp_path), date(2023, 10, 5))
    for _ in range(2):
        december_df = leads.export_leads(book, str(tmp_path), CLOSING_DATE)
    assert rows_of(december_df) == rows_of(leads.find_open_leads(book, CLOSING_DATE))
    assert rows_of(october_df) == rows_of(
        leads.find_open_leads(book, date(2023, 10, 5))
    )
    file, *_ = (tmp_path / "run_date=2023-12-31").glob("*.csv")
    assert file.read_text().startswith("cli_num,pol_num,")


def test_lead_export_round_trips_csv_edge_cases(make_book, tmp_path):
    codes = [
        None,
        "",
        " ",
        " A1 ",
        'say "hi", twice',
        "two\nlines",
        "back\\slash",
        "007",
        '""',
    ]
    tables = make_purchase_tables(
        [(f"00{n}", "BIC01", "2023-12-01") for n in range(len(codes))]
    )
    for row, code in zip(tables["policies"], codes, strict=True):
        row["agt_code"] = code
    book = make_book(
        customers=[{"cli_num": f"00{n}"} for n in range(len(codes))], **tables
    )
    exported = rows_of(
        leads.export_leads(book, str(tmp_path), CLOSING_DATE), "cli_num", "agt_code"
    )
    assert exported == [(f"00{n}", code) for n, code in enumerate(codes)]
