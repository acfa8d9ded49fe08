"""Micro-batch tests for the streaming jobs: late data, restarts and batch replays."""

from dataclasses import replace
from datetime import date, datetime
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from covermart import Book
from covermart.cli import STREAMS
from covermart.definitions import get_definition
from covermart.rules import CLOSING_DATE
from covermart.sources.streams import read_stream
from covermart.storage.scratch import new_scratch_path
from covermart.streaming import feed, ownership, policies
from covermart.streaming.job import backfill
from tests.odd_book import make_edge_case_tables
from tests.support import (
    assert_same_table,
    make_link,
    make_policy,
    rows_of,
    run_sql,
    write_table,
)

DEFINITION_NAMES = {
    "latest_submissions": "stream_feed_latest_upsert",
    "daily_totals": "stream_feed_daily_totals",
    "feed_values": "stream_feed_valuation",
    "import_runs": "stream_import_sessions",
    "upsell_matches": "stream_upsell_matches",
    "buyer_status": "stream_buyer_status",
    "unissued_cases": "stream_unissued_submissions",
    "owned_matches": "stream_ownership_changes",
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to new source files and return a new job that resumes from the checkpoint."""
    file_ids = count()

    def write_and_build_job(make_job, book, **tables):
        for table, rows in tables.items():
            write_table(tmp_path / table / f"{next(file_ids)}.parquet", table, rows)
        streams = {
            table: read_stream(spark, table, str(tmp_path / table)) for table in tables
        }
        return make_job(book.replace(**streams), str(tmp_path / "output"))

    return write_and_build_job


def run_and_collect(job, *columns):
    job.catch_up()
    return rows_of(job.read(), *columns)


@pytest.mark.parametrize("name", DEFINITION_NAMES)
def test_batch_replay_after_crash_is_idempotent(spark, odd_dir, deliver, name):
    make_job, source_tables = STREAMS[name]
    if name == "unissued_cases":
        make_job = partial(make_job, run_date=CLOSING_DATE)
    book = Book.from_folder(spark, odd_dir)
    tables = make_edge_case_tables(seed=1)
    deliver(
        make_job, book, **{table: tables[table][1::2] for table in source_tables}
    ).catch_up()
    job = deliver(
        make_job, book, **{table: tables[table][::2] for table in source_tables}
    )

    def store_and_crash(batch_df, batch_id):
        job.store(batch_df, batch_id)
        raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(job, store=store_and_crash).catch_up()
    job.catch_up()
    assert_same_table(
        job.read(), run_sql(odd_dir, get_definition(DEFINITION_NAMES[name]))
    )


@pytest.mark.parametrize(
    "name", ["feed_values", "upsell_matches", "buyer_status", "daily_totals"]
)
def test_batch_avoids_shuffling_large_tables_and_cleans_up_scratch(
    spark, odd_dir, deliver, configure, monkeypatch, name
):
    make_job, (source_table,) = STREAMS[name]
    book = Book.from_folder(spark, odd_dir)
    rows = make_edge_case_tables(seed=1)[source_table]
    configure("spark.sql.autoBroadcastJoinThreshold", "1500")
    deliver(make_job, book, **{source_table: rows[10:]}).catch_up()
    job = deliver(make_job, book, **{source_table: rows[:10]})
    scratch_dir = Path(new_scratch_path(spark, "any").removeprefix("file:")).parent
    paths_before = set(scratch_dir.iterdir())
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args):
        plans.append(
            (writer._df.inputFiles(), writer._df._jdf.queryExecution().executedPlan())
        )
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    job.catch_up()
    large_files = ("policies.parquet", "policy_clients.parquet")
    scan_plans = [
        plan.toString()
        for files, plan in plans
        if any(f.endswith(large_files) for f in files)
    ]
    assert len(scan_plans) == (name != "daily_totals")
    assert not any("Exchange hashpartitioning" in plan for plan in scan_plans)
    assert set(scratch_dir.iterdir()) == paths_before
    assert_same_table(
        job.read(), run_sql(odd_dir, get_definition(DEFINITION_NAMES[name]))
    )


def test_backfill_resumes_after_crash_and_is_idempotent(spark, odd_dir, tmp_path):
    def make_failing_job(book, output):
        job = feed.feed_values(book, output)

        def store(batch_df, batch_id):
            if batch_id == 1:
                raise OSError("power cut")
            job.store(batch_df, batch_id)

        return replace(job, store=store)

    backfill_args = Book.from_folder(spark, odd_dir), ["submissions"], str(tmp_path)
    with pytest.raises(StreamingQueryException, match="power cut"):
        backfill(make_failing_job, *backfill_args)
    for _ in range(2):
        result_df = backfill(feed.feed_values, *backfill_args)
        assert_same_table(
            result_df, run_sql(odd_dir, get_definition("stream_feed_valuation"))
        )


def test_match_is_retracted_on_link_delete_and_restored_on_reactivation(
    make_book, deliver
):
    def apply_changes(*changes, new_policies=()):
        links = [
            {
                "change_id": change_id,
                "pol_num": pol_num,
                "cli_num": "C1",
                "rec_status": status,
            }
            for change_id, pol_num, status in changes
        ]
        inputs = {"policies": new_policies, "owner_link_changes": links}
        return run_and_collect(
            deliver(ownership.owned_matches, book, **inputs), "upsell_pol_num"
        )

    book = make_book()
    policy_rows = [
        make_policy("P1", "BIC01", "2023-01-01"),
        make_policy("P2", "UL001", "2023-02-01"),
    ]
    assert apply_changes((1, "P1", "A"), (2, "P2", "A")) == []
    assert apply_changes(new_policies=policy_rows) == [("P2",)]
    assert apply_changes((5, "P1", "D")) == []
    assert apply_changes((4, "P1", "A"), (5, "P1", "A")) == []
    assert apply_changes((6, "P1", "A")) == [("P2",)]


def test_older_submission_does_not_overwrite_newer_one(make_book, deliver):
    for import_time, status in [
        ("2023-02-01", "Issued"),
        ("2023-01-01", "Pending"),
        (None, "Unknown"),
    ]:
        rows = [
            {"pol_num": "P1", "api_import_time": import_time, "case_status": status}
        ]
        job = deliver(feed.latest_submissions, make_book(), submissions=rows)
        assert run_and_collect(job, "case_status") == [("Issued",)]


def test_daily_totals_deduplicate_at_microsecond_precision(make_book, deliver):
    row = {
        "batch_trxn_dt": "2023-01-01",
        "api_import_time": "2023-01-02",
        "batch_trxn_amt": 10,
    }
    near_duplicate = row | {"api_import_time": "2023-01-02 00:00:00.000001"}
    for rows, totals in [
        ([row, row], (1, 10)),
        ([row], (1, 10)),
        ([near_duplicate, row], (2, 20)),
    ]:
        job = deliver(feed.daily_totals, make_book(), submissions=rows)
        assert run_and_collect(job, "cases", "amount") == [totals]


def test_late_row_merges_two_import_runs(make_book, deliver):
    def ingest(*times):
        rows = [{"api_import_time": f"2023-01-{time}"} for time in times]
        job = deliver(feed.import_runs, make_book(), submissions=rows)
        return run_and_collect(job, "feed_rows", "previous_run_end")

    assert ingest("01 23:20:00", "02 00:20:00") == [
        (1, None),
        (1, datetime(2023, 1, 1, 23, 20)),
    ]
    assert ingest("01 23:50:00") == [(3, None)]


def test_late_arriving_policy_issued_on_time_retracts_unissued_case(make_book, deliver):
    build_job = partial(deliver, policies.unissued_cases, make_book())
    paid = [
        {"pol_num": pol_num, "batch_trxn_dt": "2023-01-01"} for pol_num in ("P1", "P2")
    ]
    assert (
        run_and_collect(build_job(submissions=paid, policies=[]), "problem")
        == [("no_policy",)] * 2
    )
    issued = [
        make_policy("P1", "BIC01", "2023-01-31 23:00:00"),
        make_policy("P2", "BIC01", "2023-02-01"),
    ]
    remaining = run_and_collect(
        build_job(submissions=[], policies=issued), "pol_num", "problem"
    )
    assert remaining == [("P2", "issued_late")]


def test_late_arriving_older_policy_marks_buyer_as_returning(make_book, deliver):
    book = make_book(policy_clients=[make_link("P1", "C1"), make_link("P2", "C1")])
    build_job = partial(deliver, policies.buyer_status, book)
    assert run_and_collect(
        build_job(policies=[make_policy("P1", "BIC01", "2023-05-01")]), "new_ind"
    ) == [("Y",)]
    assert run_and_collect(
        build_job(policies=[make_policy("P2", "UL001", "2019-01-01")]), "new_ind"
    ) == [("N",)]


def test_upsell_is_matched_to_late_arriving_sale(make_book, deliver):
    book = make_book(
        policy_clients=[
            make_link("P1", "C1"),
            make_link("P2", "C1"),
            make_link("P2", "C1"),
        ]
    )
    build_job = partial(deliver, policies.upsell_matches, book)
    assert (
        run_and_collect(build_job(policies=[make_policy("P2", "UL001", "2023-06-30")]))
        == []
    )
    assert run_and_collect(
        build_job(policies=[make_policy("P1", "BIC01", "2023-01-01")])
    ) == [("C1", "P1", "P2", date(2023, 1, 1), date(2023, 6, 30), 100)]
