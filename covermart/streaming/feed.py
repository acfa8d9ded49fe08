"""Streaming jobs for the partner feed. Each takes a book with streaming ``submissions``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.functions.money import total
from covermart.operators.joins import lookup_join, prefilter
from covermart.operators.sizing import materialize_if_needed
from covermart.plans.enrichment import feed_rows, with_writing_location
from covermart.plans.valuation import with_value
from covermart.rules import MART_ANCHOR
from covermart.sources.book import Book
from covermart.storage.batches import BatchLog, KeyedTable
from covermart.storage.scratch import materialize
from covermart.streaming.job import StreamJob, backfill


def latest_submissions(book: Book, output: str) -> StreamJob:
    """Upsert the latest feed row per policy, breaking ties by the other columns, descending."""
    value_columns = [
        column for column in book.submissions.columns if column != "pol_num"
    ]
    sort_key_sql = ", ".join(dict.fromkeys(["api_import_time", *value_columns]))
    latest_df = (
        book.submissions.filter("pol_num IS NOT NULL")
        .groupBy("pol_num")
        .agg(expr(f"max(struct({sort_key_sql})) AS latest"))
        .selectExpr("pol_num", *[f"latest.{column}" for column in value_columns])
    )
    job_dir = f"{output}/latest_submissions"
    table = KeyedTable(book.spark, job_dir, latest_df.schema, ["pol_num"])
    return StreamJob(job_dir, latest_df, table.upsert, table.read)


def daily_totals(book: Book, output: str) -> StreamJob:
    """Maintain deduplicated row, case and amount totals per payment date and source.

    Hashes of processed rows are stored by batch. Each micro-batch is anti-joined against them.
    """
    keys = ["batch_trxn_dt", "source"]

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(keys).agg(
            expr("sum(feed_rows) AS feed_rows"),
            expr("sum(cases) AS cases"),
            total("amount").alias("amount"),
            expr("max(last_import) AS last_import"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        distinct_df = materialize(batch_df.distinct())
        duplicates_df = digest_table.read(
            before=batch_id, among=distinct_df.select("digest")
        )
        new_df = materialize(distinct_df.join(duplicates_df, "digest", "left_anti"))
        digest_table.upsert(new_df.select("digest"), batch_id)
        existing_df = totals_table.read(
            before=batch_id, among=new_df.select("batch_trxn_dt")
        )
        totals_table.upsert(
            aggregate_totals(new_df.drop("digest").unionByName(existing_df)), batch_id
        )

    string_casts_sql = ", ".join(
        f"string({column})" for column in book.submissions.columns
    )
    increments_df = book.submissions.filter("batch_trxn_dt IS NOT NULL").selectExpr(
        f"unhex(sha2(to_json(array({string_casts_sql})), 256)) AS digest",
        *keys,
        "1L AS feed_rows",
        "nvl(case_count, 1L) AS cases",
        "batch_trxn_amt AS amount",
        "api_import_time AS last_import",
    )
    job_dir = f"{output}/daily_totals"
    digests_df = increments_df.select("digest")
    digest_table = KeyedTable(
        book.spark, f"{job_dir}/counted", digests_df.schema, ["digest"]
    )
    totals_table = KeyedTable(
        book.spark, job_dir, aggregate_totals(increments_df).schema, keys
    )
    return StreamJob(job_dir, increments_df, process_batch, totals_table.read)


def compute_feed_nbv(book: Book) -> DataFrame:
    """Compute NBV per feed row using the mart's rules; rows with no matching policy get null NBV.

    Policies and agents are prefiltered to those the feed rows reference, so shuffle size scales
    with batch size.
    """
    output_columns = ("pol_num", "source", "api_import_time", "feed_amt")
    policies_df = prefilter(book.policies, book.submissions.select("pol_num"))
    feed_df = feed_rows(book).select(*output_columns, "feed_location")
    joined_df = materialize_if_needed(
        lookup_join(feed_df, policies_df.selectExpr("*", "true is_known"), ["pol_num"])
    )
    agent_codes_df = joined_df.selectExpr("wa_cd_1 AS agt_code")
    feed_book = book.replace(
        policies=joined_df, agents=prefilter(book.agents, agent_codes_df)
    )
    return with_value(
        with_writing_location(joined_df, feed_book), feed_book, MART_ANCHOR
    ).selectExpr(
        *output_columns,
        "plan_code_base AS plan_code",
        "if(is_known, route, NULL) AS route",
        "if(is_known, nbv, NULL) AS nbv",
    )


def feed_values(book: Book, output: str) -> StreamJob:
    """Append each feed row's NBV as it arrives, ahead of the next mart refresh."""
    book.check_schemas("policies", "agents", "margin_history")
    job_dir = f"{output}/feed_values"
    batch_log = BatchLog(book.spark, f"{job_dir}/rows", compute_feed_nbv(book).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_log.append(compute_feed_nbv(book.replace(submissions=batch_df)), batch_id)

    return StreamJob(job_dir, book.submissions, process_batch, batch_log.read)


def import_runs(book: Book, output: str, gap_minutes: int = 30) -> StreamJob:
    """Sessionize imports per source, starting a new session when a gap exceeds ``gap_minutes``.

    Rows are pre-aggregated into time slots of that length, so no slot spans two sessions. Slots are
    then merged into sessions, which sorts only a few dozen rows per day even for the largest source.
    """
    slot_sql = (
        f"(hour(api_import_time) * 60 + minute(api_import_time)) div {gap_minutes}"
    )
    slots_df = (
        book.submissions.filter("api_import_time IS NOT NULL")
        .groupBy(
            "source", expr("date(api_import_time) AS day"), expr(f"{slot_sql} AS slot")
        )
        .agg(
            expr("min(api_import_time) AS opened"),
            expr("max(api_import_time) AS closed"),
            expr("count(*) AS feed_rows"),
        )
    )
    job_dir = f"{output}/import_runs"
    table = KeyedTable(book.spark, job_dir, slots_df.schema, ["source", "day", "slot"])
    return StreamJob(
        job_dir,
        slots_df,
        table.upsert,
        lambda: _merge_slots_into_sessions(table.read(), gap_minutes),
    )


def stream_feed_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed in ``data_dir`` and return the latest submission per policy."""
    return backfill(
        latest_submissions, Book.from_folder(spark, data_dir), ["submissions"]
    )


def stream_feed_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed in ``data_dir`` and return daily totals per partner."""
    return backfill(daily_totals, Book.from_folder(spark, data_dir), ["submissions"])


def stream_feed_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed in ``data_dir`` and return the NBV of each submission."""
    return backfill(feed_values, Book.from_folder(spark, data_dir), ["submissions"])


def stream_import_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed in ``data_dir`` and return import sessions, each with the previous one's end."""
    return backfill(import_runs, Book.from_folder(spark, data_dir), ["submissions"])


def _merge_slots_into_sessions(slots_df: DataFrame, gap_minutes: int) -> DataFrame:
    source_window = "(PARTITION BY source ORDER BY opened)"
    same_session_sql = f"opened - closed_before <= INTERVAL {gap_minutes} MINUTES"
    return (
        slots_df.withColumn("closed_before", expr(f"lag(closed) OVER {source_window}"))
        .withColumn(
            "run_start",
            expr(f"max(if({same_session_sql}, NULL, opened)) OVER {source_window}"),
        )
        .groupBy("source", "run_start")
        .agg(
            expr("max(closed) AS run_end"),
            expr("sum(feed_rows) AS feed_rows"),
            expr("min_by(closed_before, opened) AS previous_run_end"),
        )
    )
