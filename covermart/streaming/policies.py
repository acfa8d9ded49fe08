"""Streaming jobs for newly recorded policies. Each takes a book with streaming ``policies``."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add, expr, lit

from covermart.functions.money import total
from covermart.functions.segments import new_customer_flag
from covermart.operators.joins import prefilter
from covermart.operators.rows import union_all
from covermart.operators.screening import screen
from covermart.operators.temporal import join_following
from covermart.plans.purchases import build_purchases
from covermart.rules import CLOSING_DATE, UPSELL_DAYS
from covermart.sources.book import Book
from covermart.storage.batches import KeyedTable
from covermart.storage.scratch import materialize
from covermart.streaming.job import StreamJob, backfill
from covermart.threads import run_in_parallel

# Maximum number of days allowed between an application's payment and policy issuance.
ISSUE_DEADLINE_DAYS = 30

_PROBLEM_TYPE_SQL = """CASE
    WHEN NOT has_policy THEN 'no_policy'
    WHEN issue_date IS NULL THEN 'not_issued'
    WHEN issue_date > due_dt THEN 'issued_late'
END"""


def upsell_pairs(sales: DataFrame, follow_ons: DataFrame) -> DataFrame:
    """Join the digital purchases in ``sales`` to their upsells in ``follow_ons``.

    A pair is ``owned`` if both of its purchases are owned.
    """
    anchors_df = sales.filter("is_digital").selectExpr(
        "cli_num",
        "pol_num AS anchor_pol_num",
        "issue_date AS anchor_date",
        "owned AS anchor_owned",
    )
    upsells_df = follow_ons.filter("NOT is_digital").selectExpr(
        "cli_num",
        "pol_num AS upsell_pol_num",
        "issue_date AS upsell_date",
        "premium",
        "owned",
    )
    return join_following(
        anchors_df,
        upsells_df,
        "cli_num",
        "anchor_date",
        "upsell_date",
        UPSELL_DAYS,
        "inner",
    ).selectExpr(
        "cli_num",
        "anchor_pol_num",
        "upsell_pol_num",
        "anchor_date",
        "upsell_date",
        "premium AS upsell_premium",
        "anchor_owned AND owned AS owned",
    )


class MatchTables:
    """Incrementally maintained tables of client purchases and their upsell matches.

    Purchases are stored in Parquet rather than in stream-stream join state, where a corporate
    client would become a hot key. Each micro-batch reads only the date range it can match, and
    filters out nearly all purchases without a candidate match before shuffling. ``template_df`` is
    a stream of purchases, used to derive the table schemas.
    """

    COLUMNS = ("cli_num", "pol_num", "issue_date", "is_digital", "premium", "owned")

    def __init__(self, folder: str, template_df: DataFrame):
        spark = template_df.sparkSession
        template_df = template_df.select(*self.COLUMNS)
        keys = ["cli_num", "pol_num", "issue_date", "is_digital"]
        self._purchases = KeyedTable(
            spark, f"{folder}/purchases", template_df.schema, keys
        )
        self._matches = KeyedTable(
            spark,
            f"{folder}/matches",
            upsell_pairs(template_df, template_df).schema,
            ["cli_num", "anchor_pol_num", "upsell_pol_num"],
            keep="owned",
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert purchases that are newly or no longer ``owned``, and update their matches."""
        changes = self._purchases.upsert(changes.select(*self.COLUMNS), batch_id)
        min_date, max_date = changes.selectExpr(
            "min(issue_date)", "max(issue_date)"
        ).first()
        if min_date is None:
            return
        date_range_sql = (
            f"DATE '{min_date}' - {UPSELL_DAYS} AND DATE '{max_date}' + {UPSELL_DAYS}"
        )
        versions_df = self._purchases.versions(before=batch_id + 1).filter(
            f"issue_date BETWEEN {date_range_sql}"
        )
        candidates_df = materialize(
            self._purchases.newest(_filter_match_candidates(versions_df, changes))
        )
        changes = materialize(_filter_match_candidates(changes, candidates_df))
        match_dfs = run_in_parallel(
            candidates_df.sparkSession,
            lambda join_sides: upsell_pairs(*join_sides),
            [
                (changes, candidates_df),
                (
                    candidates_df.join(changes, ["cli_num", "pol_num"], "left_anti"),
                    changes,
                ),
            ],
        )
        self._matches.upsert(union_all(match_dfs), batch_id)

    def read(self) -> DataFrame:
        """Return the current matches."""
        return self._matches.read().drop("owned")


def upsell_matches(book: Book, output: str) -> StreamJob:
    """Match digital sales to their upsells, writing each pair as soon as both have arrived."""
    book.check_schemas("policy_clients")
    job_dir = f"{output}/upsell_matches"
    match_tables = MatchTables(job_dir, _get_policy_purchases(book, book.policies))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        match_tables.apply(_get_policy_purchases(book, batch_df), batch_id)

    return StreamJob(job_dir, book.policies, process_batch, match_tables.read)


def buyer_status(book: Book, output: str) -> StreamJob:
    """Maintain each digital buyer's totals and new-customer flag; late data can change the flag."""

    def build_increments(policies: DataFrame) -> DataFrame:
        return _get_policy_purchases(book, policies).selectExpr(
            "cli_num",
            "if(is_digital, issue_date, NULL) AS first_digital_date",
            "if(is_digital, issue_date, NULL) AS last_digital_date",
            "issue_date AS first_date",
            "bigint(is_digital) AS digital_purchases",
            "bigint(NOT is_digital) AS other_purchases",
            "premium",
        )

    def aggregate_by_client(df: DataFrame) -> DataFrame:
        return df.groupBy("cli_num").agg(
            expr("min(first_digital_date) AS first_digital_date"),
            expr("max(last_digital_date) AS last_digital_date"),
            expr("min(first_date) AS first_date"),
            expr("sum(digital_purchases) AS digital_purchases"),
            expr("sum(other_purchases) AS other_purchases"),
            total("premium").alias("premium"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = materialize(aggregate_by_client(build_increments(batch_df)))
        existing_df = table.read(
            before=batch_id, among=batch_totals_df.select("cli_num")
        )
        table.upsert(
            aggregate_by_client(batch_totals_df.unionByName(existing_df)), batch_id
        )

    def read_digital_buyers() -> DataFrame:
        clients_df = table.read()
        return clients_df.filter("digital_purchases > 0").select(
            "cli_num",
            "first_digital_date",
            "last_digital_date",
            new_customer_flag("first_digital_date", "first_date").alias("new_ind"),
            "digital_purchases",
            "other_purchases",
            "premium",
        )

    book.check_schemas("policy_clients")
    job_dir = f"{output}/buyer_status"
    table = KeyedTable(
        book.spark,
        job_dir,
        aggregate_by_client(build_increments(book.policies)).schema,
        ["cli_num"],
    )
    return StreamJob(job_dir, book.policies, process_batch, read_digital_buyers)


def unissued_cases(book: Book, output: str, run_date: date | None = None) -> StreamJob:
    """Track paid applications with no policy issued on time; ``submissions`` must also be a stream.

    Both streams feed one aggregation by policy number, so neither waits for the other. A case is
    stored once paid, removed when a policy issued on time arrives, and returned by ``read`` once
    its due date is before ``run_date`` (default: the current date at read time).
    """
    payments_df = book.submissions.selectExpr(
        "pol_num", "batch_trxn_dt", "false AS is_policy"
    )
    policies_df = book.policies.selectExpr("pol_num", "pol_iss_dt", "true AS is_policy")
    cases_df = (
        payments_df.filter("pol_num IS NOT NULL AND batch_trxn_dt IS NOT NULL")
        .unionByName(policies_df, allowMissingColumns=True)
        .groupBy("pol_num")
        .agg(
            expr("min(batch_trxn_dt) AS paid_dt"),
            expr("min(date(pol_iss_dt)) AS issue_date"),
            expr("bool_or(is_policy) AS has_policy"),
        )
        .filter("paid_dt IS NOT NULL")
        .withColumn("due_dt", date_add("paid_dt", ISSUE_DEADLINE_DAYS))
        .selectExpr(
            "pol_num",
            "paid_dt",
            "due_dt",
            "issue_date",
            f"{_PROBLEM_TYPE_SQL} AS problem",
        )
    )
    job_dir = f"{output}/unissued_cases"
    table = KeyedTable(
        book.spark, job_dir, cases_df.schema, ["pol_num"], keep="problem IS NOT NULL"
    )

    def read_overdue_cases() -> DataFrame:
        return table.read().filter(f"due_dt < DATE '{run_date or date.today()}'")

    return StreamJob(job_dir, cases_df, table.upsert, read_overdue_cases)


def stream_upsell_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the policies in ``data_dir`` and return all (digital sale, upsell) pairs."""
    return backfill(upsell_matches, Book.from_folder(spark, data_dir), ["policies"])


def stream_buyer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the policies in ``data_dir`` and return each digital buyer's status."""
    return backfill(buyer_status, Book.from_folder(spark, data_dir), ["policies"])


def stream_unissued_submissions(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Stream the feed and policies in ``data_dir`` and return the overdue applications."""
    job_factory = partial(unissued_cases, run_date=run_date)
    return backfill(
        job_factory, Book.from_folder(spark, data_dir), ["submissions", "policies"]
    )


def _filter_match_candidates(purchases_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Prefilter to purchases that may match ``other_df``: same client, opposite type, nearby date."""

    def build_period_sql(offset_days: str) -> str:
        return f"floor((unix_date(issue_date) + {offset_days}) / {UPSELL_DAYS})"

    start_sql = build_period_sql(f"if(is_digital, 1, -{UPSELL_DAYS})")
    end_sql = build_period_sql(f"if(is_digital, {UPSELL_DAYS}, -1)")
    periods_df = other_df.withColumn(
        "_period", expr(f"explode(sequence({start_sql}, {end_sql}))")
    )
    match_keys_df = periods_df.selectExpr(
        "cli_num", "NOT is_digital AS is_digital", "_period"
    )
    return screen(
        purchases_df.withColumn("_period", expr(build_period_sql("0"))), match_keys_df
    ).drop("_period")


def _get_policy_purchases(book: Book, policies: DataFrame) -> DataFrame:
    """Build purchases for ``policies``, prefiltering the client links to those policies."""
    links_df = prefilter(book.policy_clients, policies.select("pol_num"))
    purchases_df = build_purchases(
        book.replace(policies=policies, policy_clients=links_df)
    )
    return purchases_df.withColumn("owned", lit(True))
