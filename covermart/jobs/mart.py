"""Write the customer mart and its five staging tables to a working database.

The database metadata records the current run ID, and each table records the run ID that wrote it.
A restart compares the two to distinguish completed stages from stale ones.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from covermart.plans.follow_on import FollowOns
from covermart.plans.mart import STAGES, assemble_mart, build_follow_ons_from_stages
from covermart.rules import CLOSING_DATE
from covermart.sources.book import Book
from covermart.storage.database import Database
from covermart.storage.monthly import BY_ISSUE_MONTH
from covermart.threads import run_in_parallel

MART = "customer_mart"
TABLES = (*STAGES, MART)


@dataclass(frozen=True)
class MartRefresh:
    """A single refresh of the staging tables and the mart, resumable after a failure."""

    book: Book
    database: Database
    run_date: date
    run_id: str

    def __post_init__(self):
        self.book.check_schemas()

    @classmethod
    def begin(
        cls, book: Book, database: Database, run_date: date | None = None
    ) -> MartRefresh:
        """Register a new refresh, making all stored tables stale. The date defaults to today."""
        refresh = cls(book, database, run_date or date.today(), uuid4().hex)
        database.set_notes(run_id=refresh.run_id, run_date=refresh.run_date.isoformat())
        return refresh

    @classmethod
    def latest(cls, book: Book, database: Database) -> MartRefresh:
        """Return the most recently started refresh, whether or not it completed."""
        if not (run_id := database.note("run_id")):
            raise RuntimeError(f"No refresh has been started in {database.name}.")
        return cls(
            book, database, date.fromisoformat(database.note("run_date")), run_id
        )

    def has_stored(self, table: str) -> bool:
        """Return whether this refresh has finished writing the table."""
        return self.database.note("run_id", table) == self.run_id

    def store_stages(self, stages: Iterable[str] = STAGES) -> None:
        """Write the given stages in parallel, skipping those that are already up to date."""

        def store_stage(stage: str) -> None:
            if not self.has_stored(stage):
                self.database.replace(stage, STAGES[stage](self.book, self.run_date))
                self.database.set_notes(stage, run_id=self.run_id)

        run_in_parallel(self.book.spark, store_stage, stages)

    def stored_stages(self) -> dict[str, DataFrame]:
        """Read the five staging tables, keyed by name."""
        return {stage: self.database.read(stage) for stage in STAGES}

    def follow_ons(self) -> FollowOns:
        """Build the sales and upsells from the staging tables, as input to the summaries."""
        return build_follow_ons_from_stages(
            self.book, self.stored_stages(), self.run_date
        )

    def finish(self) -> DataFrame:
        """Run the remaining refresh steps and return the stored mart."""
        self.store_stages()
        if not self.has_stored(MART):
            mart = assemble_mart(self.book, self.stored_stages(), self.run_date)
            self.database.replace(MART, mart, BY_ISSUE_MONTH)
            self.database.set_notes(
                MART, run_id=self.run_id, pending_months="", revised_up_to=""
            )
        return self.database.read(MART)


def refresh_mart(
    book: Book, database: Database, run_date: date | None = None
) -> DataFrame:
    """Overwrite all six tables, creating any that are missing, and return the stored mart."""
    return MartRefresh.begin(book, database, run_date).finish()


def restart_mart(book: Book, database: Database) -> DataFrame:
    """Resume the latest refresh with its original run date, skipping completed stages."""
    return MartRefresh.latest(book, database).finish()


def recreate_mart(
    book: Book, database: Database, run_date: date | None = None
) -> DataFrame:
    """Drop and recreate all six tables, for example after a schema change."""
    refresh = MartRefresh.begin(book, database, run_date)
    for table in TABLES:
        database.drop(table)
    return refresh.finish()


def refresh_stage(
    book: Book, database: Database, stage: str, run_date: date | None = None
) -> DataFrame:
    """Start a refresh, then write and return one stage. ``restart_mart`` completes the refresh."""
    MartRefresh.begin(book, database, run_date).store_stages([stage])
    return database.read(stage)


def mart_refresh(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Run a full refresh in a scratch database and return the mart."""
    return refresh_mart(
        Book.from_folder(spark, data_dir), Database.scratch(spark), run_date
    )


def mart_anchors(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Write and return the staging table of recent digital sales."""
    return _refresh_scratch_stage(spark, data_dir, "mart_anchors", run_date)


def agent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the staging table of customers who are also agents."""
    return _refresh_scratch_stage(spark, data_dir, "agent_customers")


def first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the staging table of each owner's earliest issue date."""
    return _refresh_scratch_stage(spark, data_dir, "first_purchase")


def customer_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the staging table of each owner's policy holdings and premium."""
    return _refresh_scratch_stage(spark, data_dir, "customer_holdings")


def mart_upsell_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the staging table of candidate follow-on purchases."""
    return _refresh_scratch_stage(spark, data_dir, "mart_upsell_candidates")


def _refresh_scratch_stage(
    spark: SparkSession, data_dir: str, stage: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    book = Book.from_folder(spark, data_dir)
    return refresh_stage(book, Database.scratch(spark), stage, run_date)
