"""Incrementally replace the rows of selected policies in the stored mart."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from covermart.jobs.mart import MART, MartRefresh
from covermart.operators.joins import anti_join, prefilter, semi_join
from covermart.plans.mart import anchors, assemble_mart, build_candidates
from covermart.sources.book import Book
from covermart.storage.database import Database
from covermart.storage.monthly import BY_ISSUE_MONTH
from covermart.storage.parquet import table_writer
from covermart.storage.scratch import materialize


class MartMerge:
    """Applies incremental updates to a mart whose latest refresh has completed.

    Only the issue-month partitions of the changed policies are read and rewritten. Their new
    contents are fully written to a pending path before any live file is modified, and an
    interrupted merge is completed when the next one is initialized. Staging tables are not updated.
    """

    def __init__(self, book: Book, database: Database):
        self._book, self._database = book, database
        self._refresh = MartRefresh.latest(book, database)
        if not self._refresh.has_stored(MART):
            raise RuntimeError(
                "The last refresh is unfinished; restart it before merging."
            )
        if not database.manages(MART):
            raise RuntimeError(
                f"{MART} is not split by month; recreate it before merging."
            )
        self._folder = database.folder(MART)
        self._schema = database.read(MART).schema
        self._pending = f"{database.location}/{MART}.pending"
        self._publish_pending_months()

    def stored_rows(self, months: Collection[date] | None = None) -> DataFrame:
        """Read the given issue-month partitions of the mart, or all of them by default."""
        return BY_ISSUE_MONTH.read(self._book.spark, self._folder, self._schema, months)

    def rows_of(self, policy_keys: DataFrame) -> DataFrame:
        """Return the stored rows for the given ``pol_num`` keys, reading only their partitions."""
        months = BY_ISSUE_MONTH.months(semi_join(self._book.policies, policy_keys))
        return semi_join(self.stored_rows(months), policy_keys)

    def rebuild(self, policy_keys: DataFrame) -> None:
        """Rebuild rows for the given ``pol_num`` keys from the book, leaving others unchanged."""
        distinct_keys = materialize(policy_keys.distinct())
        rebuilt_rows = materialize(self._new_rows_of(distinct_keys))
        if not (
            months := BY_ISSUE_MONTH.months(
                rebuilt_rows.unionByName(self.rows_of(distinct_keys))
            )
        ):
            return
        unchanged_rows = anti_join(self.stored_rows(months), distinct_keys)
        table_writer(rebuilt_rows.unionByName(unchanged_rows)).parquet(self._pending)
        self._database.set_notes(
            MART, pending_months=" ".join(map(date.isoformat, sorted(months)))
        )
        self._publish_pending_months()

    def _new_rows_of(self, policy_keys: DataFrame) -> DataFrame:
        """Build the mart rows for the given policies only.

        Each large input is prefiltered to those policies or their owners. For a typical batch of
        changes this needs only a scan, and only the affected rows are shuffled.
        """
        book = self._book
        run_date = self._refresh.run_date
        filtered_book = book.replace(
            policies=materialize(semi_join(book.policies, policy_keys)),
            policy_clients=prefilter(book.policy_clients, policy_keys),
            submissions=prefilter(book.submissions, policy_keys),
        )
        sales = materialize(anchors(filtered_book, run_date))
        owners = sales.select("cli_num")

        def filter_by_owners(df: DataFrame) -> DataFrame:
            return prefilter(
                df, owners if "cli_num" in df.columns else owners.toDF("po_num")
            )

        policy_clients = filter_by_owners(book.policy_clients)
        owner_policies = prefilter(book.policies, policy_clients.select("pol_num"))
        upsells = build_candidates(
            book.replace(policies=owner_policies, policy_clients=policy_clients)
        )
        stages = {"mart_anchors": sales, "mart_upsell_candidates": upsells}
        for name, stage_df in self._refresh.stored_stages().items():
            if name not in stages:
                stages[name] = filter_by_owners(stage_df)
        return assemble_mart(
            book.replace(customers=filter_by_owners(book.customers)), stages, run_date
        )

    def _publish_pending_months(self) -> None:
        spark, database = self._book.spark, self._database
        if months := list(
            map(date.fromisoformat, database.note("pending_months", MART).split())
        ):
            pending_rows = spark.read.schema(self._schema).parquet(self._pending)
            BY_ISSUE_MONTH.replace_months(pending_rows, self._folder, months)
            spark.catalog.refreshTable(f"{database.name}.{MART}")
            database.set_notes(MART, pending_months="")
