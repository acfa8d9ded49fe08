"""Incrementally merge newly imported feed rows into the stored mart."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from covermart.jobs.margin_revisions import with_merged_revisions
from covermart.jobs.mart_merge import MartMerge
from covermart.sources.book import Book
from covermart.storage.database import Database
from covermart.storage.monthly import BY_IMPORT_MONTH
from covermart.storage.scratch import materialize


def merge_feed(book: Book, database: Database, new_rows: DataFrame) -> None:
    """Rebuild the mart rows for the policies in ``new_rows``, leaving other rows unchanged.

    ``book`` must contain the full feed to date, including ``new_rows``. Each policy is rebuilt
    from all of its feed rows, so the merge is idempotent.
    """
    MartMerge(with_merged_revisions(book, database), database).rebuild(
        new_rows.select("pol_num")
    )


def merge_imports_since(book: Book, database: Database, since: date) -> DataFrame:
    """Merge the feed rows imported on or after ``since``, in one batch per import month.

    Returns:
        The row count and maximum NBV of each affected policy in the mart, before the first batch
        and after the last.
    """
    imports = book.submissions.filter(f"api_import_time >= TIMESTAMP_NTZ '{since}'")
    merge = MartMerge(with_merged_revisions(book, database), database)

    def compute_policy_stats(suffix: str) -> DataFrame:
        return (
            merge.rows_of(imports.select("pol_num"))
            .groupBy("pol_num")
            .agg(expr(f"count(*) AS rows_{suffix}"), expr(f"max(nbv) AS nbv_{suffix}"))
        )

    stats_before = materialize(compute_policy_stats("before"))
    for month in sorted(BY_IMPORT_MONTH.months(imports)):
        batch = imports.filter(f"last_day(api_import_time) = DATE '{month}'")
        merge.rebuild(batch.select("pol_num"))
    return (
        compute_policy_stats("after")
        .join(stats_before, "pol_num", "left")
        .selectExpr(
            "pol_num",
            "nvl(rows_before, 0) AS rows_before",
            "rows_after",
            "nbv_before",
            "nbv_after",
        )
    )
