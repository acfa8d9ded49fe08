"""Update upsell matches as policy ownership links are created, ended and restored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.operators.joins import lookup_join
from covermart.operators.screening import screen
from covermart.plans.purchases import filter_valid_sales
from covermart.sources.book import Book
from covermart.storage.batches import KeyedTable
from covermart.storage.scratch import materialize
from covermart.streaming.job import StreamJob, backfill
from covermart.streaming.policies import MatchTables

_LINK_KEY = ["pol_num", "cli_num"]


def owned_matches(book: Book, output: str) -> StreamJob:
    """Maintain current owners' matches; ``policies`` and ``owner_link_changes`` must be streams.

    A link is active if its highest ``change_id`` is an activation; deactivations win ties. The
    result is therefore unaffected by duplicates, arrival order or lag between the streams. Each
    micro-batch joins the sales and links of the affected policies, then adds or retracts matches.
    """
    sales_df = filter_valid_sales(book.policies).drop("plan_code")
    changes_df = (
        book.owner_link_changes.dropna(subset=_LINK_KEY)
        .filter("rec_status IN ('A', 'D')")
        .selectExpr(*_LINK_KEY, "struct(change_id, rec_status) AS latest")
    )

    def join_links_to_policies(
        links_df: DataFrame, policies_df: DataFrame
    ) -> DataFrame:
        joined_df = lookup_join(links_df, policies_df, ["pol_num"], "inner")
        return joined_df.withColumn("owned", expr("latest.rec_status = 'A'"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        batch_sales_df = batch_df.filter("latest IS NULL").select(sales_df.columns)
        new_sales_df = sales_table.upsert(batch_sales_df, batch_id)
        new_changes_df = batch_df.filter("latest IS NOT NULL").select(
            changes_df.columns
        )
        # A false positive from screen() includes all of that link's versions, so it is rewritten as is.
        links_df = links_table.versions(before=batch_id).drop("batch")
        affected_links_df = links_table.upsert(
            new_changes_df.unionByName(
                screen(links_df, new_changes_df.select(_LINK_KEY))
            )
            .unionByName(screen(links_df, new_sales_df.select("pol_num")))
            .groupBy(_LINK_KEY)
            .agg(expr("max(latest) AS latest")),
            batch_id,
        )
        sale_versions_df = sales_table.versions(before=batch_id + 1)
        policies_df = sales_table.newest(
            screen(sale_versions_df, affected_links_df.select("pol_num"))
        )
        match_tables.apply(
            join_links_to_policies(affected_links_df, policies_df), batch_id
        )

    job_dir = f"{output}/owned_matches"
    sales_table = KeyedTable(
        book.spark, f"{job_dir}/sales", sales_df.schema, ["pol_num"]
    )
    links_table = KeyedTable(
        book.spark, f"{job_dir}/links", changes_df.schema, _LINK_KEY
    )
    match_tables = MatchTables(job_dir, join_links_to_policies(changes_df, sales_df))
    return StreamJob(
        job_dir,
        sales_df.unionByName(changes_df, True),
        process_batch,
        match_tables.read,
    )


def stream_ownership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the policies and link changes in ``data_dir`` and return current owners' matches."""
    streaming_tables = ["policies", "owner_link_changes"]
    return backfill(owned_matches, Book.from_folder(spark, data_dir), streaming_tables)
