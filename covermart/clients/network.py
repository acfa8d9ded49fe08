"""Identify families and corporate schemes from the graph of clients linked by shared policies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.functions.money import total
from covermart.operators.graph import connected_components, find_nearest_origins
from covermart.operators.joins import lookup_join
from covermart.plans.customers import aggregate_holdings
from covermart.plans.purchases import build_purchases
from covermart.sources.book import Book
from covermart.storage.scratch import materialize


def find_connected_clients(book: Book) -> DataFrame:
    """Return each actively linked client with their group's ID, size and in-force premium.

    A group is a connected component, identified by its smallest client number.
    """
    members = materialize(connected_components(_client_policy_edges(book)))
    groups = (
        members.join(
            aggregate_holdings(book).withColumnRenamed("po_num", "node"), "node", "left"
        )
        .groupBy("label")
        .agg(
            expr("min(node) AS group_id"),
            expr("count(*) AS group_size"),
            total("tot_ape").alias("group_ape"),
        )
    )
    return lookup_join(members, groups, ["label"], "inner").selectExpr(
        "node AS cli_num", "group_id", "group_size", "group_ape"
    )


def find_referral_candidates(book: Book) -> DataFrame:
    """Return clients with no digital purchase and the nearest buyer who could refer them."""
    buyers = (
        build_purchases(book)
        .filter("is_digital")
        .selectExpr("cli_num AS node")
        .distinct()
    )
    reachable = find_nearest_origins(_client_policy_edges(book), buyers)
    return reachable.selectExpr("node AS cli_num", "hops", "origin AS nearest_buyer")


def client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of connected clients in ``data_dir``."""
    return find_connected_clients(Book.from_folder(spark, data_dir))


def digital_buyer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients in ``data_dir`` reachable from a digital buyer via shared policies."""
    return find_referral_candidates(Book.from_folder(spark, data_dir))


def _client_policy_edges(book: Book) -> DataFrame:
    active_links = book.policy_clients.filter("rec_status = 'A'")
    return active_links.selectExpr("cli_num AS node", "pol_num AS item")
