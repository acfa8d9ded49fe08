"""Customer attributes: first purchase, holdings, VIP tier and agent flag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.functions.codes import is_held
from covermart.functions.segments import new_customer_flag, tenure, vip_category
from covermart.operators.joins import lookup_join, many_to_many_join
from covermart.sources.book import Book


def find_agent_customers(book: Book) -> DataFrame:
    """Match customers to agent records on the raw identity number, returning one row per match."""
    customers = book.customers.select("cli_num", "id_num")
    matches = many_to_many_join(
        customers, book.agent_identities.select("id_num"), ["id_num"]
    )
    return matches.selectExpr("cli_num", "'Y' AS agt_ind")


def get_first_purchases(book: Book) -> DataFrame:
    """Return each owner's earliest issue date in the snapshot, regardless of policy status."""
    return book.policy_snapshot.groupBy("po_num").agg(
        expr("min(frst_iss_dt) AS frst_iss_dt")
    )


def aggregate_holdings(book: Book) -> DataFrame:
    """Count held policies and sum their premium per owner.

    Duplicate rows are excluded from the policy count but included in the premium total.
    """
    return (
        book.policy_snapshot.filter(is_held())
        .groupBy("po_num")
        .agg(
            expr("count(DISTINCT pol_num) AS no_pols"), expr("sum(tot_ape) AS tot_ape")
        )
    )


def with_vip_tier(customers: DataFrame, held: DataFrame) -> DataFrame:
    """Add ``no_pols`` and ``tot_ape`` from the holdings, then derive ``tenure`` and ``vip_cat``."""
    return (
        customers.join(held.withColumnRenamed("po_num", "cli_num"), "cli_num", "left")
        .withColumn("tenure", tenure())
        .withColumn("vip_cat", vip_category())
    )


def with_agent_flag(customers: DataFrame, agent_customers: DataFrame) -> DataFrame:
    """Add ``agent_ind``; a customer matching several agent records gets one row per match."""
    return (
        customers.join(agent_customers, "cli_num", "left")
        .withColumn("agent_ind", expr("coalesce(agt_ind, 'N')"))
        .drop("agt_ind")
    )


def with_new_customer_flag(
    sales: DataFrame, book: Book, sale_date_col: str
) -> DataFrame:
    """Add the buyer's first issue date, ``frst_iss_dt``, and the ``new_ind`` flag."""
    first_purchases = get_first_purchases(book).withColumnRenamed("po_num", "cli_num")
    enriched = lookup_join(
        sales, first_purchases, ["cli_num"], like=book.policy_clients
    )
    return enriched.withColumn("new_ind", new_customer_flag(sale_date_col))


def vip_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's tenure, holdings and VIP tier."""
    book = Book.from_folder(spark, data_dir)
    tiers = with_vip_tier(book.customers, aggregate_holdings(book))
    return tiers.select("cli_num", "tenure", "no_pols", "tot_ape", "vip_cat")
