"""Agent sales analytics: leaderboards, sales to agents and upsell handoffs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from covermart.functions.codes import is_valid_identity_number
from covermart.functions.money import total
from covermart.operators.joins import lookup_join
from covermart.operators.sizing import materialize_if_needed
from covermart.plans import mart
from covermart.plans.purchases import build_purchases
from covermart.rules import CLOSING_DATE
from covermart.sources.book import Book
from covermart.storage.scratch import materialize
from covermart.upsell.attribution import attribute_single_touch

_HANDOFF = """CASE
    WHEN servicer IS NULL OR writer IS NULL THEN 'unknown'
    WHEN servicer = writer THEN 'same_agent'
    WHEN servicer_location = writer_location THEN 'same_location'
    ELSE 'elsewhere'
END"""


def rank_top_agents(anchors: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top agents by new business value per month and region head, with region totals.

    The rank is the only window function, which lets Spark keep just the top rows of each task
    before the shuffle. Region totals are computed with a regular aggregation.
    """
    group_cols = ["reporting_date", "agent_code_level_6"]
    agent_totals = materialize(
        anchors.filter("agt_code IS NOT NULL")
        .groupBy(*group_cols, "agt_code", "pol_num")
        .agg(expr("max(nbv) AS nbv"))
        .groupBy(struct(*group_cols).alias("board"), "agt_code")
        .agg(expr("count(*) AS policies"), total("nbv").alias("nbv"))
    )
    region_totals = agent_totals.groupBy("board").agg(total("nbv").alias("region_nbv"))
    rank_expr = "row_number() OVER (PARTITION BY board ORDER BY nbv DESC, agt_code)"
    return (
        agent_totals.withColumn("agent_rank", expr(rank_expr))
        .filter(f"agent_rank <= {top_n}")
        .join(region_totals, "board")
        .select("board.*", "agt_code", "agent_rank", "policies", "nbv", "region_nbv")
    )


def count_sales_to_agents(book: Book) -> DataFrame:
    """Count total sales, self-purchases and sales to colleagues per writing agent.

    Only agents who sold to themselves or a colleague are returned.
    """
    identities = book.agent_identities.filter(is_valid_identity_number())
    agent_clients = lookup_join(
        book.customers.select("cli_num", "id_num").filter(is_valid_identity_number()),
        identities.select("id_num").distinct(),
        ["id_num"],
        "inner",
    )
    own_codes = identities.selectExpr(
        "id_num", "agt_code AS wa_cd_1", "true AS is_own"
    ).distinct()
    agent_sales = materialize_if_needed(
        build_purchases(book, details=["wa_cd_1"])
        .filter("wa_cd_1 IS NOT NULL")
        .select("pol_num", "cli_num", "wa_cd_1", "premium")
    )
    sales_with_buyer_ids = lookup_join(agent_sales, agent_clients, ["cli_num"])
    return (
        lookup_join(
            sales_with_buyer_ids, own_codes, ["wa_cd_1", "id_num"], like=agent_sales
        )
        .groupBy("wa_cd_1", "pol_num", "premium")
        .agg(expr("count(is_own) > 0 AS is_own"), expr("count(id_num) > 0 AS to_agent"))
        .groupBy(expr("wa_cd_1 AS agt_code"))
        .agg(
            expr("count(*) AS policies"),
            expr("count_if(is_own) AS own_policies"),
            expr("count_if(to_agent AND NOT is_own) AS colleague_policies"),
            total("premium").alias("premium"),
            total("if(is_own, premium, NULL)").alias("own_premium"),
        )
        .filter("own_policies + colleague_policies > 0")
    )


def summarize_upsell_handoffs(book: Book) -> DataFrame:
    """Aggregate upsells by month and by how the writing agent relates to the last-touch agent."""
    upsells = materialize_if_needed(attribute_single_touch(build_purchases(book)))
    writers = book.policies.selectExpr("pol_num AS upsell_pol_num", "wa_cd_1 AS writer")
    servicers = book.policies.selectExpr(
        "pol_num AS last_touch_pol_num", "agt_code AS servicer"
    )
    with_writers = lookup_join(upsells, writers, ["upsell_pol_num"], "inner")
    with_locations = with_agents = materialize_if_needed(
        lookup_join(
            with_writers, servicers, ["last_touch_pol_num"], "inner", like=upsells
        )
    )
    for role in ("writer", "servicer"):
        locations = book.agents.filter("loc_code != ''").toDF(role, f"{role}_location")
        with_locations = lookup_join(
            with_locations, locations, [role], like=with_agents
        )
    return with_locations.groupBy(
        expr("last_day(issue_date) AS upsell_month"), expr(f"{_HANDOFF} AS handoff")
    ).agg(
        expr("count(*) AS upsells"),
        total("premium").alias("premium"),
        expr("avg(days_since_last_touch) AS mean_days"),
    )


def agent_leaderboard(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Return the top ten agents per month and region head, ranked by digital sales value."""
    return rank_top_agents(mart.anchors(Book.from_folder(spark, data_dir), run_date))


def agent_self_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agents whose sales are inflated by policies sold to themselves or other agents."""
    return count_sales_to_agents(Book.from_folder(spark, data_dir))


def upsell_agent_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize agent handoffs between digital sales and their upsells in ``data_dir``."""
    return summarize_upsell_handoffs(Book.from_folder(spark, data_dir))
