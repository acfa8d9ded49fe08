"""Agent tier history from the monthly scorecard. If a date has multiple tiers, the best is used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.functions.dates import calendar_months_between
from covermart.operators.temporal import join_as_of
from covermart.sources.book import Book


def build_tier_periods(scorecard: DataFrame) -> DataFrame:
    """Return one row per agent and period of consecutive month ends in the same tier."""
    window = "(PARTITION BY agt_code ORDER BY monthend_dt)"
    same_period = (
        "tier_before = agent_tier AND month_before = trunc(monthend_dt, 'MM') - 1"
    )
    return (
        scorecard.filter(
            "agent_tier IS NOT NULL AND monthend_dt = last_day(monthend_dt)"
        )
        .groupBy("agt_code", "monthend_dt")
        .agg(expr("min(agent_tier) AS agent_tier"))
        .selectExpr(
            "*",
            f"lag(agent_tier) OVER {window} AS tier_before",
            f"lag(monthend_dt) OVER {window} AS month_before",
        )
        .withColumn(
            "from_month",
            expr(f"max(if({same_period}, NULL, monthend_dt)) OVER {window}"),
        )
        .groupBy("agt_code", "from_month")
        .agg(
            expr("max(monthend_dt) AS to_month"),
            expr("min(agent_tier) AS agent_tier"),
            expr("int(count(*)) AS spell_months"),
            expr("min_by(tier_before, monthend_dt) AS previous_tier"),
        )
    )


def get_last_known_tiers(book: Book) -> DataFrame:
    """Return the servicing agent's latest tier as of each policy's issue month, and its staleness."""
    tiers = book.agent_scorecard.filter("agent_tier IS NOT NULL").selectExpr(
        "agt_code",
        "monthend_dt",
        "struct(-unix_date(monthend_dt), agent_tier, monthend_dt) latest",
    )
    policies = book.policies.selectExpr(
        "pol_num", "agt_code", "last_day(pol_iss_dt) monthend_dt"
    )
    return join_as_of(policies, tiers, "agt_code", "monthend_dt", latest="min").select(
        "pol_num",
        expr("nvl(latest.agent_tier, 'Unknown') AS agent_tier"),
        expr("latest.monthend_dt AS tier_dt"),
        calendar_months_between("monthend_dt", "latest.monthend_dt").alias(
            "months_stale"
        ),
    )


def agent_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of tier periods from the scorecard in ``data_dir``."""
    return build_tier_periods(Book.from_folder(spark, data_dir).agent_scorecard)


def agent_tier_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agent tiers for the policies in ``data_dir``, forward-filling scorecard gaps."""
    return get_last_known_tiers(Book.from_folder(spark, data_dir))
