"""Recommendations of the non-digital plans that each client is most likely to buy next."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.operators.joins import lookup_join
from covermart.plans.purchases import build_purchases
from covermart.sources.book import Book
from covermart.storage.scratch import materialize

TRAINING_CUTOFF = date(2023, 1, 1)

# Weight of the popularity prior, as an equivalent number of observed transitions.
_POPULARITY_WEIGHT = 20


def recommend(purchases: DataFrame, num_offers: int = 3) -> DataFrame:
    """Return each client's top unpurchased plans, ranked by transition probability.

    A client's history lists plans in order of first purchase, so its length is bounded by the
    catalogue size. ``score`` is the transition probability from the client's latest plan to the
    offered plan, smoothed towards that plan's overall popularity when transitions are sparse.
    """
    histories = materialize(
        purchases.groupBy("cli_num", "plan_code", "is_digital")
        .agg(expr("min(issue_date) AS since"))
        .groupBy("cli_num")
        .agg(
            expr(
                "sort_array(collect_list(struct(since, plan_code, is_digital))) AS steps"
            )
        )
        .selectExpr(
            "cli_num", "steps.plan_code AS owned", "steps.is_digital AS digital"
        )
        .withColumn("newest", expr("element_at(owned, -1)"))
    )
    candidates = "filter(ranking, offer -> NOT array_contains(owned, offer.plan_code))"
    return (
        lookup_join(
            histories, materialize(_rank_next_plans(histories)), ["newest"], "inner"
        )
        .selectExpr(
            "cli_num",
            f"posexplode(slice({candidates}, 1, {num_offers})) AS (index, offer)",
        )
        .selectExpr(
            "cli_num",
            "index + 1 AS offer_rank",
            "offer.plan_code",
            "-offer.cost AS score",
        )
    )


def next_plan_recommendations(
    spark: SparkSession, data_dir: str, before: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the top three offers per client, based on purchases issued before the given date."""
    book = Book.from_folder(spark, data_dir)
    return recommend(build_purchases(book, up_to=before - timedelta(days=1)))


def _rank_next_plans(histories: DataFrame) -> DataFrame:
    """Build a ``ranking`` of all non-digital plans by descending score for each ``newest`` plan."""
    transitions = materialize(
        histories.selectExpr(
            "owned", "digital", "posexplode(owned) AS (index, plan_code)"
        )
        .selectExpr(
            "plan_code",
            "digital[index] AS is_digital",
            "if(NOT get(digital, index + 1), get(owned, index + 1), NULL) AS next_plan",
        )
        .groupBy("plan_code", "is_digital", "next_plan")
        .count()
    )
    popularity = (
        transitions.filter("NOT is_digital")
        .groupBy("plan_code")
        .agg(expr("sum(count) AS buyers"))
        .selectExpr(
            "struct(collect_list(struct(plan_code, buyers)) plans, sum(buyers) buyers)"
        )
    )
    score = (
        f"(nvl(onward[plan.plan_code], 0) + {_POPULARITY_WEIGHT} * plan.buyers / market.buyers)"
        f" / (moved + {_POPULARITY_WEIGHT})"
    )
    offers = f"transform(market.plans, plan -> struct(-{score} AS cost, plan.plan_code plan_code))"
    return (
        transitions.groupBy(expr("plan_code AS newest"))
        .agg(
            expr(
                "map_from_entries(collect_list(nvl2(next_plan, struct(next_plan, count), NULL)))"
                " AS onward"
            ),
            expr("sum(nvl2(next_plan, count, 0)) AS moved"),
        )
        .withColumn("market", popularity.scalar())
        .selectExpr("newest", f"sort_array({offers}) AS ranking")
    )
