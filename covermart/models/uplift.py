"""Causal uplift of a digital sale on later premium, estimated against matched non-buyers.

Uses coarsened exact matching (Iacus, King and Porro, 2012). It controls for the covariates in
``STRATUM``; any other confounders still bias the estimate.

Only clients who existed before their index date can be matched. Anyone else appears in the data
only because of a later purchase, so using them as controls would introduce selection bias. Buyers
in the ``new`` segment therefore get descriptive statistics but no effect estimate.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermart.functions.segments import age_band
from covermart.operators.joins import lookup_join
from covermart.plans.customers import get_first_purchases
from covermart.plans.purchases import aggregate_daily_purchases, build_purchases
from covermart.rules import CLOSING_DATE, UPSELL_DAYS
from covermart.sources.book import Book
from covermart.storage.scratch import materialize

# Matching covariates as of the index date. Clients are compared only if all of these are equal.
STRATUM = {
    "period": "year(index_date)",
    "age_band": "age_band",
    "segment": "if(frst_iss_dt < index_date OR prior_purchases > 0, 'returning', 'new')",
    "history": "least(prior_purchases, 3)",
    "spending": "floor(ln(try_divide(prior_premium, prior_purchases)))",
    "bought_lately": "recent_purchases > 0",
}


def build_study_population(book: Book, run_date: date) -> DataFrame:
    """Return buyers and controls with their ``STRATUM`` and the ``outcome`` after their index date.

    A buyer's index date and ``plan_code`` come from their first digital purchase. Customers with no
    digital purchase get a hash-based index date in the same period and are included only if they
    were already clients by then. The outcome is the premium of non-digital purchases within the
    upsell window, which must have ended by the run date.
    """
    last_day = run_date - timedelta(days=UPSELL_DAYS)
    daily_purchases = materialize(
        aggregate_daily_purchases(build_purchases(book, up_to=run_date)).select(
            "cli_num", "issue_date", "opener.plan_code", "others", "other_premium"
        )
    )
    first_digital_sales = (
        daily_purchases.filter("plan_code IS NOT NULL")
        .groupBy("cli_num")
        .agg(
            F.expr("min(issue_date) AS start_date"),
            F.expr("min_by(plan_code, issue_date) AS plan_code"),
        )
    )
    (first_day,) = (
        daily_purchases.filter("plan_code IS NOT NULL")
        .selectExpr("min(issue_date)")
        .first()
    )
    period_days = max((last_day - (first_day or last_day)).days, 0) + 1
    control_date = (
        f"date_sub(DATE '{last_day}', int(pmod(xxhash64(cli_num), {period_days})))"
    )
    clients = materialize(
        first_digital_sales.join(book.customers, "cli_num", "full")
        .withColumn("age_band", age_band())
        .selectExpr(
            "cli_num",
            "plan_code",
            "age_band",
            f"nvl(start_date, {control_date}) index_date",
        )
        .filter(f"index_date <= DATE '{last_day}'")
    )
    activity = (
        lookup_join(daily_purchases.drop("plan_code"), clients, ["cli_num"], "inner")
        .withColumn("since", F.expr("datediff(issue_date, index_date)"))
        .groupBy("cli_num")
        .agg(
            F.expr("sum(if(since < 0, others, 0)) AS prior_purchases"),
            F.expr("sum(if(since < 0, other_premium, 0)) AS prior_premium"),
            F.expr(
                f"sum(if(since BETWEEN -{UPSELL_DAYS} AND -1, others, 0)) AS recent_purchases"
            ),
            F.expr(
                f"sum(if(since BETWEEN 1 AND {UPSELL_DAYS}, other_premium, 0)) AS outcome"
            ),
        )
    )
    return (
        clients.join(activity, "cli_num", "left")
        .fillna(0, ["prior_purchases", "recent_purchases", "outcome"])
        .join(
            get_first_purchases(book).withColumnRenamed("po_num", "cli_num"),
            "cli_num",
            "left",
        )
        .selectExpr(
            "cli_num",
            "plan_code",
            "double(outcome) AS outcome",
            *[f"{expr} AS {name}" for name, expr in STRATUM.items()],
        )
        .filter("plan_code IS NOT NULL OR segment = 'returning'")
    )


def estimate_matched_uplift(population: DataFrame) -> DataFrame:
    """Estimate premium uplift by first plan and segment, with an ``all`` rollup for each.

    Controls are weighted to the buyers' distribution over strata. Buyers whose stratum has no
    control are included in ``buyers`` and ``observed_premium``, but excluded from
    ``matched_buyers``, the other premium metrics and the 95% confidence interval.
    """
    stratum_cols = list(STRATUM)
    stratum_window = f"OVER (PARTITION BY {', '.join(stratum_cols)})"
    stratum_stats = (
        population.withColumn(
            "plan_code",
            F.expr("explode(nvl2(plan_code, array(plan_code, 'all'), array(NULL)))"),
        )
        .groupBy("plan_code", *stratum_cols)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(outcome) AS mean"),
            F.expr("var_pop(outcome) AS variance"),
        )
        .withColumn(
            "control",
            F.expr(
                f"max(if(plan_code IS NULL, struct(n, mean, variance), NULL)) {stratum_window}"
            ),
        )
        .filter("plan_code IS NOT NULL")
        .withColumn("segment", F.expr("explode(array(segment, 'all'))"))
        .withColumn("matched", F.expr("nvl2(control, n, 0)"))
    )
    variance_term = "matched * variance + pow(matched, 2) * control.variance / greatest(control.n - 1, 1)"
    return (
        stratum_stats.groupBy("plan_code", "segment")
        .agg(
            F.expr("sum(n) AS buyers"),
            F.expr("sum(n * mean) / sum(n) AS observed_premium"),
            F.expr("sum(matched) AS matched_buyers"),
            F.expr("try_divide(sum(matched * mean), sum(matched)) AS buyer_premium"),
            F.expr(
                "try_divide(sum(matched * control.mean), sum(matched)) AS control_premium"
            ),
            F.expr(
                f"try_divide(sqrt(sum({variance_term})), sum(matched)) AS standard_error"
            ),
        )
        .selectExpr(
            "* EXCEPT (standard_error)",
            "buyer_premium - control_premium AS uplift",
            "uplift - 1.96 * standard_error AS ci_low",
            "uplift + 1.96 * standard_error AS ci_high",
        )
    )


def digital_sale_uplift(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Estimate the non-digital premium per buyer a first digital sale adds in the upsell window."""
    return estimate_matched_uplift(
        build_study_population(Book.from_folder(spark, data_dir), run_date)
    )
