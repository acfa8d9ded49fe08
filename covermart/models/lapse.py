"""Lapse risk model for issued policies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermart.functions.codes import is_digital, is_held, is_valid_sale
from covermart.functions.money import annual_premium, mode_months
from covermart.models.linear import fit_logistic_regression, with_prediction
from covermart.rules import CLOSING_DATE
from covermart.sources.book import Book
from covermart.storage.scratch import materialize
from covermart.threads import run_in_parallel

# All features are binned, so the aggregated training set stays small as the policy count grows.
FEATURES = {
    "family": "left(plan_code_base, 2)",
    "mode": "nvl(string(mode_months), 'unknown')",
    "premium_band": "string(floor(ln(annual_premium)))",
    "age": "concat(is_digital, ' ', age_years)",
    "decades": "age_years / 10",
}


def score_lapse_risk(
    policies: DataFrame, run_date: date, num_folds: int = 3
) -> DataFrame:
    """Return the predicted lapse ``risk`` and actual outcome of each valid, issued policy.

    Predictions are out-of-fold to avoid label leakage: policies are assigned to folds by a hash of
    the policy number, and each fold is scored by a model trained on the others.
    """
    sales = (
        policies.filter(is_valid_sale())
        .filter("pol_iss_dt IS NOT NULL")
        .selectExpr(
            "*", f"floor(datediff(DATE '{run_date}', pol_iss_dt) / 365.25) AS age_years"
        )
        .withColumns(
            {
                "label": ~is_held(),
                "is_digital": is_digital(),
                "mode_months": mode_months(),
                "annual_premium": annual_premium(),
            }
        )
        .selectExpr(
            "pol_num",
            "label",
            f"pmod(xxhash64(pol_num), {num_folds}) AS fold",
            *[f"{expr} AS {name}" for name, expr in FEATURES.items()],
        )
    )
    training_data = materialize(
        sales.groupBy("fold", *FEATURES).agg(
            F.expr("avg(int(label)) AS label"), F.expr("count(*) AS weight")
        )
    )
    models = run_in_parallel(
        policies.sparkSession,
        lambda fold: fit_logistic_regression(
            training_data.filter(f"fold != {fold}"), list(FEATURES)
        ),
        range(num_folds),
    )
    risk_cols = [f"risk_{fold}" for fold in range(num_folds)]
    for model, risk_col in zip(models, risk_cols, strict=True):
        sales = with_prediction(sales, model, risk_col)
    fold_cases = " ".join(
        f"WHEN {fold} THEN {risk_col}" for fold, risk_col in enumerate(risk_cols)
    )
    return sales.selectExpr(
        "pol_num", "label AS has_ended", f"CASE fold {fold_cases} END AS risk"
    )


def lapse_risk(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Score lapse risk for ``data_dir``, to identify at-risk active policies for follow-up."""
    return score_lapse_risk(Book.from_folder(spark, data_dir).policies, run_date)
