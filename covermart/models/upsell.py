"""Propensity and premium models for digital buyers' repeat purchases within the upsell window.

Both models train on buyers whose first digital purchase precedes a cutoff date and score the rest.
To avoid leakage, features use only what was known on the day of that purchase.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from covermart.functions.dates import is_window_over
from covermart.functions.segments import age_band
from covermart.models.linear import (
    fit_linear_regression,
    fit_logistic_regression,
    with_prediction,
)
from covermart.plans.purchases import build_buyer_journeys, build_purchases
from covermart.rules import CLOSING_DATE, UPSELL_DAYS
from covermart.sources.book import Book
from covermart.storage.scratch import materialize, new_scratch_path

SCORING_START_DATE = date(2022, 7, 1)

FEATURES = {
    "plan": "plan_code",
    "age_band": "age_band",
    "town": "lower(trim(city))",
    "is_priced": "start_premium > 0",
    "log_premium": "ln(start_premium / 300)",
    "is_returning": "prior_purchases > 0",
    "log_prior_purchases": "ln(prior_purchases)",
    "log_prior_premium": "ln(try_divide(prior_premium, prior_purchases) / 20000)",
}


def build_buyer_features(book: Book, run_date: date) -> DataFrame:
    """Materialize one row per digital buyer with ``FEATURES``, outcomes and a window-closed flag.

    Premiums are divided by a typical value before the log transform, so a null feature is
    equivalent to a typical premium.
    """
    return materialize(
        build_buyer_journeys(build_purchases(book))
        .join(book.customers, "cli_num", "left")
        .withColumn("is_settled", is_window_over("start_date", run_date))
        .withColumn("age_band", age_band(years=5))
        .selectExpr(
            "cli_num",
            "start_date",
            "upsell_premium",
            f"nvl(days_to_upsell <= {UPSELL_DAYS}, false) AS converted",
            "is_settled",
            *[f"{expr} AS {name}" for name, expr in FEATURES.items()],
        )
    )


def train_propensity(buyers: DataFrame, model_dir: str) -> None:
    """Train on buyers with a closed upsell window; save the model to ``<model_dir>/propensity``."""
    training_data = buyers.filter("is_settled").selectExpr(
        "*", "converted AS label", "1D AS weight"
    )
    fit_logistic_regression(training_data, list(FEATURES)).write().overwrite().save(
        f"{model_dir}/propensity"
    )


def score_propensity(buyers: DataFrame, model_dir: str) -> DataFrame:
    """Score each buyer's ``propensity`` with the saved model, including the outcome if known."""
    model = PipelineModel.load(f"{model_dir}/propensity")
    return with_prediction(buyers, model, "propensity").selectExpr(
        "cli_num",
        "start_date",
        "if(is_settled, converted, NULL) AS converted",
        "propensity",
    )


def predict_premium(training_buyers: DataFrame, scoring_buyers: DataFrame) -> DataFrame:
    """Predict the upsell premium of ``scoring_buyers`` given conversion, alongside the actual.

    The target is log-transformed because premiums span orders of magnitude. If there are no upsells
    to train on, every prediction is 1, so all buyers rank equally.
    """
    has_upsell = "is_settled AND upsell_premium > 0"
    training_data = training_buyers.filter(has_upsell).selectExpr(
        "*", "ln(upsell_premium) AS label", "1D AS weight"
    )
    if training_data.isEmpty():
        scored = scoring_buyers.withColumn("logarithm", lit(0.0))
    else:
        scored = with_prediction(
            scoring_buyers,
            fit_linear_regression(training_data, list(FEATURES)),
            "logarithm",
        )
    return scored.selectExpr(
        "cli_num",
        f"if({has_upsell}, upsell_premium, NULL) AS actual_premium",
        "exp(logarithm) AS predicted_premium",
    )


def upsell_propensity(
    spark: SparkSession,
    data_dir: str,
    run_date: date = CLOSING_DATE,
    cutoff: date = SCORING_START_DATE,
) -> DataFrame:
    """Predict the upsell probability for each buyer who started on or after ``cutoff``."""
    training_buyers, scoring_buyers = _split_by_cutoff(
        build_buyer_features(Book.from_folder(spark, data_dir), run_date), cutoff
    )
    model_dir = new_scratch_path(spark, "models")
    train_propensity(training_buyers, model_dir)
    return score_propensity(scoring_buyers, model_dir)


def upsell_premium_model(
    spark: SparkSession,
    data_dir: str,
    run_date: date = CLOSING_DATE,
    cutoff: date = SCORING_START_DATE,
) -> DataFrame:
    """Predict the upsell premium for each buyer who started on or after ``cutoff``."""
    training_buyers, scoring_buyers = _split_by_cutoff(
        build_buyer_features(Book.from_folder(spark, data_dir), run_date), cutoff
    )
    return predict_premium(training_buyers, scoring_buyers)


def _split_by_cutoff(buyers: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = f"start_date < DATE '{cutoff}'"
    return buyers.filter(is_before_cutoff), buyers.filter(f"NOT {is_before_cutoff}")
