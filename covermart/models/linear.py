"""Regularized linear models over hashed features.

Feature hashing needs no vocabulary, so free text and unseen codes need no special handling and
nulls are ignored. String columns are treated as categorical and numeric columns as continuous. Both
models solve the normal equations, which takes a few passes over the data where a gradient method
takes dozens. Training data must have ``label`` and ``weight`` columns and should be materialized.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VarianceThresholdSelector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame

_HASH_SLOTS = 512

# Ridge penalty as an equivalent number of examples; its effect fades as the training set grows.
_PRIOR_STRENGTH = 20.0


def fit_logistic_regression(
    training_data: DataFrame, feature_cols: Sequence[str]
) -> PipelineModel:
    """Fit a logistic regression for the probability of a binary outcome.

    ``label`` is the outcome of a single example, or the positive rate of ``weight`` aggregated
    examples. Aggregating each class separately would initialize the fit at probabilities near 0
    and 1 and make it diverge.

    One featureless pseudo-observation of weight 0.5 is added per class (the Jeffreys prior). This
    keeps the fit defined when one or both classes are missing from the data.
    """
    prior = training_data.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "0.5D AS weight"
    )
    observed = training_data.selectExpr(
        *feature_cols, "double(label) AS label", "weight"
    )
    estimator = GeneralizedLinearRegression(family="binomial", tol=0.01)
    return _fit(
        estimator, observed.unionByName(prior, allowMissingColumns=True), feature_cols
    )


def fit_linear_regression(
    training_data: DataFrame, feature_cols: Sequence[str]
) -> PipelineModel:
    """Fit a numeric ``label`` by regularized least squares."""
    return _fit(
        LinearRegression(solver="normal", standardization=False),
        training_data,
        feature_cols,
    )


def with_prediction(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the model's predicted probability or value as the column ``output_col``."""
    return (
        model.transform(df)
        .drop("hashed", "features")
        .withColumnRenamed("prediction", output_col)
    )


def _fit(
    estimator: Estimator, training_data: DataFrame, feature_cols: Sequence[str]
) -> PipelineModel:
    (total_weight,) = training_data.selectExpr("sum(weight)").first()
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="hashed", numFeatures=_HASH_SLOTS
    )
    # Drop unused hash buckets: they make the system singular, forcing an approximate solver.
    selector = VarianceThresholdSelector(featuresCol="hashed", outputCol="features")
    estimator.setParams(weightCol="weight", regParam=_PRIOR_STRENGTH / total_weight)
    return Pipeline(stages=[hasher, selector, estimator]).fit(training_data)
