"""Fit logistic regression with MLlib and apply it as a native column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit

from tallyhouse.plans.scratch import materialize

# A small L2 penalty makes the optimum unique, even with collinear features or perfectly separable labels.
L2_PENALTY = 1e-3
# Each iteration scans the training data, and a tighter tolerance barely changes the predictions.
TOLERANCE = 1e-3
# Features are flags, ratios and logarithms, so a bin width of 0.2 is precise enough.
BINS_PER_UNIT = 5


def fit_logistic_regression(
    training_df: DataFrame, label: str, features: Sequence[str]
) -> Column:
    """Fit a model and return an expression for the probability that ``label`` is 1, or 0.5 with no training data.

    Rows with the same label and binned features are aggregated into one weighted example, without sampling. The input
    is scanned once and the optimiser iterates over far fewer rows. The returned expression uses the unbinned features.
    """
    binned_features = [
        expr(f"rint(double({name}) * {BINS_PER_UNIT})") for name in features
    ]
    weighted_df = materialize(
        training_df.groupBy(label, *binned_features)
        .count()
        .toDF("label", *features, "weight"),
        "examples",
    )
    if weighted_df.isEmpty():
        return lit(0.5)
    estimator = LogisticRegression(
        family="binomial", weightCol="weight", regParam=L2_PENALTY, tol=TOLERANCE
    )
    model = estimator.fit(
        weighted_df.withColumn("features", array_to_vector(array(*features)))
    )
    coefficients = (model.coefficients.toArray() * BINS_PER_UNIT).tolist()
    terms = (
        col(name).cast("double") * coef
        for name, coef in zip(features, coefficients, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
