"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Light L2 regularization keeps the weights finite on small, perfectly separable training sets.
_REG_PARAM = 0.001
# Round weights for reproducibility: further digits depend on task completion order.
_ROUNDING_DIGITS = 6


def fit_logistic_model(
    df: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit a model on non-null `features` and return an expression for the probability of `label`.

    If `df` does not contain both classes, no weights can be learned. The result is then the
    Laplace-smoothed positive rate, which is 0.5 for empty input.
    """
    row_count, positive_count = df.agg(F.count("*"), F.count_if(label)).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    numeric_features = [feature.cast("double") for feature in features]
    vector = array_to_vector(F.array(*numeric_features))
    training_df = df.select(
        label.cast("double").alias("label"), vector.alias("features")
    )
    model = LogisticRegression(regParam=_REG_PARAM).fit(training_df)
    intercept, *weights = (
        round(float(w), _ROUNDING_DIGITS)
        for w in [model.intercept, *model.coefficients]
    )
    terms = (
        weight * feature
        for weight, feature in zip(weights, numeric_features, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))
