"""Logistic regression classifier shared by the scoring jobs."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr, lit

_REG_PARAM = 0.001


def fit_classifier(training_df: DataFrame, feature_columns: Sequence[str]) -> Column:
    """Fit a logistic regression on the boolean `label` and return the predicted probability as an expression.

    Features must be finite and similarly scaled. The training data is scanned several times. If it does
    not contain both classes, the result is a constant: the smoothed positive rate.
    """
    row_count, positive_count = training_df.agg(count("*"), count_if("label")).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    assembled = VectorAssembler(
        inputCols=list(feature_columns), outputCol="features"
    ).transform(training_df)
    # Standardization is disabled because it would amplify low-variance features and any label leakage in them.
    estimator = LogisticRegression(
        regParam=_REG_PARAM, standardization=False, maxIter=30, tol=1e-4
    )
    model = estimator.fit(assembled.selectExpr("features", "double(label) AS label"))
    terms = [
        f"{weight:.17e} * {name}"
        for name, weight in zip(feature_columns, model.coefficients, strict=True)
    ]
    # Round off floating-point noise, which varies with the order in which tasks sum their gradients.
    return expr(
        f"round(1 / (1 + exp(-({model.intercept:.17e} + {' + '.join(terms)}))), 6)"
    )
