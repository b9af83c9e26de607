"""Binary classification with logistic regression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RIDGE_PENALTY = 0.01


def fit_logistic_regression(
    training_df: DataFrame,
    features_column: str,
    label_column: str,
    max_iterations: int = 1000,
) -> Column:
    """Fit a logistic regression on a numeric array column and return a probability expression.

    The expression runs in generated code, so executors need no model object. If either class is
    missing from the training data, returns the Laplace-smoothed base rate. Training runs until the
    loss converges; reaching ``max_iterations`` raises an error instead of returning a poor model.
    """
    num_rows, num_positives = training_df.agg(
        F.count("*"), F.count_if(label_column)
    ).first()
    if num_positives in (0, num_rows):
        return F.lit((num_positives + 1) / (num_rows + 2))
    examples_df = training_df.select(
        array_to_vector(F.col(features_column)).alias("features"),
        F.col(label_column).cast("double").alias("label"),
    )
    estimator = LogisticRegression(
        regParam=RIDGE_PENALTY, maxIter=max_iterations, tol=1e-4
    )
    model = estimator.fit(examples_df)
    if model.summary.totalIterations >= max_iterations:
        raise ArithmeticError(
            f"the model of {label_column} did not converge in {max_iterations} steps"
        )
    terms = [
        F.col(features_column)[index] * float(w)
        for index, w in enumerate(model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
