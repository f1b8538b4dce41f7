"""Scoring with a fitted linear model."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import col, lit

# Round coefficients to this precision, because their trailing digits vary with task completion order.
_STABLE_DECIMALS = 5


def linear_term(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the model's linear predictor for the ``inputs`` array, reproducible across fits on the same data."""
    inputs = col("inputs")
    weights = model.coefficients.toArray().round(_STABLE_DECIMALS).tolist()
    intercept = lit(round(model.intercept, _STABLE_DECIMALS))
    return sum(
        (inputs[index] * weight for index, weight in enumerate(weights)), intercept
    )
