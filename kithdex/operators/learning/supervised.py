"""What the supervised models share: the held-out split, scoring and the form of a result."""

from typing import NamedTuple

from pyspark.ml.regression import (
    GeneralizedLinearRegressionModel,
    LinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

_HOLDOUT_MODULUS = 5


class Predictions(NamedTuple):
    """A model's predictions, and a one-row report of its quality on the held-out rows."""

    rows: DataFrame
    quality: DataFrame


def is_held_out(user: str) -> Column:
    """Whether a user's label is kept from training. The split is stable from run to run."""
    return col(user) % _HOLDOUT_MODULUS == 0


def linear_response(
    model: LinearRegressionModel | GeneralizedLinearRegressionModel, inputs: str
) -> Column:
    """A fitted model's weighted sum of an array column, as a plain expression.

    Unlike ``model.transform``, this ships no model object and stays in generated code.
    """
    weights = model.coefficients.toArray().tolist()
    terms = (col(inputs)[place] * weight for place, weight in enumerate(weights))
    return sum(terms, lit(model.intercept))
