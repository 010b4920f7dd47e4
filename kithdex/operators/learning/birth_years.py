"""Imputation of missing or implausible birth years from those of a user's friends."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    percentile,
    sqrt,
    when,
)

from kithdex.operators.graph.friendships import FriendGraph
from kithdex.operators.learning.supervised import (
    Predictions,
    is_held_out,
    linear_response,
)
from kithdex.operators.profiles import parse_birthdates
from kithdex.plans.scratch import Stage, materialize

_QUANTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
# Divided by the number of training users, so that small training sets do not overfit.
_RIDGE_PENALTY = 300.0


def _aggregate_friend_birth_years(graph: FriendGraph, training: DataFrame) -> DataFrame:
    """Aggregate the birth years of each user's friends, using only the training set."""
    return (
        graph.edges_with(training.select("user_id", "known_year"))
        .groupBy("user_id")
        .agg(
            count("*").alias("n_known"),
            avg("known_year").alias("friend_mean"),
            # The aggregation buffer holds one count per distinct year, so it stays small for hubs.
            percentile("known_year", _QUANTILES).alias("quantiles"),
        )
    )


def _features(global_mean: float) -> Column:
    """Build features that signal an unreliable friend mean: skewed years or a small sample."""
    baseline = col("friend_mean")
    global_offset = global_mean - baseline
    quantile_offsets = [col("quantiles")[i] - baseline for i in range(len(_QUANTILES))]
    features = [*quantile_offsets, global_offset, global_offset / col("n_known")]
    return array(*(coalesce(feature, lit(0.0)) for feature in features))


def predict_birth_year(
    graph: FriendGraph, profiles: DataFrame, min_year: int, max_year: int
) -> Predictions:
    """Predict the birth year of every user who has no plausible one or is ``held_out``.

    The baseline is the mean birth year of the user's friends. A ridge regression is fitted to its
    residuals whenever there is at least one training user.
    """
    year = F.year("dob").cast("bigint")
    is_training = isnotnull("known_year") & ~col("held_out")
    users = Stage.save(
        parse_birthdates(profiles).select(
            "user_id",
            is_held_out("user_id").alias("held_out"),
            when(year.between(min_year, max_year), year).alias("known_year"),
        ),
        n_training=count_if(is_training),
        mean=avg(when(is_training, col("known_year"))),
    )
    global_mean = users.measures["mean"] or (min_year + max_year) / 2
    friend_stats = _aggregate_friend_birth_years(graph, users.rows.filter(is_training))
    examples = materialize(
        users.rows.join(friend_stats, "user_id", "left")
        .fillna({"friend_mean": global_mean})
        .withColumn("features", _features(global_mean))
    )
    estimate = col("friend_mean")
    if n_training := users.measures["n_training"]:
        training = examples.filter(is_training).select(
            array_to_vector(col("features")).alias("features"),
            (col("known_year") - estimate).alias("label"),
        )
        model = LinearRegression(
            regParam=_RIDGE_PENALTY / n_training, solver="normal"
        ).fit(training)
        estimate += linear_response(model, "features")
    clamped_year = least(greatest(estimate, lit(min_year)), lit(max_year))
    predictions = examples.filter(~is_training).withColumn(
        "predicted_year", clamped_year
    )

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - col("known_year")) ** 2))

    metrics = predictions.agg(
        count("known_year").alias("n_held_out"),
        rmse("predicted_year").alias("rmse"),
        rmse("friend_mean").alias("friend_mean_rmse"),
    )
    return Predictions(
        predictions.select(*users.rows.columns, "predicted_year"), metrics
    )
