"""Link prediction for pairs of unlinked users."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log1p,
    try_divide,
    year,
)

from kithdex.functions.fields import null_if_empty
from kithdex.operators.events import filter_add_events
from kithdex.operators.graph.closeness import pair_scores
from kithdex.operators.graph.friendships import FriendGraph
from kithdex.operators.learning.supervised import (
    Predictions,
    is_held_out,
    linear_response,
)
from kithdex.operators.links import (
    LINK,
    PAIR,
    attach_user_columns,
    hot_users,
    canonical_pair_columns,
    requested_pairs,
    filter_valid_links,
)
from kithdex.operators.profiles import parse_birthdates
from kithdex.plans.ordered import exclusive_running_sum
from kithdex.plans.scratch import Stage, materialize

# Age gaps are capped at this value, which is also imputed for unknown gaps.
_LARGE_AGE_GAP_YEARS = 30
# Scores are rounded to this many decimals to bound the number of points on the ROC curve.
_ROC_DECIMALS = 4


def _features() -> Column:
    degree_cols = ["n_friends_a", "n_friends_b"]
    year_gap = F.abs(col("year_a") - col("year_b"))
    features = [
        log1p("n_mutual"),
        col("n_mutual") > 0,
        log1p("adamic_adar"),
        col("jaccard"),
        log1p(least(*degree_cols)),
        log1p(greatest(*degree_cols)),
        col("city_a") == col("city_b"),
        col("province_a") == col("province_b"),
        log1p(least(year_gap, lit(_LARGE_AGE_GAP_YEARS))),
        year_gap.isNull(),
    ]
    numeric_features = [
        coalesce(feature.cast("double"), lit(0.0)) for feature in features
    ]
    return array(*numeric_features).alias("features")


def _build_labelled_pairs(
    graph: FriendGraph, requests: DataFrame, profiles: DataFrame, events: DataFrame
) -> DataFrame:
    """Build features and labels for requested, unlinked pairs. Events are used only for labels."""
    existing_pairs = (
        filter_valid_links(graph.links)
        .select(*canonical_pair_columns(*LINK))
        .distinct()
    )
    candidate_pairs = (
        requested_pairs(requests).filter(col("user_a") != col("user_b")).select(PAIR)
    )
    pairs = materialize(
        candidate_pairs.distinct().join(existing_pairs, PAIR, "left_anti")
    )
    user_attributes = parse_birthdates(profiles).select(
        "user_id",
        year("dob").alias("year"),
        *(null_if_empty(col(name)).alias(name) for name in ("city", "province")),
    )
    added_pairs = (
        filter_add_events(events)
        .select(*canonical_pair_columns(*LINK), lit(True).alias("linked"))
        .distinct()
    )
    labelled = pair_scores(graph, pairs).join(added_pairs, PAIR, "left").fillna(False)
    return attach_user_columns(
        labelled, user_attributes, "left", hot_users(pairs)
    ).select(*PAIR, "linked", is_held_out("user_a").alias("held_out"), _features())


def _evaluate_auc(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC on the held-out pairs, giving ties half credit."""
    score_bins = (
        predictions.filter("held_out")
        .groupBy(F.round("score", _ROC_DECIMALS).alias("score"))
        .agg(
            count_if("linked").alias("n_true"),
            count_if(~col("linked")).alias("n_false"),
        )
        .withColumn(
            "n_beaten",
            exclusive_running_sum("n_false", [], ["score"]) + col("n_false") / 2,
        )
    )
    n_comparisons = F.sum("n_true").cast("double") * F.sum("n_false")
    return score_bins.agg(
        F.sum("n_true").alias("n_linked"),
        F.sum("n_false").alias("n_unlinked"),
        try_divide(F.sum(col("n_true") * col("n_beaten")), n_comparisons).alias("auc"),
    )


def predict_new_links(
    graph: FriendGraph, requests: DataFrame, profiles: DataFrame, events: DataFrame
) -> Predictions:
    """Predict the probability that either user adds the other, for each requested, unlinked pair.

    Fits a logistic regression on mutual friend, degree, location and age features. Pairs that are
    ``held_out`` are scored, but their labels are used only for evaluation.
    """
    is_training = ~col("held_out")
    examples = Stage.save(
        _build_labelled_pairs(graph, requests, profiles, events),
        n_linked=count_if(is_training & col("linked")),
        n_training=count_if(is_training),
    )
    n_linked = examples.measures["n_linked"]
    n_training = examples.measures["n_training"]
    if 0 < n_linked < n_training:
        training = examples.rows.filter(is_training).select(
            array_to_vector(col("features")).alias("features"),
            col("linked").cast("double").alias("label"),
        )
        # With so few features, iteratively reweighted least squares converges in a few passes.
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-3
        )
        score = 1 / (1 + exp(-linear_response(regression.fit(training), "features")))
    else:
        # Without both classes in the training set, fall back to the smoothed base rate.
        score = lit((n_linked + 1) / (n_training + 2))
    predictions = examples.rows.select(
        *PAIR, "linked", "held_out", score.alias("score")
    )
    return Predictions(predictions, _evaluate_auc(predictions))
