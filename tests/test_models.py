"""Test model accuracy on held-out data and check for label leakage."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, least, when

from kithdex.operators.graph.friendships import FriendGraph
from kithdex.operators.learning import birth_years, new_links, topics
from kithdex.queries.inputs import load_friend_graph, load_current_profiles
from kithdex.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.comparing import collect_sorted_rows
from tests.odd_tables import TABLES


def auc(scores: list[float], labels: list[bool]) -> float:
    values = np.array(scores)
    is_positive = np.array(labels)
    return (
        np.sign(np.subtract.outer(values[is_positive], values[~is_positive])).mean() + 1
    ) / 2


def link_predictions(spark, data_dir, events):
    return new_links.predict_new_links(
        load_friend_graph(spark, data_dir),
        read_table(spark, data_dir, "pair_requests"),
        load_current_profiles(spark, data_dir, "dob_raw", "city", "province"),
        events,
    )


def test_link_prediction_auc_meets_common_neighbors_baseline(spark, medium_dir):
    friends = brute_force.build_adjacency(
        brute_force.read_table_rows(medium_dir, "friend_links")
    )
    predictions = link_predictions(
        spark, medium_dir, read_table(spark, medium_dir, "link_events")
    )
    held_out = predictions.rows.filter("held_out").collect()
    labels = [row.linked for row in held_out]
    baseline_scores = [
        len(friends.get(r.user_a, set()) & friends.get(r.user_b, set()))
        for r in held_out
    ]
    model_auc = auc([row.score for row in held_out], labels)
    assert model_auc >= auc(baseline_scores, labels) - 0.01
    assert predictions.quality.first().auc == pytest.approx(model_auc, abs=0.002)


def test_held_out_events_do_not_leak_into_link_scores(spark, small_dir):
    events = read_table(spark, small_dir, "link_events")
    training_events = events.filter(least("user_id", "friend_id") % 5 != 0)
    all_event_scores, training_only_scores = (
        [
            row[-1]
            for row in collect_sorted_rows(
                link_predictions(spark, small_dir, event_log).rows
            )
        ]
        for event_log in (events, training_events)
    )
    assert all_event_scores == pytest.approx(training_only_scores)


def test_birth_year_rmse_is_no_worse_than_friend_mean_baseline(spark, medium_dir):
    graph = load_friend_graph(spark, medium_dir)
    profiles = load_current_profiles(spark, medium_dir, "dob_raw")
    predictions = birth_years.predict_birth_year(graph, profiles, 1900, 2020)
    rows = predictions.rows.collect()
    errors = [row.predicted_year - row.known_year for row in rows if row.known_year]
    metrics = predictions.quality.first()
    assert metrics.rmse == pytest.approx(np.sqrt(np.mean(np.square(errors))))
    assert metrics.rmse <= metrics.friend_mean_rmse
    assert metrics.rmse < np.std([row.known_year for row in rows if row.known_year])


def test_held_out_birthdates_do_not_leak_into_predictions(spark, small_dir):
    graph = load_friend_graph(spark, small_dir)
    profiles = load_current_profiles(spark, small_dir, "dob_raw")
    altered_dob = when(col("user_id") % 5 == 0, "1/1/1901").otherwise(col("dob_raw"))
    before, after = (
        [
            row[-1]
            for row in collect_sorted_rows(
                birth_years.predict_birth_year(graph, df, 1900, 2020).rows
            )
        ]
        for df in (profiles, profiles.withColumn("dob_raw", altered_dob))
    )
    assert before == pytest.approx(after)


def test_birth_year_model_corrects_baseline_with_small_training_set(spark):
    """Paired users are born on opposite sides of 1980, so the friend-mean baseline is misleading."""
    years = {user: 1980 + (user // 2 + 1) * (-1) ** user for user in range(60)}
    links = spark.createDataFrame(
        [(user, user ^ 1) for user in years], SCHEMAS["friend_links"]
    )
    profile_rows = [(user, f"1/1/{year}") for user, year in years.items()]
    profiles = spark.createDataFrame(profile_rows, "user_id BIGINT, dob_raw STRING")
    predictions = birth_years.predict_birth_year(
        FriendGraph(links), profiles, 1900, 2020
    )
    metrics = predictions.quality.first()
    assert metrics.rmse < metrics.friend_mean_rmse / 5


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("weights", "n_lines", "n_tokens"),
    [([6, 3, 2, 1], 600, 12), ([10, 10, 10, 1], 6000, 60)],
    ids=["small vocabulary", "one topic has only the rarest tokens"],
)
def test_recovers_ground_truth_topics(spark, weights, n_lines, n_tokens):
    rng = random.Random(0)
    true_topics = rng.choices("abcd", weights, k=n_lines)
    vocabulary = {topic: [f"{topic}{n}" for n in range(n_tokens)] for topic in "abcd"}
    noise = [token for tokens in vocabulary.values() for token in tokens]
    texts = [
        ",".join(["hot", rng.choice(noise), *rng.sample(vocabulary[t], 4)])
        for t in true_topics
    ]
    lines = list(enumerate([*texts, "", ",,", "unheard of"]))
    result = topics.record_topics(
        spark.createDataFrame(lines, "line_no BIGINT, line STRING"), 4
    )
    rows = result.orderBy("line_no").collect()

    assert [row.topic_id for row in rows[len(texts) :]] == [None] * 3
    assignment_counts = defaultdict(Counter)
    for topic, row in zip(true_topics, rows):
        assignment_counts[topic][tuple(row.topic_tokens)] += 1
    for topic, counts in assignment_counts.items():
        ((majority_tokens, majority_count),) = counts.most_common(1)
        assert majority_count >= 0.95 * counts.total()
        assert set(majority_tokens) <= set(vocabulary[topic])
