"""Topic modeling for short records.

Each line is modeled as a mixture of one topic and the background token distribution. Topics are
initialized from token co-occurrence, then refined by alternating topic assignment and re-estimation
until the fit converges. The model is a table keyed by token, so it scales to any vocabulary size.
Only tables with a bounded number of rows are broadcast.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exp,
    explode,
    lit,
    log,
    log1p,
    size,
    sort_array,
    struct,
    when,
)

from kithdex.functions.numbers import round_for_comparison
from kithdex.operators.learning.occurrences import Occurrences
from kithdex.operators.learning.token_space import compute_topic_weights
from kithdex.operators.vocabulary import non_empty_tokens
from kithdex.plans.ranking import top_per_group
from kithdex.plans.scratch import Stage, materialize
from kithdex.plans.skew import HotKeys

# The odds that a token is drawn from its line's topic rather than the background distribution.
_ON_TOPIC_ODDS = 2.0


class Topics(NamedTuple):
    """``topics`` has ``topic_id`` and ``topic_tokens``; ``lines`` has each line's main topic."""

    topics: DataFrame
    lines: DataFrame


class _Corpus:
    """A corpus of numbered lines, each represented as a set of non-empty tokens."""

    def __init__(self, lines: DataFrame, n_topics: int):
        tokens = array_distinct(non_empty_tokens(col("line"))).alias("tokens")
        stage = Stage.save(
            lines.select("line_no", tokens), n_entries=F.sum(size("tokens"))
        )
        self.lines = stage.rows
        self.entries = self.lines.select("line_no", explode("tokens").alias("token"))
        self.counts = materialize(
            self.entries.groupBy("token").agg(count("*").alias("n_lines"))
        )
        self._n_entries = stage.measures["n_entries"] or 1
        self.hot = HotKeys.find(self.entries, "token")
        self._occurrences = Occurrences(self.entries, self.hot, n_topics)

    def describe(self, assignments: DataFrame) -> DataFrame:
        """Estimate each token's ``share`` of each topic and its ``lift`` over its corpus share."""
        # Subtract one occurrence so that a rare token does not just reinforce its own line's topic.
        topic_counts = (
            self.lines.join(assignments, "line_no")
            .select("topic_id", explode("tokens").alias("token"))
            .groupBy("token", "topic_id")
            .agg((count("*") - 1).alias("n_seen"))
            .filter(col("n_seen") > 0)
        )
        totals = topic_counts.groupBy("topic_id").agg(F.sum("n_seen").alias("total"))
        share = col("n_seen") / col("total")
        return (
            topic_counts.join(broadcast(totals), "topic_id")
            .join(self.counts, "token")
            .withColumns(
                {"share": share, "lift": share * self._n_entries / col("n_lines")}
            )
            .select("token", "topic_id", "share", "lift")
        )

    def assign(self, weights: DataFrame, n_topics: int) -> Stage:
        """Assign each line its highest-scoring ``topic_id``, with a ``confidence``."""
        sums = (
            round_for_comparison(F.sum(col("weights")[topic]), 9)
            for topic in range(n_topics)
        )
        max_score = array_max("scores")
        normalizer = aggregate(
            "scores", lit(0.0), lambda acc, x: acc + exp(x - max_score)
        )
        assignments = (
            self._occurrences.with_vectors(materialize(weights))
            .groupBy("line_no")
            .agg(array(*sums).alias("scores"))
            .withColumns(
                {
                    "topic_id": array_position("scores", max_score),
                    "confidence": 1 / normalizer,
                }
            )
            .withColumn("score", max_score)
        )
        return Stage.save(
            assignments.drop("scores"), fit=coalesce(F.sum("score"), lit(0.0))
        )


def _log_odds(model: DataFrame, n_topics: int) -> DataFrame:
    """Compute each token's ``weights``: its log odds under each topic versus the background."""
    weight = log1p(_ON_TOPIC_ODDS * col("lift"))
    topic_weights = [
        F.sum(when(col("topic_id") == topic + 1, weight).otherwise(0.0))
        for topic in range(n_topics)
    ]
    return model.groupBy("token").agg(array(*topic_weights).alias("weights"))


def learn_topics(
    lines: DataFrame,
    n_topics: int = 20,
    n_top_tokens: int = 10,
    tolerance: float = 0.002,
) -> Topics:
    """Fit a topic model to numbered lines. Lines with no informative tokens get a null topic.

    Iteration stops when the relative improvement in fit is at most ``tolerance``. A topic's top
    tokens are ranked by distinctiveness, so tokens that are frequent in every topic rank low.
    """
    corpus = _Corpus(lines, n_topics)
    assignments = corpus.assign(
        compute_topic_weights(corpus.lines, corpus.hot, n_topics), n_topics
    )
    fit = 0.0
    while True:
        model = Stage.save(corpus.describe(assignments.rows))
        assignments.discard()
        assignments = corpus.assign(_log_odds(model.rows, n_topics), n_topics)
        prev_fit, fit = fit, assignments.measures["fit"]
        if fit - prev_fit <= tolerance * fit:
            break
        model.discard()
    rank_order = [desc(col("share") * log("lift")), "token"]
    sorted_tokens = sort_array(collect_list(struct("place", "token")))["token"]
    top_tokens = top_per_group(model.rows, "topic_id", rank_order, n_top_tokens)
    return Topics(
        topics=top_tokens.groupBy("topic_id").agg(sorted_tokens.alias("topic_tokens")),
        lines=corpus.lines.drop("tokens").join(
            assignments.rows.drop("score"), "line_no", "left"
        ),
    )


def record_topics(lines: DataFrame, n_topics: int = 20) -> DataFrame:
    """Label each line with its ``topic_id``, ``confidence`` and top ``topic_tokens``."""
    model = learn_topics(lines, n_topics)
    labelled = model.lines.join(broadcast(model.topics), "topic_id", "left")
    return labelled.select("line_no", "topic_id", "confidence", "topic_tokens")
