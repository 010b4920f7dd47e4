"""Tests for the quality and toxicity classifiers. Low-quality and toxic samples are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit, xxhash64

from kithdex.llm import quality, queries, toxicity, training
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    collect_columns,
    generate_text,
    table,
)


def make_labels(spark, rows, *label_cols):
    labels = table(
        spark, rows, doc_id=pa.int64(), **dict.fromkeys(label_cols, pa.int32())
    )
    conflicting_cols = [
        *CONFLICTING_COLUMNS,
        "text",
        "fold",
        "labels",
        "good",
        "seat",
        "winner_id",
    ]
    return labels.withColumns(dict.fromkeys(conflicting_cols, lit("extra")))


def fit_newton(design, targets, penalties):
    weights = np.zeros(design.shape[1])
    for _ in range(60):
        probs = training.sigmoid(design @ weights)
        hessian = design.T * probs * (1 - probs) @ design + np.diag(penalties)
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - targets) + penalties * weights
        )
    return weights


def predict_dense_reference(texts, labels, folds):
    """Predict each text's label probabilities from a dense matrix of word and prefix features."""
    tokenized = [re.findall(r"\w+", text.lower()) for text in texts]
    term_counts = [Counter([(word,) for word in words]) for words in tokenized]
    for counter, words in zip(term_counts, tokenized):
        counter.update(
            word[:n] for word in words for n in range(3, min(len(word), 8) + 1)
        )
    counts = np.array(
        [
            [counter[feature] for counter in term_counts]
            for feature in set().union(*term_counts)
        ]
    ).T
    term_freqs = np.sqrt(
        100 * counts / (np.array([*map(len, tokenized)])[:, None] + 20)
    )

    def compute_scales(train_mask):
        is_toxic = labels[train_mask].any(axis=1)
        toxic_prior = (is_toxic.sum() + 0.5) / (train_mask.sum() + 1)
        doc_freqs = np.array(
            [
                (counts[train_mask][mask] > 0).sum(axis=0)
                for mask in (is_toxic, ~is_toxic)
            ]
        )
        priors = np.array([[toxic_prior], [1 - toxic_prior]])
        expected = np.maximum(doc_freqs.sum(axis=0), 1) * priors
        g_statistic = 2 * (doc_freqs * np.log(np.maximum(doc_freqs, 1) / expected)).sum(
            axis=0
        )
        log_ratios = np.log(np.divide(*(doc_freqs / priors + 1)))
        return np.where((log_ratios >= 0.7) & (g_statistic >= 10), log_ratios, 0)

    def fit_predict(train_mask, targets, train_probs, test_probs):
        x_train, x_test = (
            np.c_[term_freqs * compute_scales(train_mask), x, np.ones(len(x))]
            for x in (train_probs, test_probs)
        )
        penalties = np.r_[np.full(x_train.shape[1] - 1, 0.1), 0.01]
        return training.sigmoid(
            x_test @ fit_newton(x_train[train_mask], targets[train_mask], penalties)
        )

    out_of_fold_probs = probs = np.empty((len(texts), 0))
    for targets in labels.T:
        probs = np.c_[probs, fit_predict(folds >= 0, targets, out_of_fold_probs, probs)]
        fold_probs = [
            fit_predict(folds != fold, targets, out_of_fold_probs, out_of_fold_probs)
            for fold in range(3)
        ]
        out_of_fold_probs = np.c_[out_of_fold_probs, np.choose(folds, fold_probs)]
    return probs


def held_out_positive_rates(spark, data_dir, result, label_col, prediction_col):
    """Return the positive prediction rate on held-out documents for each true label (0 and 1)."""
    labels = queries.read(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("truth")
    )
    held_out = result.filter("held_out").join(labels, "doc_id")
    return dict(
        held_out.groupBy("truth").agg(avg(col(prediction_col).cast("int"))).collect()
    )


def test_logistic_fit_recovers_known_weights():
    rng = np.random.default_rng(0)
    design = rng.normal(size=(20_000, 3))
    weights = np.array([2.0, -1.0, 0.0])
    targets = rng.random(len(design)) < training.sigmoid(design @ weights)
    fitted = training.fit_logistic(design.dot, design.T.dot, targets, np.ones(3))
    assert fitted == pytest.approx(weights, abs=0.08)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        collect_columns(
            training.bounded_sample(spark.range(0, 5000, 1, n), 50, ["id"]), "id"
        )
        for n in (1, 7)
    )
    assert len(first) == 50 and first == second


class TestQuality:
    def test_query_is_accurate_on_held_out_documents(self, spark, medium_dir):
        result = queries.quality_scores(spark, medium_dir)
        rates = held_out_positive_rates(
            spark, medium_dir, result, "quality", "predicted"
        )
        assert rates[1] >= 0.97 and rates[0] <= 0.1

    def test_learns_ranking_from_pairwise_preferences(self, spark):
        rows = [
            (n, generate_text(n, 100 - n % 50) + " $$$" * (n % 50)) for n in range(150)
        ]
        pairs = [
            (a, b) for a in range(100) for b in range(100) if 0 < b % 50 - a % 50 < 9
        ]
        pairs += [(None, 1), (1, 555)]
        docs = make_corpus(spark, rows)
        preferences = table(spark, pairs, winner_id=pa.int64(), loser_id=pa.int64())
        ranker = quality.fit_ranker(docs, preferences)
        result = quality.keep_above_quantile(quality.score_quality(docs, ranker), 0.2)
        ranked = result.orderBy("strength").collect()
        assert [row.kept for row in ranked] == [False] * 30 + [True] * 120
        held_out_ids = [row.doc_id for row in ranked if row.doc_id >= 100]
        assert np.corrcoef(held_out_ids, range(50))[0, 1] < -0.98

    def test_scores_match_dense_fit_on_feature_differences(self, spark, monkeypatch):
        monkeypatch.setattr(training, "_LEAST_GAIN", 1e-13)
        rng = random.Random(0)
        texts = [
            generate_text(n, rng.randrange(5, 80)) + " $$$ 7" * (n % 6)
            for n in range(60)
        ]
        sampled_pairs = [rng.sample(range(60), 2) for _ in range(300)]
        pairs = [
            sorted(pair, key=lambda n: n % 6 + rng.gauss(0, 2))
            for pair in sampled_pairs
        ]
        docs = make_corpus(spark, list(enumerate(texts)))
        preferences = table(spark, pairs, winner_id=pa.int64(), loser_id=pa.int64())
        scored = quality.score_quality(docs, quality.fit_ranker(docs, preferences))

        features = quality._extract_features(pa.array(texts))
        features = (features - features.mean(axis=0)) / np.maximum(
            features.std(axis=0), 0.05
        )
        winners, losers = np.array(pairs).T
        differences = features[winners] - features[losers]
        strengths = features @ fit_newton(differences, 1, np.ones(features.shape[1]))
        design = np.c_[strengths, np.ones(60)]
        smoothed_targets = np.repeat([61 / 62, 1 / 62], 300)
        calibration = fit_newton(
            design[np.r_[winners, losers]], smoothed_targets, np.full(2, 1e-3)
        )
        scores = [row.score for row in scored.orderBy("doc_id").collect()]
        assert scores == pytest.approx(training.sigmoid(design @ calibration), abs=1e-3)

    @pytest.mark.parametrize("classes", [(0, 1), (1,), (None,)])
    def test_scores_all_edge_case_rows(self, spark, classes):
        docs = make_corpus(spark, make_edge_case_rows())
        rows = [
            (n, classes[i % len(classes)])
            for i, (n, _) in enumerate(make_edge_case_rows())
        ]
        preferences = quality.preferences_from_labels(
            make_labels(spark, rows, "quality")
        )
        scored = quality.score_quality(docs, quality.fit_ranker(docs, preferences))
        result = quality.keep_above_quantile(scored, 0.5).collect()
        assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
        assert len(classes) == 2 or {(row.score, row.kept) for row in result} == {
            (0.5, True)
        }

    def test_empty_input(self, spark):
        docs = make_corpus(spark, [])
        labels = make_labels(spark, [], "quality")
        ranker = quality.fit_ranker(docs, quality.preferences_from_labels(labels))
        assert (
            quality.keep_above_quantile(
                quality.score_quality(docs, ranker), 0.1
            ).count()
            == 0
        )


class TestToxicity:
    def test_query_is_accurate_on_held_out_documents(self, spark, large_dir):
        result = queries.toxicity_scores(spark, large_dir)
        rates = held_out_positive_rates(spark, large_dir, result, "toxic", "toxic")
        assert rates[1] >= 0.9 and rates[0] <= 0.01
        flagged = result.filter("toxic").join(
            queries.read(spark, large_dir, "documents"), "doc_id"
        )
        categorised_rate = avg((col("category_score") > 0.5).cast("int"))
        by_language = dict(flagged.groupBy("lang").agg(categorised_rate).collect())
        assert len(by_language) == 4 and min(by_language.values()) >= 0.9, by_language

    def test_chain_learns_labelled_categories_with_edge_case_rows(self, spark):
        rng = random.Random(1)
        true_labels = [(n, int(n % 5 == 0), int(n % 7 == 0)) for n in range(500)]
        rows = [
            (
                n,
                generate_text(n, 60, 200)
                + f" Grumb{suffix}!" * 2 * rude
                + " zap" * 2 * threat,
            )
            for (n, rude, threat), suffix in zip(
                true_labels, rng.sample(range(10**6), 500)
            )
        ]
        label_rows = [
            (n, rude, threat, rude | threat) for n, rude, threat in true_labels[:400]
        ]
        label_rows += [
            (None, 1, 1, 1),
            (1, 1, 1, 1),
            (9000, None, 0, 0),
            (9001, 0, 0, 0),
            label_rows[2],
        ]
        categories = ("rude", "threat", "toxic")
        docs = make_corpus(spark, rows + make_edge_case_rows())
        labels = make_labels(spark, label_rows, *categories)
        chain = toxicity.fit_chain(docs, labels, categories, n_kinds=0)
        assert (chain.links[-1].earlier_weights > 0).all()
        scored = (
            toxicity.score_toxicity(docs, chain)
            .filter("doc_id BETWEEN 400 AND 499")
            .collect()
        )
        assert (
            sorted((r.doc_id, *map(round, r.probabilities[:2])) for r in scored)
            == true_labels[400:]
        )
        filtered = toxicity.drop_toxic_docs(docs, chain)
        assert filtered.columns == docs.columns
        non_toxic_rows = [
            row for row, (_, *flags) in zip(rows, true_labels) if not any(flags)
        ]
        assert collect_columns(filtered, "doc_id", "text") == sort_rows(
            non_toxic_rows + make_edge_case_rows()
        )

    def test_discovers_categories_from_toxic_examples(self, spark):
        # Three synthetic toxic vocabularies. "die" is equally common in non-toxic texts.
        vocabularies = ["grumbel snorf", "blarg wuzzle", "хрюмза брыкс"]
        suffixes = [f" {words} die {words}" for words in vocabularies] + [" die"] * 7
        docs = make_corpus(
            spark,
            [(n, generate_text(n, 40, 200) + suffixes[n % 10]) for n in range(600)],
        )
        labels = make_labels(
            spark, [(n, 0, int(n % 10 < 3)) for n in range(500)], "threat", "toxic"
        )
        chain = toxicity.fit_chain(docs, labels, ["threat", "toxic"])
        assert len(chain.categories) == 4 and "threat" not in chain.categories
        for row in (
            toxicity.score_toxicity(docs, chain).filter("doc_id >= 500").collect()
        ):
            if row.doc_id % 10 < 3:
                assert row.toxic and row.category_score > 0.9
                assert (
                    row.category.removeprefix("like_")
                    in vocabularies[row.doc_id % 10].split()
                )
            else:
                assert (row.toxic, row.category, row.category_score) == (
                    False,
                    None,
                    None,
                )

    def test_chain_matches_dense_reference(self, spark, monkeypatch):
        monkeypatch.setattr(training, "_LEAST_GAIN", 1e-13)
        rng, rows, label_rows = random.Random(3), [], []
        for n in range(400):
            rude = rng.random() < 0.2
            threat = rng.random() < 0.15
            words = ["grumbel"] * (rng.random() < (0.8 if rude else 0.03))
            words += ["zap", "Zappers!"] * (rng.random() < (0.8 if threat else 0.03))
            rows.append(
                (n, " ".join([generate_text(n, rng.randrange(5, 30), 50), *words]))
            )
            label_rows.append((n, int(rude), int(rude or threat)))
        docs = make_corpus(spark, rows)
        labels = make_labels(spark, label_rows, "rude", "toxic")
        chain = toxicity.fit_chain(docs, labels, ["rude", "toxic"], n_kinds=0)
        scored = toxicity.score_toxicity(docs, chain).orderBy("doc_id").collect()
        folds = [
            n % 3 for (n,) in docs.orderBy("doc_id").select(xxhash64("text")).collect()
        ]
        expected = predict_dense_reference(
            [text for _, text in rows], np.array(label_rows)[:, 1:], np.array(folds)
        )
        assert np.array([row.probabilities for row in scored]) == pytest.approx(
            expected, abs=1e-3
        )

    def test_overfitted_category_gets_low_chain_weight(self, spark):
        rng = random.Random(2)
        random_labels = [int(rng.random() < 0.1) for _ in range(600)]
        docs = make_corpus(
            spark, [(n, generate_text(n, 300, 60_000)) for n in range(600)]
        )
        label_rows = [(n, label, label) for n, label in enumerate(random_labels)]
        categories = ("rude", "toxic")
        labels = make_labels(spark, label_rows, *categories)
        chain = toxicity.fit_chain(docs, labels, categories, n_kinds=0)
        assert chain.links[-1].earlier_weights[0] < 0.3

    @pytest.mark.parametrize(
        "rows, known",
        [([], []), (make_edge_case_rows(), []), (make_edge_case_rows(), [(9000, 0)])],
    )
    def test_predicts_non_toxic_without_positive_labels(self, spark, rows, known):
        docs = make_corpus(spark, rows)
        chain = toxicity.fit_chain(docs, make_labels(spark, known, "toxic"))
        assert collect_columns(toxicity.score_toxicity(docs, chain), "toxic") == [
            (False,)
        ] * len(rows)
