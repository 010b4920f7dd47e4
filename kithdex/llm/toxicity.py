"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a logistic regression model over word features and the predicted probabilities of
all earlier categories. Training uses out-of-fold probabilities, with feature selection also done
per fold, so later models rely on them only as far as they generalise to unseen texts.

Labels often indicate only whether a text is toxic. Abuse categories are then discovered from the
toxic examples as topics of co-occurring discriminative words, in any language.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    col,
    count_if,
    desc,
    explode,
    get,
    greatest,
    inline,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from kithdex.llm import batches, training
from kithdex.llm.corpus import doc_id
from kithdex.llm.sparse import SparseMatrix
from kithdex.plans.ranking import top_per_group
from kithdex.plans.scratch import Stage

# Word prefixes of these lengths are also features, so that stems match unseen inflections.
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
# Smoothing term added to each text's length, so that short texts do not inflate term frequencies.
_LENGTH_PRIOR = 20
# Minimum G-test statistic for a feature to be selected (p is about 0.001).
_MIN_EVIDENCE = 10.0
# A feature must be about twice as common in toxic texts. The many weaker ones add no signal.
_MIN_SCALE = 0.7
_PENALTY = 0.1
_BIAS_PENALTY = 0.01
# A toxic text is labelled with every topic whose weight exceeds this fraction of its top weight.
_MIN_FRACTION = 0.5
_MIN_EXAMPLES_PER_KIND = 3


@dataclass(frozen=True)
class _CategoryModel:
    """A logistic regression model for one category."""

    word_weights: np.ndarray
    earlier_weights: np.ndarray
    bias: float

    def margins(
        self, term_freqs: SparseMatrix, earlier_probs: np.ndarray
    ) -> np.ndarray:
        return (
            term_freqs.times(self.word_weights)
            + earlier_probs @ self.earlier_weights
            + self.bias
        )

    @classmethod
    def fit(
        cls,
        term_freqs: SparseMatrix,
        earlier_probs: np.ndarray,
        labels: np.ndarray,
        scales: np.ndarray,
    ):
        """Fit with word weights regularised relative to ``scales`` (Wang and Manning, 2012)."""

        def unpack(weights: np.ndarray) -> _CategoryModel:
            return cls(
                weights[: len(scales)] * scales, weights[len(scales) : -1], weights[-1]
            )

        def backward(errors: np.ndarray) -> np.ndarray:
            return np.r_[
                term_freqs.transposed_times(errors) * scales,
                errors @ earlier_probs,
                errors.sum(),
            ]

        penalties = np.r_[
            np.full(len(scales) + earlier_probs.shape[1], _PENALTY), _BIAS_PENALTY
        ]
        return unpack(
            training.fit_logistic(
                lambda weights: unpack(weights).margins(term_freqs, earlier_probs),
                backward,
                labels,
                penalties,
            )
        )


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain: ordered categories, sorted feature hashes and category models."""

    categories: tuple[str, ...]
    features: np.ndarray
    links: tuple[_CategoryModel, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        term_freqs = _compute_term_frequencies(texts, self.features)
        probs = np.empty((len(texts), 0))
        for model in self.links:
            probs = np.c_[probs, training.sigmoid(model.margins(term_freqs, probs))]
        return probs


def _tokenize(texts: pa.Array) -> batches.EncodedWords:
    return batches.EncodedWords.of(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[\pP\pS]+", " "))
    )


def _hash_words_and_stems(
    texts: pa.Array,
) -> tuple[batches.EncodedWords, np.ndarray, np.ndarray]:
    """Return the words, the hashes of each distinct word and its stems, and a validity mask."""
    words = _tokenize(texts)
    hashes = [~batches.hash_values(words.vocabulary)]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.vocabulary, 0, length).dictionary_encode()
        hashes.append(batches.hash_values(stems.dictionary)[stems.indices])
    valid_mask = pc.utf8_length(words.vocabulary).to_numpy()[:, None] >= (
        1,
        *_STEM_LENGTHS,
    )
    return words, np.column_stack(hashes).view(np.int64), valid_mask


def _compute_term_frequencies(texts: pa.Array, features: np.ndarray) -> SparseMatrix:
    """Return the square root of each feature's frequency per 100 words, for each text."""
    words, hashes, valid_mask = _hash_words_and_stems(texts)
    columns = pc.index_in(hashes.ravel(), pa.array(features)).fill_null(-1).to_numpy()
    columns = columns.reshape(hashes.shape)
    return _build_frequency_matrix(
        words, columns, valid_mask & (columns >= 0), len(features)
    )


def _build_frequency_matrix(
    words: batches.EncodedWords,
    columns: np.ndarray,
    valid_mask: np.ndarray,
    n_features: int,
) -> SparseMatrix:
    has_feature = valid_mask.any(axis=1)[words.codes]
    codes = words.codes[has_feature]
    text_indices = words.text_no[has_feature]
    flat_indices = (text_indices[:, None] * n_features + columns[codes])[
        valid_mask[codes]
    ]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(flat_indices, n_features)
    frequencies = 100 * counts / (words.counts[rows] + _LENGTH_PRIOR)
    return SparseMatrix(
        rows, columns, np.sqrt(frequencies), (len(words.counts), n_features)
    )


def _to_list_array(matrix: SparseMatrix, values: np.ndarray) -> pa.Array:
    lengths = np.bincount(matrix.rows, minlength=matrix.shape[0])
    return batches.list_array(values, batches.lengths_to_offsets(lengths))


def _extract_features(texts: pa.Array) -> dict[str, pa.Array]:
    words, hashes, valid_mask = _hash_words_and_stems(texts)
    features, columns = np.unique(hashes, return_inverse=True)
    matrix = _build_frequency_matrix(
        words, columns.reshape(hashes.shape), valid_mask, len(features)
    )
    return {"features": _to_list_array(matrix, features[matrix.columns])}


def _class_counts_by_fold(n_folds: int) -> Column:
    """Count toxic and clean rows with each ``fold`` held out. The last entry covers all rows."""

    def count_excluding_fold(fold: int) -> Column:
        is_train = col("fold") != fold
        is_toxic = col("is_toxic")
        return struct(
            lit(fold).alias("fold"),
            count_if(is_train & is_toxic).alias("n_toxic"),
            count_if(is_train & ~is_toxic).alias("n_clean"),
        )

    return array(*map(count_excluding_fold, range(n_folds + 1))).alias("sizes")


def _select_features(
    examples: DataFrame, n_folds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return features significantly over-represented in toxic texts, and their log-count ratios.

    Selection runs once with each fold held out, and finally on all examples. Each run produces one
    row of ratios, with 0 for the features it did not select.
    """
    class_counts = _class_counts_by_fold(n_folds)
    totals = examples.agg(class_counts).first()["sizes"]
    toxic_priors = [
        (total.n_toxic + 0.5) / (total.n_toxic + total.n_clean + 1) for total in totals
    ]
    n_toxic = col("n_toxic")
    n_clean = col("n_clean")
    toxic_prior = lit(toxic_priors)[col("fold")]

    def g_test_term(observed: Column, expected_fraction: float) -> Column:
        return (
            2
            * observed
            * log(
                greatest(observed, lit(1)) / ((n_toxic + n_clean) * expected_fraction)
            )
        )

    selected = (
        batches.map_texts(
            examples, ["is_toxic", "fold"], _extract_features, "features ARRAY<BIGINT>"
        )
        .select("is_toxic", "fold", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(class_counts)
        .select("feature", inline("sizes"))
        .select(
            "feature",
            "fold",
            (
                g_test_term(n_toxic, toxic_prior)
                + g_test_term(n_clean, 1 - toxic_prior)
            ).alias("evidence"),
            log((n_toxic / toxic_prior + 1) / (n_clean / (1 - toxic_prior) + 1)).alias(
                "scale"
            ),
        )
        .filter((col("scale") >= _MIN_SCALE) & (col("evidence") >= _MIN_EVIDENCE))
        .toArrow()
    )
    features, columns = np.unique(selected["feature"].to_numpy(), return_inverse=True)
    scales = np.zeros((n_folds + 1, len(features)))
    scales[selected["fold"].to_numpy(), columns] = selected["scale"].to_numpy()
    return features, scales


def _build_training_examples(
    labelled_docs: DataFrame, categories: Sequence[str], n_folds: int
) -> Stage:
    """Build examples with labels and folds, deduplicated by text to avoid leakage across folds."""
    is_toxic = array_max(array(*categories)) == 1
    copy_no = row_number().over(Window.partitionBy(xxhash64("text")).orderBy("doc_id"))
    examples_df = labelled_docs.select(
        "doc_id",
        "text",
        is_toxic.alias("is_toxic"),
        array(*categories).alias("labels"),
        pmod(xxhash64("text"), lit(n_folds)).alias("fold"),
        copy_no.alias("copy_no"),
    )
    return Stage.save(examples_df.filter("copy_no = 1"))


def _collect_training_data(
    examples: DataFrame, features: np.ndarray
) -> tuple[SparseMatrix, np.ndarray, np.ndarray]:
    """Collect the bounded sample's term frequencies, labels and folds to the driver."""

    def vectorize(texts: pa.Array) -> dict[str, pa.Array]:
        matrix = _compute_term_frequencies(texts, features)
        return {
            "columns": _to_list_array(matrix, matrix.columns.astype(np.int32)),
            "values": _to_list_array(matrix, matrix.values.astype(np.float32)),
        }

    schema = "columns ARRAY<INT>, values ARRAY<FLOAT>"
    table = batches.map_texts(
        examples, ["doc_id", "labels", "fold"], vectorize, schema
    ).toArrow()
    table = table.sort_by("doc_id")
    columns, offsets = batches.flatten_lists(table["columns"])
    values, _ = batches.flatten_lists(table["values"])
    rows = np.repeat(np.arange(len(table)), np.diff(offsets))
    term_freqs = SparseMatrix(
        rows, columns.astype(np.intp), values, (len(table), len(features))
    )
    return (
        term_freqs,
        batches.list_array_to_matrix(table["labels"]),
        table["fold"].to_numpy(),
    )


def _select_topic_keywords(
    toxic_examples: DataFrame, features: np.ndarray, topics: np.ndarray
) -> list[str]:
    """Select a distinct keyword per topic, by topic weight and document frequency in toxic texts."""

    def extract_words(texts: pa.Array) -> dict[str, pa.Array]:
        words = _tokenize(texts)
        decoded_words = words.vocabulary.take(words.codes)
        return {
            "words": batches.list_array(
                decoded_words, batches.lengths_to_offsets(words.counts)
            )
        }

    def compute_topic_weights(words: pa.Array) -> dict[str, pa.Array]:
        topic_weights = np.array(
            [*map(_compute_term_frequencies(words, features).times, topics)], float
        )
        return {"weights": batches.matrix_to_list_array(topic_weights.T)}

    if not len(topics):
        return []
    tokenized_df = batches.map_texts(
        toxic_examples, [], extract_words, "words ARRAY<STRING>"
    )
    doc_words_df = tokenized_df.select(explode(array_distinct("words")).alias("text"))
    vocabulary_df = doc_words_df.groupBy("text").count()
    weights_df = batches.map_texts(
        vocabulary_df,
        [col("text").alias("word"), "count"],
        compute_topic_weights,
        "weights ARRAY<DOUBLE>",
    ).select("word", "count", posexplode("weights").alias("topic", "weight"))
    order = [desc(col("weight") * log1p("count")), "word"]
    keywords: dict[int, str] = {}
    for row in (
        top_per_group(weights_df, "topic", order, len(topics)).orderBy(*order).collect()
    ):
        if row.word not in keywords.values():
            keywords.setdefault(row.topic, row.word)
    return [keywords.get(topic, str(topic)) for topic in range(len(topics))]


def _discover_abuse_categories(
    term_freqs: SparseMatrix,
    is_toxic: np.ndarray,
    scales: np.ndarray,
    max_categories: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a label column and topic per abuse category with enough examples, most common first."""
    topic_weights, topics = (
        term_freqs.only(is_toxic).unit_rows(scales).topics(max_categories)
    )
    labels = np.zeros((len(is_toxic), len(topics)))
    labels[is_toxic] = topic_weights > _MIN_FRACTION * topic_weights.max(
        axis=1, keepdims=True, initial=0
    )
    n_examples = labels.sum(axis=0)
    order = np.argsort(-n_examples, kind="stable")[
        : (n_examples >= _MIN_EXAMPLES_PER_KIND).sum()
    ]
    return labels[:, order], topics[order]


def _fit_category_models(
    term_freqs: SparseMatrix, labels: np.ndarray, folds: np.ndarray, scales: np.ndarray
) -> list[_CategoryModel]:
    models = []
    earlier_probs = np.empty((len(labels), 0))
    for targets in labels.T:
        models.append(
            _CategoryModel.fit(term_freqs, earlier_probs, targets, scales[-1])
        )
        out_of_fold_margins = np.empty(len(labels))
        for fold, fold_scales in enumerate(scales[:-1]):
            is_train = folds != fold
            is_holdout = folds == fold
            model = _CategoryModel.fit(
                term_freqs.only(is_train),
                earlier_probs[is_train],
                targets[is_train],
                fold_scales,
            )
            out_of_fold_margins[is_holdout] = model.margins(
                term_freqs.only(is_holdout), earlier_probs[is_holdout]
            )
        earlier_probs = np.c_[earlier_probs, training.sigmoid(out_of_fold_margins)]
    return models


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    *,
    n_kinds: int = 8,
    max_labelled: int = 20_000,
    n_folds: int = 3,
) -> ToxicityChain:
    """Fit a classifier chain on a uniform sample of at most ``max_labelled`` labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 column for each of ``categories``, in chain order. Up to
    ``n_kinds`` abuse categories are discovered from the toxic examples and prepended to the chain,
    each named ``like_<keyword>``. Pass 0 if all categories are labelled. A category with no positive
    examples is dropped, unless it is the last. All discriminative features in the sample are used.

    Null ids and ids with null or conflicting labels are excluded from training. With no training
    examples, the chain predicts a probability of 0.5 for the last category.
    """
    consistent_labels_df = training.get_consistent_labels(labels, categories)
    sample_df = training.bounded_sample(
        consistent_labels_df, max_labelled, by=["doc_id"]
    )
    examples = _build_training_examples(
        training.attach_texts(docs, sample_df), categories, n_folds
    )
    if not examples.n_rows:
        fallback_model = _CategoryModel(np.zeros(0), np.zeros(0), 0.0)
        return ToxicityChain(
            (categories[-1],), np.zeros(0, np.int64), (fallback_model,)
        )
    features, scales = _select_features(examples.rows, n_folds)
    term_freqs, provided_labels, folds = _collect_training_data(examples.rows, features)
    discovered_labels, topics = _discover_abuse_categories(
        term_freqs, provided_labels.any(axis=1), scales[-1], n_kinds
    )
    keywords = _select_topic_keywords(
        examples.rows.filter("is_toxic"), features, topics
    )
    examples.discard()
    category_mask = np.r_[provided_labels[:, :-1].any(axis=0), True]
    category_names = (
        *(f"like_{word}" for word in keywords),
        *compress(categories, category_mask),
    )
    feature_mask = scales[-1] > 0
    models = _fit_category_models(
        term_freqs,
        np.c_[discovered_labels, provided_labels[:, category_mask]],
        folds,
        scales,
    )
    pruned_models = (
        replace(model, word_weights=model.word_weights[feature_mask])
        for model in models
    )
    return ToxicityChain(category_names, features[feature_mask], tuple(pruned_models))


def _apply_chain(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    broadcast_chain = batches.broadcast_model(docs.sparkSession, chain)

    def predict(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        probabilities = broadcast_chain.value.probabilities(texts)
        return {
            "chain": batches.matrix_to_list_array(probabilities),
            "score": probabilities[:, -1],
        }

    return batches.map_texts(
        docs, [doc_id()], predict, "chain ARRAY<DOUBLE>, score DOUBLE"
    )


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Score each row's full text without a shuffle. Null texts are treated as empty.

    Returns ``doc_id``, ``probabilities`` (a struct with a field per category), ``score`` (the
    probability of the chain's last category) and ``toxic`` (whether the score exceeds
    ``threshold``). Toxic rows also get the most likely earlier ``category`` and its
    ``category_score``. Duplicate rows are all scored, and empty input produces no rows.
    """
    is_toxic = col("score") > threshold
    earlier_probs = F.slice("chain", 1, len(chain.categories) - 1)
    category_score = when(is_toxic, array_max(earlier_probs))
    category = get(
        lit(list(chain.categories)),
        array_position(earlier_probs, category_score).cast("int") - 1,
    )
    probability_columns = [
        col("chain")[i].alias(name) for i, name in enumerate(chain.categories)
    ]
    return _apply_chain(docs, chain).select(
        "doc_id",
        struct(*probability_columns).alias("probabilities"),
        "score",
        is_toxic.alias("toxic"),
        category.alias("category"),
        category_score.alias("category_score"),
    )


def drop_toxic_docs(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` would flag as toxic, without a shuffle."""
    broadcast_chain = batches.broadcast_model(docs.sparkSession, chain)
    score = batches.score_texts(
        lambda texts: broadcast_chain.value.probabilities(texts)[:, -1]
    )
    return docs.filter(score <= threshold)
