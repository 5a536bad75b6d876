"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each classifier is a logistic regression over a text's terms, its shape features, and the
probabilities predicted by earlier classifiers. Training uses out-of-fold probabilities, so each
classifier weights its predecessors by how well they generalise to unseen texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    broadcast,
    col,
    expr,
    lit,
    map_from_arrays,
    xxhash64,
    zip_with,
)

from postyard.functions.columns import quoted
from postyard.llm.corpus import select_documents, text_or_empty
from postyard.llm.logistic import FeatureMatrix, fit_logistic, sigmoid
from postyard.operators.keys import earliest_per_key, top_per_group
from postyard.session import write_with_metrics
from postyard.workers import lean_memory, map_rows, ship_package, use_small_batches

_WORD_PATTERN = re.compile(r"\w+")
_STEM_LENGTH = 6
_NUM_SHAPE_FEATURES = 4

# A term's evidence score is its log odds ratio, smoothed with this many pseudo-documents at the
# base rate, minus a threshold for the score that rare terms reach by chance.
_PRIOR_DOC_COUNT = 5
_NOISE_THRESHOLD = 1
_L1, _L2 = 0.03, 0.1

# Scale the few dense features above any term, so classifiers favour earlier predictions over words.
_DENSE_SCALE = 10.0


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain. Each classifier weights the terms, shape features and earlier categories."""

    categories: tuple[str, ...]
    vocabulary: Mapping[str, int]
    links: tuple[np.ndarray, ...]

    def predict(self, texts: Iterator[str]) -> np.ndarray:
        """Return one row of probabilities per text, in category order."""
        term_ids, shape_features = [], []
        for terms, shape in map(_extract_text_features, texts):
            term_ids.append(_get_term_ids(terms, self.vocabulary))
            shape_features.append(shape)
        features = _build_feature_matrix(
            pa.array(term_ids, pa.list_(pa.int32())),
            shape_features,
            len(self.vocabulary),
        )
        for weights in self.links:
            features = _append_dense_feature(features, sigmoid(features.times(weights)))
        return features.dense[:, _NUM_SHAPE_FEATURES:]


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int = 4,
    max_examples: int = 40_000,
    max_terms: int = 4_000,
) -> ClassifierChain:
    """Fit a chain over ``categories``, which are 0/1 columns of ``labels``, keyed by ``doc_id``.

    Training uses at most ``max_examples`` labelled documents, sampled by id hash and deduplicated
    by both id and text. Term counts are aggregated in Spark, and each model selects the
    ``max_terms`` highest-scoring terms from its own training folds. Only occurrences of the
    selected terms are collected to the driver for fitting.

    A null label excludes the example from that category only, and conflicting labels resolve to 1.
    A category without a positive example is never predicted.
    """
    if not categories or folds < 2:
        raise ValueError("A chain needs at least one category and two folds.")
    count_exprs = {
        f"n_{category_idx}_{fold}_{label}": f"count_if(fold = {fold} AND labels[{category_idx}] = {label})"
        for category_idx in range(len(categories))
        for fold in range(folds)
        for label in (0, 1)
    }
    examples = _build_examples(docs, labels, categories, folds, max_examples)
    with use_small_batches(docs.sparkSession):
        examples, totals = write_with_metrics(examples, **count_exprs)
    term_counts = examples.selectExpr(
        "fold", "labels", "explode(words) AS term"
    ).groupBy("term")
    term_counts = term_counts.agg(
        *[expr(f"{sql} AS {name}") for name, sql in count_exprs.items()]
    )
    top_terms = _select_top_terms(
        term_counts, totals, len(categories), folds, max_terms
    ).collect()
    vocabulary = {
        term: i for i, term in enumerate(sorted({row.term for row in top_terms}))
    }
    scales = np.zeros((len(categories), folds + 1, len(vocabulary)))
    for row in top_terms:
        scales[row.link, row.held_out, vocabulary[row.term]] = row.evidence

    features, targets, fold_ids = _build_training_set(
        examples, vocabulary, len(categories)
    )
    classifiers = []
    for target, scale in zip(targets.T, scales):
        classifiers.append(_fit_classifier(features, target, scale[folds]))
        if len(classifiers) < len(categories):
            features = _append_dense_feature(
                features, _predict_out_of_fold(features, target, scale, fold_ids)
            )
    return ClassifierChain(tuple(categories), vocabulary, tuple(classifiers))


def score_documents(
    docs: DataFrame, chain: ClassifierChain, thresholds: Mapping[str, float]
) -> DataFrame:
    """Return ``doc_id``, a map of ``probabilities`` by category, and a ``rejected`` flag.

    A document is rejected if any category in ``thresholds`` reaches its threshold. Every row is
    scored on its full text, without a shuffle. Null text is treated as an empty string.
    """
    scored = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        _predict_probabilities(docs, chain).alias("found"),
    )
    return scored.select(
        "doc_id",
        map_from_arrays(lit(list(chain.categories)), "found").alias("probabilities"),
        _meets_any_threshold(col("found"), chain, thresholds).alias("rejected"),
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, thresholds: Mapping[str, float]
) -> DataFrame:
    """Filter out the rows that ``score_documents`` would reject, preserving all columns."""
    return docs.where(
        ~_meets_any_threshold(_predict_probabilities(docs, chain), chain, thresholds)
    )


def _predict_probabilities(docs: DataFrame, chain: ClassifierChain) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        with lean_memory():
            probabilities = chain.predict(text.as_py() for text in texts)
        return pa.array(probabilities.tolist(), pa.list_(pa.float64()))

    ship_package(docs.sparkSession)
    return arrow_udf(predict, "array<double>")(text_or_empty())


def _meets_any_threshold(
    probabilities: Column, chain: ClassifierChain, thresholds: Mapping[str, float]
) -> Column:
    if unknown := thresholds.keys() - set(chain.categories):
        raise ValueError(f"The chain does not predict {sorted(unknown)}.")
    thresholds_col = lit(
        [float(thresholds.get(name, "inf")) for name in chain.categories]
    )
    return array_contains(
        zip_with(probabilities, thresholds_col, lambda p, threshold: p >= threshold),
        True,
    )


def _extract_text_features(text: str) -> tuple[set[str], list[float]]:
    """Extract terms and shape features: intercept, log length, lexical diversity and letter ratio.

    Terms are the words plus their prefix stems, which generalise to unseen word forms.
    """
    words = _WORD_PATTERN.findall(text.lower())
    unique_words = set(words)
    stems = {word[:_STEM_LENGTH] for word in unique_words}
    diversity = len(unique_words) / (len(words) + 1)
    letter_ratio = len("".join(words)) / (len(text) + 1)
    return unique_words | stems, [1.0, log1p(len(words)) / 10, diversity, letter_ratio]


def _get_term_ids(terms: set[str], vocabulary: Mapping[str, int]) -> list[int]:
    return sorted(vocabulary[term] for term in vocabulary.keys() & terms)


def _build_feature_matrix(
    term_ids: pa.ListArray, shape_features: Sequence, vocabulary_size: int
) -> FeatureMatrix:
    row_indices = np.repeat(
        np.arange(len(term_ids)), term_ids.value_lengths().to_numpy()
    )
    dense = np.reshape(shape_features, (len(term_ids), _NUM_SHAPE_FEATURES))
    return FeatureMatrix(
        row_indices,
        term_ids.flatten().to_numpy(),
        np.ones(len(row_indices)),
        vocabulary_size,
        dense,
    )


def _append_dense_feature(features: FeatureMatrix, values: np.ndarray) -> FeatureMatrix:
    return replace(features, dense=np.column_stack([features.dense, values]))


def _build_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int,
    max_examples: int,
) -> DataFrame:
    label_exprs = ", ".join(
        f"max(int(double({quoted(name)}) > 0))" for name in categories
    )
    texts = select_documents(docs)
    sampled_labels = (
        labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(expr(f"array({label_exprs}) AS labels"))
        .where("array_max(labels) IS NOT NULL")
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = texts.join(broadcast(sampled_labels), "doc_id")
    for key, order_by in [("doc_id", "content_hash"), ("content_hash", "doc_id")]:
        labelled = earliest_per_key(labelled, [key], [order_by])

    def extract_features(rows: Iterator[tuple]) -> Iterator[tuple]:
        for content_hash, text, row_labels in rows:
            terms, shape = _extract_text_features(text)
            yield content_hash, content_hash % folds, row_labels, list(terms), shape

    return map_rows(
        labelled.select("content_hash", "text", "labels"),
        extract_features,
        "content_hash long, fold int, labels array<int>, words array<string>, shape array<double>",
    )


def _select_top_terms(
    term_counts: DataFrame,
    totals: Mapping[str, int],
    num_categories: int,
    folds: int,
    max_terms: int,
) -> DataFrame:
    """Select the top terms per ``link`` and ``held_out`` fold. Index ``folds`` uses all folds."""

    def build_score_expr(category_idx: int, held_out: int) -> str:
        train_prefixes = [
            f"n_{category_idx}_{fold}" for fold in range(folds) if fold != held_out
        ]
        pos_count, neg_count = (
            " + ".join(f"{prefix}_{label}" for prefix in train_prefixes)
            for label in (1, 0)
        )
        pos_total, neg_total = (
            1 + sum(totals[f"{prefix}_{label}"] for prefix in train_prefixes)
            for label in (1, 0)
        )
        prior = _PRIOR_DOC_COUNT / (pos_total + neg_total)
        log_ratio = f"ln((({pos_count}) / {pos_total} + {prior}D) / (({neg_count}) / {neg_total} + {prior}D))"
        score = f"if({pos_count} > 1, {log_ratio} - {_NOISE_THRESHOLD}, 0)"
        return f"struct({category_idx} AS link, {held_out} AS held_out, {score} AS evidence)"

    score_exprs = [
        build_score_expr(i, held_out)
        for i in range(num_categories)
        for held_out in range(folds + 1)
    ]
    scored = term_counts.selectExpr("term", f"inline(array({', '.join(score_exprs)}))")
    candidates = scored.where("evidence > 0")
    return top_per_group(
        candidates, ["link", "held_out"], "evidence DESC, term", max_terms
    )


def _build_training_set(
    examples: DataFrame, vocabulary: Mapping[str, int], num_categories: int
) -> tuple[FeatureMatrix, np.ndarray, np.ndarray]:
    """Collect the feature matrix, labels (NaN for null) and fold ids to the driver."""

    def encode_terms(rows: Iterator[tuple]) -> Iterator[tuple]:
        for content_hash, fold, labels, terms, shape in rows:
            yield content_hash, fold, labels, _get_term_ids(
                set(terms), vocabulary
            ), shape

    schema = "key long, fold int, labels array<double>, terms array<int>, shape array<double>"
    with use_small_batches(examples.sparkSession):
        table = map_rows(examples, encode_terms, schema).toArrow().sort_by("key")
    _, fold_ids, labels, term_ids, shape_features = (
        column.combine_chunks() for column in table.columns
    )
    targets = (
        labels.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_categories)
    )
    return (
        _build_feature_matrix(
            term_ids, shape_features.flatten().to_numpy(), len(vocabulary)
        ),
        targets,
        fold_ids.to_numpy(),
    )


def _fit_classifier(
    features: FeatureMatrix, target: np.ndarray, term_scores: np.ndarray
) -> np.ndarray:
    """Fit feature weights, scaling terms by their scores so strong terms are regularised less."""
    if not (target == 1).any():
        always_negative = np.zeros(features.terms + features.dense.shape[1])
        always_negative[features.terms] = -np.inf
        return always_negative
    is_selected = term_scores[features.term] > 0
    term_ids = features.term[is_selected]
    dense = features.dense * _DENSE_SCALE
    scaled = FeatureMatrix(
        features.row[is_selected],
        term_ids,
        term_scores[term_ids],
        features.terms,
        dense,
    )
    scales = np.append(term_scores, [_DENSE_SCALE] * dense.shape[1])
    return fit_logistic(scaled, target, _L1, _L2) * scales


def _predict_out_of_fold(
    features: FeatureMatrix,
    target: np.ndarray,
    term_scores: np.ndarray,
    fold_ids: np.ndarray,
) -> np.ndarray:
    """Predict each example's probability using terms and weights fitted on the other folds."""
    predictions = np.zeros(len(target))
    for fold in np.unique(fold_ids):
        held_out = fold_ids == fold
        weights = _fit_classifier(
            features, np.where(held_out, np.nan, target), term_scores[fold]
        )
        predictions[held_out] = sigmoid(features.times(weights))[held_out]
    return predictions
