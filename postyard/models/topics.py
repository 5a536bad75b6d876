"""Topic model of titles and descriptions: a mixture of unigrams fitted by EM (Nigam et al., 2000).

Posts are short and consist mostly of common words, which gives LDA little signal. Here each topic
draws a fraction of its words from its own distribution and the rest from a background
distribution, so only strongly associated words shape it. In each iteration, tasks score their
posts against the current model and Spark sums their word counts, until the likelihood converges.

No words are filtered out. Feature hashing bounds the model size regardless of the vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from postyard.models.features import extract_post_words
from postyard.operators.keys import top_per_group
from postyard.session import write_with_metrics, write_scratch_table
from postyard.workers import Batches, map_batches

_OWN_WORD_SHARE = 0.2

# Down-weight words found in more than this fraction of posts, as they blur topics together.
_COMMON_SHARE = 0.1

# Initialize topics as high-variance random perturbations of the background distribution.
_INITIAL_UNIFORMITY = 0.2


@dataclass(frozen=True)
class TopicModel:
    """A topic model where ``evidence[topic, n]`` is the weighted log lift of word ``hashes[n]``."""

    hash_size: int
    hashes: np.ndarray
    evidence: np.ndarray

    def mixes(self, posts: DataFrame) -> DataFrame:
        """Return ``(unique_id, topic, topic_mix)``: each post's top topic and topic probabilities.

        A post with no known words gets a uniform distribution and a null topic.
        """
        return self._mixed(posts).drop("words")

    def describe(self, posts: DataFrame, main_words: int = 10) -> DataFrame:
        """Return ``(topic, main_words)``: each topic's top words by count times log lift."""
        occurrences = self._mixed(posts).selectExpr("topic", "explode(words) AS word")
        counts, metrics = write_with_metrics(
            occurrences.groupBy("topic", "word").count(), uses="sum(count)"
        )
        shares = counts.groupBy("topic").agg(
            (F.sum("count") / (metrics["uses"] or 1)).alias("share")
        )
        lift_sql = "count / (share * sum(count) OVER (PARTITION BY word))"
        scored = counts.join(broadcast(shares), "topic").selectExpr(
            "*", f"{lift_sql} AS lift"
        )
        top_words = top_per_group(
            scored, ["topic"], "count * ln(lift) DESC, word", main_words
        )
        word_list = expr(
            "sort_array(collect_list(struct(position, word))).word AS main_words"
        )
        topics = posts.sparkSession.range(len(self.evidence)).selectExpr(
            "int(id) AS topic"
        )
        return topics.join(
            top_words.groupBy("topic").agg(word_list), "topic", "left"
        ).selectExpr("topic", "ifnull(main_words, array()) AS main_words")

    def weigh(
        self, hashes: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Run the E-step on a batch of posts.

        Return the post index and vocabulary index of each known word, followed by each post's
        topic posteriors and log likelihood.
        """
        indices = pc.index_in(hashes.flatten(), pa.array(self.hashes))
        post_idx = pc.list_parent_indices(hashes).filter(indices.is_valid()).to_numpy()
        word_idx = indices.drop_null().to_numpy()
        logits = np.stack(
            [np.bincount(post_idx, row[word_idx], len(hashes)) for row in self.evidence]
        )
        max_logit = logits.max(axis=0)
        odds = np.exp(logits - max_logit)
        return (
            post_idx,
            word_idx,
            odds / odds.sum(axis=0),
            max_logit + np.log(odds.mean(axis=0)),
        )

    def _mixed(self, posts: DataFrame) -> DataFrame:
        schema = (
            "unique_id string, words array<string>, topic int, topic_mix array<double>"
        )
        return map_batches(
            _with_words(posts, self.hash_size),
            partial(_infer_topic_mixtures, self),
            schema,
        )


def fit_topics(
    posts: DataFrame,
    topics: int = 48,
    tolerance: float = 1e-3,
    hash_size: int = 2**17,
    seed: int = 0,
) -> TopicModel:
    """Fit topics on the full corpus until an iteration gains under ``tolerance`` nats per word."""
    corpus = write_scratch_table(_with_words(posts, hash_size).select("hashes"))
    hash_counts = corpus.selectExpr("explode(hashes) AS hash").groupBy("hash").count()
    hashes, doc_freq = (
        column.to_numpy() for column in hash_counts.toArrow().sort_by("hash").columns
    )
    idf_weight = np.minimum(
        1, np.log(doc_freq / (corpus.count() + 1)) / np.log(_COMMON_SHARE)
    )

    def compute_evidence(counts: np.ndarray) -> np.ndarray:
        word_probs = counts / counts.sum(axis=1, keepdims=True).clip(
            min=np.finfo(np.float32).tiny
        )
        lift = (
            1
            - _OWN_WORD_SHARE
            + _OWN_WORD_SHARE * word_probs * doc_freq.sum() / doc_freq
        )
        return (idf_weight * np.log(lift)).astype(np.float32)

    initial_counts = doc_freq * np.random.default_rng(seed).gamma(
        _INITIAL_UNIFORMITY, size=(topics, len(doc_freq))
    )
    model = TopicModel(hash_size, hashes, compute_evidence(initial_counts))
    likelihood = -np.inf
    names = ["likelihood", *[f"topic_{topic}" for topic in range(topics)]]
    schema = ", ".join(["word long", *[f"{name} double" for name in names]])
    while len(doc_freq):
        partial_counts = map_batches(
            corpus, partial(_accumulate_word_counts, model, names), schema
        )
        _, word_likelihoods, *counts = (
            partial_counts.groupBy("word").sum(*names).toArrow().sort_by("word").columns
        )
        model = replace(model, evidence=compute_evidence(np.array(counts)))
        prev_likelihood = likelihood
        likelihood = pc.sum(word_likelihoods).as_py() / doc_freq.sum()
        if likelihood - prev_likelihood < tolerance:
            break
    return model


def _with_words(posts: DataFrame, hash_size: int) -> DataFrame:
    hashes_sql = f"array_distinct(transform(words, word -> pmod(hash(word), {hash_size}))) AS hashes"
    return posts.select("unique_id", extract_post_words().alias("words")).selectExpr(
        "*", hashes_sql
    )


def _accumulate_word_counts(
    model: TopicModel, names: list[str], batches: Batches
) -> Batches:
    """Sum each word's share of its posts' log likelihood and its expected count per topic."""
    counts = np.zeros((len(names), len(model.hashes)))
    for batch in batches:
        post_idx, word_idx, posteriors, likelihood = model.weigh(batch["hashes"])
        likelihood_per_word = likelihood / np.bincount(
            post_idx, minlength=len(batch)
        ).clip(min=1)
        for row, weights in zip(counts, [likelihood_per_word, *posteriors]):
            row += np.bincount(word_idx, weights[post_idx], len(row))
    nonzero_idx = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [nonzero_idx, *counts[:, nonzero_idx]], names=["word", *names]
    )


def _infer_topic_mixtures(model: TopicModel, batches: Batches) -> Batches:
    for batch in batches:
        post_idx, _, posteriors, _ = model.weigh(batch["hashes"])
        null_mask = np.bincount(post_idx, minlength=len(batch)) == 0
        yield (
            batch.drop_columns("hashes")
            .append_column(
                "topic", pa.array(posteriors.argmax(axis=0), pa.int32(), mask=null_mask)
            )
            .append_column(
                "topic_mix", pa.array(list(posteriors.T), pa.list_(pa.float64()))
            )
        )
