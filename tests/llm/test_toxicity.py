"""Tests for the toxicity classifier chain on held-out texts. All toxic terms are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from postyard.llm import recipe
from postyard.llm.corpus import load
from postyard.llm.logistic import FeatureMatrix, fit_logistic, sigmoid
from postyard.llm.toxicity import drop_toxic, fit_chain, score_documents
from tests.comparing import values
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text, table

LABEL_SCHEMA = "doc_id long, insult int, threat int, noise int, toxic int"
CATEGORIES = ["insult", "threat", "noise", "toxic"]


def example(number: int) -> tuple[tuple, tuple]:
    rng = random.Random(-number)
    insult, threat, noise = (int(rng.random() < 0.15) for _ in range(3))
    toxic_terms = [f"Grobble{number % 5}!"] * insult + [f"smite{number % 3}"] * threat
    text = " ".join([generate_text(number, 60, vocabulary=5000), *toxic_terms])
    return (number, text), (number, insult, threat, noise, insult | threat)


@pytest.fixture(scope="module")
def chain(spark):
    docs, labels = zip(*map(example, range(700)))
    edge_case_labels = [
        (1000, 0, None),
        (1003, 0, 0, 0, 0),
        (1003,),
        (None, 1, 1, 1, 1),
        (5000, 1),
    ]
    labels_df = table(spark, [*labels, *edge_case_labels], LABEL_SCHEMA)
    return fit_chain(table(spark, [*docs, *EDGE_CASE_DOCUMENTS]), labels_df, CATEGORIES)


def test_predicts_learnable_categories_on_unseen_texts(chain):
    docs, labels = zip(*map(example, range(2000, 2400)))
    correct = (chain.predict(text for _, text in docs) >= 0.5) == np.array(labels)[
        :, 1:
    ]
    assert (correct.mean(axis=0)[[0, 1, 3]] >= 0.99).all()


def test_final_classifier_weights_relevant_upstream_predictions(chain):
    insult_weight, threat_weight, noise_weight = chain.links[-1][-3:]
    assert min(insult_weight, threat_weight) > 2 > abs(noise_weight)


def test_overfitted_classifier_does_not_leak_labels_downstream(spark):
    # The labels are random, so only in-sample probabilities could predict them.
    rng = random.Random(2)
    labels = [rng.randrange(2) for _ in range(300)]
    docs = [
        (n, " ".join(f"w{rng.randrange(20000)}" for _ in range(500)))
        for n in range(300)
    ]
    labels_df = table(
        spark, [(n, label, label) for n, label in enumerate(labels)], LABEL_SCHEMA
    )
    model = fit_chain(table(spark, docs), labels_df, CATEGORIES[:2])
    train_predictions = model.predict(text for _, text in docs)[:, 0] >= 0.5
    assert (train_predictions == labels).mean() > 0.9 and model.links[1][-1] < 2


def test_scores_edge_cases_and_drops_only_toxic_documents(spark, chain):
    toxic_suffix_doc = (7, generate_text(1, 30_000) + " grobble1 smite2")
    docs_df = table(spark, [*EDGE_CASE_DOCUMENTS, toxic_suffix_doc, toxic_suffix_doc])
    scores_df = score_documents(docs_df, chain, {"toxic": 0.5})
    non_toxic_df = drop_toxic(docs_df, chain, {"toxic": 0.5})
    assert values(scores_df.where("rejected"), "doc_id") == [7, 7]
    assert (
        non_toxic_df.dtypes == docs_df.dtypes
        and non_toxic_df.count() == scores_df.count() - 2 == len(EDGE_CASE_DOCUMENTS)
    )


def test_predicts_zero_without_positive_examples(spark):
    docs_df = table(spark, EDGE_CASE_DOCUMENTS)
    model = fit_chain(
        docs_df, table(spark, [(1003, 0)], LABEL_SCHEMA), ["insult", "toxic"]
    )
    assert not model.predict(["", "any text"]).any()


def test_recall_and_false_positive_rate_on_holdout_set(spark, data_root):
    docs_df, labels_df = (
        load(spark, str(data_root / "sf0.1"), name) for name in ("documents", "labels")
    )
    model = recipe.fit_toxicity_chain(docs_df, labels_df.where("doc_id % 4 != 0"))
    scores_df = score_documents(docs_df, model, recipe.REJECTION_THRESHOLDS).join(
        labels_df, "doc_id"
    )
    rate_exprs = (
        "avg(if(toxic = 1, int(rejected), NULL))",
        "avg(if(toxic = 0, int(rejected), NULL))",
    )
    [(recall, false_positive_rate)] = values(
        scores_df.where("doc_id % 4 = 0"), *rate_exprs
    )
    assert recall > 0.85 and false_positive_rate < 0.01


def test_fit_logistic_converges_to_optimum():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((500, 30)) < 0.1
    labels = (
        rng.random(500) < sigmoid(4 * feature_mask[:, :3].sum(axis=1) - 2)
    ).astype(float)
    features = FeatureMatrix(
        *np.nonzero(feature_mask), np.ones(feature_mask.sum()), 30, np.ones((500, 1))
    )
    weights = fit_logistic(features, labels, l1=2, l2=0.1)
    gradient = (
        features.column_sums(sigmoid(features.times(weights)) - labels) + 0.1 * weights
    )
    gradient[:30] += 2
    assert (
        np.abs(gradient[weights != 0]).max() < 0.05
        and gradient[weights == 0].min() > -0.05
    )
