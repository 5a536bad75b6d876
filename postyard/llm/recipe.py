"""Corpus preparation settings shared by the reports and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from postyard.llm.packing import Packing, pack_documents
from postyard.llm.toxicity import ClassifierChain, fit_chain

NEAR_DEDUP_OPTIONS = {"shingle_words": 3, "max_distance": 2}
MIX_OPTIONS = {"weights": (3, 1, 2), "budget_share": 1.5, "max_epochs": 2}
MIN_COSINE = 0.98

# Junk is predicted first as a feature for the next classifier. Only toxicity rejects a document.
CATEGORIES = ("junk", "toxic")
REJECTION_THRESHOLDS = {"toxic": 0.5}

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 2048


def fit_toxicity_chain(docs: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Fit the classifier chain on labels with 0/1 ``quality`` and ``toxic`` columns."""
    return fit_chain(
        docs, labels.selectExpr("doc_id", "quality = 0 AS junk", "toxic"), CATEGORIES
    )


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> Packing:
    """Pack documents using the tokenizer in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER}.")
    return pack_documents(
        docs, os.path.join(resolved_dir, TOKENIZER), END_ID, SEQUENCE_LENGTH
    )
