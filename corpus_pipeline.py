"""Pipeline that turns raw documents into packed training sequences.

The data directory contains ``documents.parquet`` and ``labels.parquet``. Each stage takes the
session, the previous stage's output and that directory. All but the last stage return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postyard.llm import recipe
from postyard.llm.corpus import load
from postyard.llm.exact_dedup import drop_exact_duplicates
from postyard.llm.mixing import mix_documents
from postyard.llm.queries import build_piece_report
from postyard.llm.simhash import drop_near_duplicates
from postyard.llm.toxicity import drop_toxic
from postyard.session import write_scratch_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents with a classifier chain fitted on the labelled data in ``sf_dir``.

    Null text is treated as empty. If the training data has no toxic examples, all rows are kept.
    """
    chain = recipe.fit_toxicity_chain(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, chain, recipe.REJECTION_THRESHOLDS)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, **recipe.NEAR_DEDUP_OPTIONS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of words."""
    return mix_documents(docs, **recipe.MIX_OPTIONS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return the pieces. ``copy`` identifies document repeats."""
    return build_piece_report(recipe.pack_corpus(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir))
    return docs
