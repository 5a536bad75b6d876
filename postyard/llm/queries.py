"""Report queries that run each operator on a full table in a data directory and flatten the result."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from postyard.llm import pii, recipe
from postyard.llm.corpus import load
from postyard.llm.exact_dedup import find_exact_duplicates
from postyard.llm.licenses import scan_licenses
from postyard.llm.mixing import plan_mix
from postyard.llm.packing import Packing
from postyard.llm.simhash import find_near_duplicates
from postyard.llm.toxicity import score_documents
from postyard.llm.vector_dedup import find_near_duplicate_vectors
from postyard.llm.warc import read_warc, resolve_revisits, write_warc
from postyard.session import new_scratch_path
from postyard.workers import map_rows

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS text
    FROM documents)
SELECT doc_id,
       first(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       row_number() OVER ranked = 1 AS kept,
       sha256(text) AS text_sha256
FROM normalised
WINDOW ranked AS (PARTITION BY text ORDER BY chars DESC, doc_id NULLS LAST)
"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the document retained from its group of exact duplicates."""
    return find_exact_duplicates(load(spark, data_dir, "documents")).drop(
        "content_hash"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each record's metadata."""
    path = new_scratch_path(spark, "warc")
    write_warc(load(spark, data_dir, "pages"), path)
    records = read_warc(spark, path).selectExpr(
        "* EXCEPT (payload)", "length(payload) AS size"
    )
    return resolve_revisits(records, "page_id", "size", "payload_digest").selectExpr(
        "page_id",
        "bigint(response.size) AS payload_bytes",
        "response.payload_digest",
        "record_type",
        "if(record_type = 'revisit', response.page_id, NULL) AS refers_to",
        "file",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences named or quoted in each document, with their offsets."""
    spans_sql = "transform(findings, found -> concat_ws(':', found.license, found.start, found.end))"
    return scan_licenses(load(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(size(findings)) AS n_findings",
        "array_join(array_sort(array_distinct(findings.license)), ',') AS licenses",
        "array_max(findings.coverage) AS best_coverage",
        f"array_join({spans_sql}, ',') AS spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix."""
    mix = plan_mix(load(spark, data_dir, "documents"), **recipe.MIX_OPTIONS)
    return mix.selectExpr(
        "* EXCEPT (starts, content_hash)", "get(starts, 0) AS first_start"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity."""
    return find_near_duplicate_vectors(
        load(spark, data_dir, "embeddings"), recipe.MIN_COSINE
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII identifiers and disclosive terms as ``kind:start:end`` spans."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: list[str]) -> Column:
        spans = concat(*map(filter_spans, kinds))
        formatted_spans = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted_spans, ",")

    return pii.sanitise(load(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.DETECTORS
        ],
        sha2(format_spans(list(pii.DETECTORS)), 256).alias("base_sha256"),
        format_spans(pii.SPAN_KINDS).alias("spans"),
        sha2("sanitised", 256).alias("sanitised_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier chain fitted on the labelled documents."""
    docs = load(spark, data_dir, "documents")
    chain = recipe.fit_toxicity_chain(docs, load(spark, data_dir, "labels"))
    return score_documents(docs, chain, recipe.REJECTION_THRESHOLDS).select(
        "doc_id",
        col("rejected").alias("toxic"),
        *[
            col("probabilities")[name].alias(f"p_{name}")
            for name in reversed(chain.categories)
        ],
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(
        load(spark, data_dir, "documents"), **recipe.NEAR_DEDUP_OPTIONS
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.withColumn("fingerprint", fingerprint_hex).drop("content_hash")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_piece_report(recipe.pack_corpus(load(spark, data_dir, "documents")))


def build_piece_report(packing: Packing) -> DataFrame:
    """Return the packed pieces, replacing token ids with the CRC-32 of their uint32 encoding."""
    id_type = packing.id_type

    def compute_checksums(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, start, length, token_ids, *placement in rows:
            checksum = zlib.crc32(np.frombuffer(token_ids, id_type).astype("<u4"))
            yield doc_id, start, length, checksum, *placement

    placement_cols = ["doc_tokens", "sequence_id", "offset", "copy"]
    output_cols = ["doc_id", "start", "length", "ids_crc32", *placement_cols]
    pieces = packing.pieces.select("doc_id", "start", "length", "ids", *placement_cols)
    return map_rows(
        pieces, compute_checksums, ", ".join(f"{name} long" for name in output_cols)
    )
