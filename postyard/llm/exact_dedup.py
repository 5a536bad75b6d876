"""Exact deduplication by merging sorted runs of text digests in a binomial tree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)

from postyard.llm.corpus import WHITESPACE, select_documents, filter_kept_documents
from postyard.operators.skew import LookupTable
from postyard.session import write_with_metrics

_HASH_COLLISION_MESSAGE = "Two different texts have the same digest."


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 16, compare_texts: bool = True
) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``
    and ``content_hash``. Each group keeps the row with the longest original text, breaking ties by
    smallest id. Identical rows all count towards ``group_size``, and exactly one row per group is
    ``kept``. Null, empty and whitespace-only texts are treated as equal.

    Each input partition produces one run of digests. Every round merges ``fan_in`` runs at a time
    until one remains. Digests are unique within a run, which limits skew: even a text that makes
    up a third of the corpus contributes at most ``fan_in`` entries to any merge.

    Every merge verifies matching digests against a second, independent hash. With
    ``compare_texts``, group members are also compared byte for byte, which costs a second scan. A
    mismatch fails the job, so no document is ever dropped based on its digest alone.
    """
    if fan_in < 2:
        raise ValueError("A merge needs at least two runs.")
    texts = select_documents(docs)
    digests, metrics = write_with_metrics(
        _digests(texts), runs="ifnull(max(run), 0) + 1"
    )

    rank_expr = "struct(-chars AS shortness, doc_id IS NULL AS unnamed, doc_id, row_no) AS keeper"
    runs = digests.selectExpr("run", "digest", "witness", rank_expr, "1L AS group_size")
    stride = 1
    while stride == 1 or stride < metrics["runs"]:
        stride *= fan_in
        runs = _merge_runs(runs, stride)

    duplicate_groups = LookupTable.of(
        runs.where("group_size > 1").selectExpr(
            "digest",
            "keeper.doc_id AS keep_id",
            "keeper.row_no AS keep_row",
            "group_size",
        )
    )
    members = duplicate_groups.join_to(
        digests, ["digest"], spread_by=["row_no"], how="left"
    )
    if compare_texts and duplicate_groups.count:
        _check_hash_collisions(texts, members.where("group_size > 1"))
    return members.selectExpr(
        "doc_id",
        "if(group_size IS NULL, doc_id, keep_id) AS keep_id",
        "ifnull(group_size, 1) AS group_size",
        "ifnull(row_no = keep_row, true) AS kept",
        "lower(hex(digest)) AS text_sha256",
        "content_hash",
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs`` using ``find_exact_duplicates``, preserving all columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, **options))


def _normalise_text() -> Column:
    return reduce(lambda text, char: replace(text, lit(char)), WHITESPACE, col("text"))


def _digest(text_col: str) -> Column:
    return unhex(sha2(text_col, 256))


def _digests(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc_id",
        "content_hash",
        length("text").alias("chars"),
        _normalise_text().alias("text"),
    ).select(
        "doc_id",
        "content_hash",
        "chars",
        _digest("text").alias("digest"),
        xxhash64("text", octet_length("text")).alias("witness"),
        spark_partition_id().alias("run"),
        monotonically_increasing_id().alias("row_no"),
    )


def _merge_runs(runs: DataFrame, stride: int) -> DataFrame:
    """Round each run id down to a multiple of ``stride`` and merge runs with the same id.

    Spark plans the minimum of a struct as a sort aggregate: map tasks sort their runs by digest,
    and reduce tasks combine adjacent entries with the same digest. Each merged run is partitioned
    across all tasks by digest, so the root of the tree has the same parallelism as its leaves.
    """
    keeper_expr = f"if(min(witness) = max(witness), min(keeper), raise_error('{_HASH_COLLISION_MESSAGE}'))"
    return runs.groupBy(expr(f"run - run % {stride} AS run"), "digest").agg(
        F.min("witness").alias("witness"),
        expr(keeper_expr).alias("keeper"),
        F.sum("group_size").alias("group_size"),
    )


def _check_hash_collisions(texts: DataFrame, duplicates: DataFrame) -> None:
    duplicate_hashes = LookupTable.of(duplicates.select("content_hash").distinct())
    collisions = (
        duplicate_hashes.join_to(
            texts, ["content_hash"], spread_by=["doc_id"], how="left_semi"
        )
        .select(_normalise_text().alias("text"))
        .groupBy(_digest("text"))
        .agg(expr("min(text) != max(text) AS differ"))
        .where("differ")
    )
    if collisions.count():
        raise RuntimeError(_HASH_COLLISION_MESSAGE)
