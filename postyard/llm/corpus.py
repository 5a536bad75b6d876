"""Shared helpers for reading documents and applying the decisions of corpus operators.

A documents table has an integer ``doc_id`` and a ``text``. Unless an operator states otherwise:

- Null text is treated as empty, and text is never truncated.
- Every row is a document, even if its id is null or duplicated. Null ids sort last in tie-breaks.
- Other columns are ignored regardless of name, and pass through filters unchanged.
- Empty input returns an empty result with the usual schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, xxhash64

from postyard.operators.keys import top_per_group
from postyard.operators.skew import LookupTable

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which can be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def select_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``content_hash``, ``text`` and any ``extra_cols`` an operator needs.

    The hash covers the text and the extra columns, and distinguishes rows that share an id.
    """
    return docs.select(
        *_document_key_columns(extra_cols), text_or_empty().alias("text"), *extra_cols
    )


def document_join_condition(left: DataFrame, right: DataFrame) -> Column:
    """Build the join condition that matches on ``doc_id`` (null-safe) and ``content_hash``."""
    same_id = left["doc_id"].eqNullSafe(right["doc_id"])
    return same_id & (left["content_hash"] == right["content_hash"])


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that are marked as ``kept`` in ``decisions``."""
    return repeat_documents(
        docs, decisions.withColumn("copies", col("kept").cast("long"))
    )


def repeat_documents(
    docs: DataFrame, decisions: DataFrame, *extra_cols: str
) -> DataFrame:
    """Replicate each row of ``docs`` by its ``copies`` in ``decisions`` (one row per document).

    ``extra_cols`` are the columns hashed into ``content_hash`` along with the text. The lookup
    table holds only documents whose count changes, so text is not shuffled if it is small enough.
    """
    changes = LookupTable.of(
        decisions.groupBy("doc_id", "content_hash")
        .agg(count("*").alias("given"), F.sum("copies").alias("wanted"))
        .where("given != wanted"),
        uneven="count_if(wanted % given != 0)",
    )
    rows = docs.select(*_document_key_columns(extra_cols), struct("*").alias("row"))
    lookup = changes.hinted()
    rows = rows.join(lookup, document_join_condition(rows, lookup), "left").select(
        rows["*"], "given", "wanted"
    )
    copy_counts = rows.selectExpr("row", "ifnull(wanted DIV given, 1) AS copies")
    if changes.measures["uneven"]:
        # Split copies evenly among rows with the same key, and assign the remainder to one of them.
        uneven_rows = rows.where("wanted % given != 0")
        first_rows = top_per_group(
            uneven_rows, ["doc_id", "content_hash"], "xxhash64(to_json(row))", 1
        )
        copy_counts = copy_counts.union(first_rows.selectExpr("row", "wanted % given"))
    return copy_counts.selectExpr(
        "row", "explode(array_repeat(0, int(copies)))"
    ).select("row.*")


def _document_key_columns(extra_cols: tuple[str, ...]) -> list[Column]:
    # xxhash64 skips nulls, so also hash a null indicator for each extra column.
    content_hash = xxhash64(text_or_empty(), *extra_cols, *map(isnull, extra_cols))
    return [
        col("doc_id").cast("long").alias("doc_id"),
        content_hash.alias("content_hash"),
    ]
