"""Tests for exact deduplication against a reference query that groups by text."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql.functions import lit

from postyard.llm import exact_dedup
from postyard.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from postyard.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.comparing import assert_tables_equal, values
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text, table

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *[(n, "a hot text" + " " * (n % 3)) for n in range(40)],
    *[(100 + n, generate_text(n % 15, 20)) for n in range(40)],
    (200, "ahottext "),
    (201, "A hot text"),
    (202, "a text without an id"),
]


def compute_expected_groups(documents):
    with duckdb.connect() as conn:
        conn.register("documents", documents)
        return conn.sql(EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table()


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 16), (11, 2), (11, 3)])
def test_groups_are_independent_of_partitioning_and_fan_in(spark, partitions, fan_in):
    docs_df = table(spark, ROWS)
    actual_df = find_exact_duplicates(docs_df.repartition(partitions), fan_in).drop(
        "content_hash"
    )
    assert_tables_equal(actual_df.toArrow(), compute_expected_groups(docs_df.toArrow()))


def test_duplicate_report_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").toArrow()
    actual_df = exact_duplicate_groups(spark, str(data_dir))
    assert_tables_equal(actual_df.toArrow(), compute_expected_groups(documents))


@pytest.mark.usefixtures("no_broadcast")
def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = table(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert (
        deduped_df.dtypes == docs_df.dtypes and deduped_df.exceptAll(docs_df).isEmpty()
    )
    expected_ids = [-5, 2, *range(100, 115), 200, 201, 202, 1002, 1003, 1003, 1004]
    assert values(deduped_df, "doc_id") == expected_ids


def test_merge_detects_digest_collision(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: lit(b"weak"))
    with pytest.raises(Exception, match="same digest"):
        find_exact_duplicates(
            table(spark, [(1, "one"), (2, "two")]), compare_texts=False
        )


def test_text_comparison_detects_collision_of_both_hashes(spark, monkeypatch):
    def with_constant_secondary_hash(texts_df, original_digests=exact_dedup._digests):
        return original_digests(texts_df).withColumn("witness", lit(0))

    monkeypatch.setattr(exact_dedup, "_digest", lambda text: lit(b"weak"))
    monkeypatch.setattr(exact_dedup, "_digests", with_constant_secondary_hash)
    with pytest.raises(RuntimeError, match="same digest"):
        find_exact_duplicates(table(spark, [(1, "one"), (2, "two")]))
