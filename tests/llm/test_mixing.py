"""Tests for source mixing: per-source targets and consistent proportions throughout the mix."""

from __future__ import annotations

from collections import Counter

import pytest

from postyard.llm.mixing import mix_documents, plan_mix
from tests.comparing import values
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text, collect_dicts, table

# Sources sort by code point with nulls last: B, a, blank, hot, é, null.
COUNTS = {"B": 10, "a": 100, "hot": 300, "é": 60, None: 30}
SOURCES = [source for source, count in COUNTS.items() for _ in range(count)]
ROWS = [(n, generate_text(n, 8 + n % 5), source) for n, source in enumerate(SOURCES)]
ROWS += [(900, None, "blank"), (901, " ", "a")]
OPTIONS = {"budget_share": 1.5, "max_epochs": 2}


@pytest.fixture(scope="module")
def mix(spark):
    return collect_dicts(plan_mix(table(spark, ROWS), [3, 1, 2], **OPTIONS))


def test_redistributes_excess_budget_from_capped_sources(mix):
    # Three sources are capped at a combined 2,000 of the 7,500 words; the rest is split 1:3.
    targets = {"B": 200, "é": 1200, None: 600, "blank": 0, "a": 1375, "hot": 4125}
    assert {row["source"]: row["target"] for row in mix} == pytest.approx(targets)
    assert all(row["source_size"] == 10 * COUNTS.get(row["source"], 0) for row in mix)


@pytest.mark.parametrize("share", [0.2, 0.6, 1])
def test_mix_prefixes_match_target_proportions(mix, share):
    words_by_source = Counter()
    for row in mix:
        words_by_source[row["source"]] += row["size"] * sum(
            start < 7500 * share for start in row["starts"]
        )
    assert all(
        abs(words_by_source[row["source"]] - share * row["target"]) <= 30 for row in mix
    )


def test_mix_is_contiguous_and_fills_budget(mix):
    end = 0
    for start, size in sorted(
        (start, row["size"]) for row in mix for start in row["starts"]
    ):
        assert start == end
        end += size
    assert 7500 - 12 < end == sum(row["taken"] for row in mix) <= 7500
    assert {row["copies"] for row in mix if row["source"] == "hot"} == {1, 2}


@pytest.mark.usefixtures("no_broadcast")
def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, mix):
    def get_offsets_by_doc(rows):
        return {row["doc_id"]: row["starts"] for row in rows}

    docs_df = table(spark, ROWS[::-1]).repartition(5)
    assert get_offsets_by_doc(
        collect_dicts(plan_mix(docs_df, [3, 1, 2], **OPTIONS))
    ) == get_offsets_by_doc(mix)
    assert get_offsets_by_doc(
        collect_dicts(plan_mix(docs_df, [3, 1, 2], **OPTIONS, seed=1))
    ) != get_offsets_by_doc(mix)


def test_upsamples_edge_case_documents_and_excludes_unweighted_sources(spark):
    docs_df = table(spark, [*EDGE_CASE_DOCUMENTS, (7, "unsourced words", None)])
    mixed_df = mix_documents(docs_df, {"b": 1, None: 2}, budget_share=9, max_epochs=3)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(values(mixed_df, "doc_id")) == {7: 3, 1000: 3, 1003: 9, None: 3}


def test_duplicate_rows_can_have_different_copy_counts(spark):
    docs_df = table(spark, [(1, "one word each time", "a")] * 2)
    assert mix_documents(docs_df, [1], **OPTIONS).count() == 3
