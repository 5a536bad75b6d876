"""Tests for patience alignment and license detection in synthetic text."""

from __future__ import annotations

import random
import re
from functools import cache
from itertools import pairwise

from postyard.llm.license_texts import get_standard_license_texts
from postyard.llm.licenses import scan_licenses
from postyard.llm.patience import align
from postyard.llm.queries import document_licenses
from tests.comparing import values
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text, collect_dicts, table

LICENSE_TEXTS = [
    (name, re.sub(r"[\[\]]", "", text)) for name, text in get_standard_license_texts()
]


def collect_findings(spark, texts, **options) -> list[list[dict]]:
    findings_df = scan_licenses(table(spark, enumerate(texts)), **options).orderBy(
        "doc_id"
    )
    return [row["findings"] for row in collect_dicts(findings_df)]


@cache
def longest_common(one: tuple, other: tuple) -> int:
    if not one or not other:
        return 0
    if one[0] == other[0]:
        return 1 + longest_common(one[1:], other[1:])
    return max(longest_common(one[1:], other), longest_common(one, other[1:]))


def test_align_pairs_equal_words_in_order():
    rng = random.Random(0)
    for _ in range(300):
        text, template = (
            rng.choices("abcdefgh", k=rng.randrange(25)) for _ in range(2)
        )
        pairs = align(text, template)
        assert all(
            text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
        )
        assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
        assert len(align(text, text)) == len(text)


def test_align_finds_longest_common_subsequence_of_unique_words():
    rng = random.Random(1)
    for _ in range(100):
        text, template = (tuple(rng.sample("abcdefghijklmnop", 12)) for _ in range(2))
        assert len(align(text, template)) == longest_common(text, template)


def test_align_matches_repeated_words_between_anchors():
    pairs = align(
        "the big cat and the dog and the end".split(), "the cat and the dog".split()
    )
    assert pairs == [(0, 0), (2, 1), (3, 2), (4, 3), (5, 4)]


def test_distinguishes_similar_license_texts(spark):
    texts = [
        f"{generate_text(n, 50)}\n{text}\n{generate_text(n, 50)}"
        for n, (_, text) in enumerate(LICENSE_TEXTS)
    ]
    actual = [
        [(f["license"], f["coverage"]) for f in findings]
        for findings in collect_findings(spark, texts)
    ]
    assert actual == [[(name, 1.0)] for name, _ in LICENSE_TEXTS]


def test_reports_coverage_for_edited_text_and_ignores_reordered_text(spark):
    template = "alpha of the beta and of the gamma [delta] end"
    texts = [
        "ALPHA of, the\n# beta (new words) and the gamma delta end",
        "alpha of the beta and of the gamma other end",
        "end delta gamma the of and beta the of alpha",
        f"alpha of the beta and {generate_text(0, 40)} of the gamma delta end",
    ]
    actual = collect_findings(spark, texts, wordings=[("Own", template)])
    assert [[finding["coverage"] for finding in findings] for findings in actual] == [
        [0.9],
        [],
        [],
        [],
    ]


def test_detects_short_notices_with_limited_insertions(spark):
    expected = {
        "Distributed under the terms of the MIT license": ["MIT"],
        "Released under the terms and conditions of the ISC License": ["ISC"],
        f"under the {'very ' * 8}MIT license": ["MIT"],
        f"under the {'very ' * 9}MIT license": [],
        "under the terms of the MIT license or under the ISC license": ["MIT", "ISC"],
        "Licensed under the Apache License 2.0. You can get the latest version": [
            "Apache-2.0"
        ],
    }
    actual = [
        [finding["license"] for finding in findings]
        for findings in collect_findings(spark, expected)
    ]
    assert actual == list(expected.values())


def test_reports_code_point_offsets_for_all_notices_in_long_text(spark):
    notices = ["under the MIT Licence", "under the GNU General Public License v3"] * 2
    text = "".join(
        f"😀 İß {generate_text(n, 20_000)} {notice}. "
        for n, notice in enumerate(notices)
    )
    [findings] = collect_findings(spark, [text])
    assert [text[finding["start"] : finding["end"]] for finding in findings] == notices
    assert [finding["license"] for finding in findings] == ["MIT", "GPL-3.0"] * 2


def test_edge_case_documents_have_no_findings(spark):
    findings_df = scan_licenses(table(spark, EDGE_CASE_DOCUMENTS))
    assert values(findings_df, "size(findings)") == [0] * len(EDGE_CASE_DOCUMENTS)


def test_report_includes_all_verbatim_license_matches(spark, data_root):
    data_dir = data_root / "sf0.01"
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = collect_dicts(
        document_licenses(spark, str(data_dir)).join(docs_df, "doc_id")
    )
    for row in rows:
        verbatim_licenses = {
            name for name, text in LICENSE_TEXTS if text in row["text"]
        }
        assert verbatim_licenses <= set(row["licenses"].split(","))
        assert not row["licenses"] or re.search(
            "licen|rights|cc by", row["text"].lower()
        )
    assert len({row["licenses"] for row in rows}) > 3
