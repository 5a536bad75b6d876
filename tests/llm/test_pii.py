"""Tests for PII redaction, checked against reference regexes. All identifiers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from postyard.llm.pii import DETECTORS, sanitise
from postyard.llm.queries import personal_data
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text, collect_dicts, table


def passes_luhn(digits: str) -> bool:
    doubled = "".join(str(int(d) * (1 + n % 2)) for n, d in enumerate(reversed(digits)))
    return sum(map(int, doubled)) % 10 == 0


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def is_valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and passes_luhn(digits)
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def sanitise_texts(spark, texts: list[str | None], **options) -> list[dict]:
    rows = collect_dicts(sanitise(table(spark, enumerate(texts)), **options))
    return sorted(rows, key=lambda row: row["doc_id"])


@pytest.mark.usefixtures("any_ansi_mode")
def test_detected_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "-",
        " ",
        "+",
        "+1 (2) ",
        "😀",
        "é",
        "\n",
        "0",
        "25",
        "256",
    ]
    parts += ["1.2.3.", "0001", "555-0100", "4111 1111 1111 1111", "4111111111111111"]
    texts = ["".join(rng.choices(parts, k=14)) for _ in range(1500)]
    texts += [row[1] for row in EDGE_CASE_DOCUMENTS]
    seen_kinds = set()
    for text, row in zip(texts, sanitise_texts(spark, texts), strict=True):
        spans = [
            (s["kind"], s["start"], s["end"])
            for s in row["spans"]
            if s["kind"] in DETECTORS
        ]
        assert sorted(spans) == sorted(find_reference_spans(text))
        assert spans or row["sanitised"] == (text or "")
        seen_kinds |= {kind for kind, _, _ in spans}
    assert seen_kinds == DETECTORS.keys()


def test_handles_long_character_runs_and_many_identifiers(spark):
    long_runs = ["7 " * 100_000, "a" * 300_000 + " @", "1" * 300_000]
    texts = [
        *long_runs,
        "x@" + "y." * 100_000 + "z",
        "😀 10.0.0.1," * 5_000,
        "+1.2.3.4.5.6.7.8 ok",
    ]
    actual = [row["sanitised"] for row in sanitise_texts(spark, texts)]
    assert actual == [*long_runs, "[EMAIL]", "😀 [IP]," * 5_000, "[PHONE] ok"]


def test_sanitises_large_near_duplicate_contact_lists(spark):
    contact_list = " ".join(f"Name{n} user{n}@example.org" for n in range(5000))
    actual = sanitise_texts(
        spark, [f"old {contact_list}", f"new {contact_list}", "no names", "none"]
    )
    assert actual[0]["sanitised"] == "old" + " nam* [EMAIL]" * 5000


@pytest.mark.usefixtures("no_broadcast")
def test_generalises_or_redacts_quasi_identifiers(spark):
    pii_texts = [
        f"The Harpsichord in Zzyzx, {word}: ann@example.org"
        for word in ("one", "two", "six")
    ]
    clean_texts = [
        f"a clerk wrote to the harbour in {generate_text(n, 5)}" for n in range(60)
    ]
    duplicate_texts = ["A quetzal wrote to bob@example.org"] * 3
    actual = [
        row["sanitised"]
        for row in sanitise_texts(spark, [*pii_texts, *duplicate_texts, *clean_texts])
    ]
    assert actual[0] == "The har* in [REMOVED], one: [EMAIL]"
    assert actual[3] == "A [REMOVED] wrote to [EMAIL]"
    assert actual[6:] == clean_texts


def test_sanitises_unique_name_near_single_occurrence_identifier(spark):
    filler = "please write to the harbour at once " * 20
    expected = {
        "write to Quetzal at q@example.org": "write to [REMOVED] at [EMAIL]",
        "Harpsichord at 10.1.2.3": "har* at [IP]",
        "4111 1111 1111 1111 to Zzyzx": "[CARD] to [REMOVED]",
        f"Okapi {filler}Ibex at +1 555 010 0199": f"Okapi {filler}[REMOVED] at [PHONE]",
        f"Numbat {filler}numbat@example.net": f"[REMOVED] {filler}[EMAIL]",
    }
    clean_texts = [
        f"please write to the harbour at once {generate_text(n, 5)}" for n in range(200)
    ]
    actual = [
        row["sanitised"] for row in sanitise_texts(spark, [*expected, *clean_texts])
    ]
    assert actual == [*expected.values(), *clean_texts]


@pytest.mark.parametrize(("limit", "expected"), [(0.8, "inhaler"), (0.7, "[REMOVED]")])
def test_max_disclosure_is_fraction_of_entity_information_content(
    spark, limit, expected
):
    # The entity occurs in 4 of 64 texts (4 bits). The term occurs in 8, so it discloses 3 bits.
    texts = [
        f"{n} inhaler" + " for Asthma" * (n < 4) if n < 8 else f"{n} for"
        for n in range(64)
    ]
    actual = sanitise_texts(spark, texts, protected=["asthma"], max_disclosure=limit)
    assert actual[0]["sanitised"] == f"0 {expected} for [ENTITY]"
    assert actual[5]["sanitised"] == "5 inhaler"


def test_report_lists_base_spans_first_and_no_spans_for_clean_documents(
    spark, data_root
):
    data_dir = data_root / "sf0.01"
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")[
            ["doc_id", "text"]
        ].collect()
    )
    for row in collect_dicts(personal_data(spark, str(data_dir))):
        spans = find_reference_spans(texts.pop(row["doc_id"]))
        base_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == hashlib.sha256(base_spans.encode()).hexdigest()
        assert row["spans"].startswith(base_spans) and bool(row["spans"]) == bool(
            base_spans
        )
        assert sum(row[f"n_{kind}"] for kind in DETECTORS) == len(spans)
    assert not texts
