"""Detect licence texts and notices in documents by aligning them with templates."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame

from postyard.llm.corpus import select_documents
from postyard.llm.license_texts import get_standard_license_texts
from postyard.llm.patience import align
from postyard.workers import map_rows

# Captures a word, or a version without its "v" and ".0", so v3, 3 and 3.0 compare equal.
_WORD_PATTERN = re.compile(r"(?:[vV](?=\d))?(\d+(?:\.\d*[1-9]\d*)+|\w+)(?:\.0+\b)?")

# Allow this many inserted words even in the shortest notice, e.g. "under the terms of the ...".
_MIN_SLACK = 8

_FINDINGS_SCHEMA = (
    "array<struct<license: string, start: long, end: long, coverage: double>>"
)


class _Match(NamedTuple):
    """An alignment spanning words ``first`` to ``last``. Mismatches reduce its ``score``."""

    score: int
    coverage: float
    license: str
    first: int
    last: int


class _LicenseTemplate:
    """A tokenised licence template that finds matching spans in a text."""

    def __init__(self, name: str, template_text: str, min_coverage: float) -> None:
        self.license = name
        self.words: list[str] = []
        self.required: set[int] = set()
        for part_index, part in enumerate(re.split(r"[\[\]]", template_text)):
            part_start = len(self.words)
            self.words += map(_normalise_text, _WORD_PATTERN.findall(part))
            if part_index % 2:
                self.required.update(range(part_start, len(self.words)))
        if not self.words:
            raise ValueError(f"A wording of {name} has no words.")
        self.keywords = sorted(
            {self.words[pos] for pos in self.required}, key=len, reverse=True
        )
        self.counts = Counter(self.words)
        self.needed = ceil(round(min_coverage * len(self.words), 9))
        # Try narrow windows first, since words after a notice can misalign a wider window.
        narrow_size = len(self.words) * 3 // 2
        self.reaches = sorted(
            {narrow_size, max(narrow_size, len(self.words) + _MIN_SLACK)}
        )

    def matches(self, words: Sequence[str]) -> Iterator[_Match]:
        """Yield non-overlapping matches that meet the minimum coverage, best candidates first."""
        matched_mask = bytearray(len(words))
        candidate_spans = (
            (start, start + window_size)
            for window_size in self.reaches
            for _, start in sorted(self._windows(words, window_size), reverse=True)
        )
        for start, stop in candidate_spans:
            overlap_start = matched_mask.find(1, start, stop)
            window = words[start : stop if overlap_start < 0 else overlap_start]
            pairs = align(window, self.words) if len(window) >= self.needed else []
            if len(pairs) >= self.needed and self.required <= {pos for _, pos in pairs}:
                first = start + pairs[0][0]
                last = start + pairs[-1][0]
                matched_mask[first : last + 1] = b"\1" * (last + 1 - first)
                mismatches = len(self.words) + (last + 1 - first) - 2 * len(pairs)
                coverage = len(pairs) / len(self.words)
                yield _Match(
                    len(pairs) - mismatches, coverage, self.license, first, last
                )

    def _windows(
        self, words: Sequence[str], window_size: int
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(shared_count, start)`` for windows with enough template words, in any order."""
        hits = [pos for pos, word in enumerate(words) if word in self.counts]
        remaining = self.counts.copy()
        shared_count = 0
        next_hit = 0
        for start in hits:
            while next_hit < len(hits) and hits[next_hit] < start + window_size:
                shared_count += remaining[words[hits[next_hit]]] > 0
                remaining[words[hits[next_hit]]] -= 1
                next_hit += 1
            if shared_count >= self.needed:
                yield shared_count, start
            remaining[words[start]] += 1
            shared_count -= remaining[words[start]] > 0


def scan_licenses(
    docs: DataFrame,
    wordings: Iterable[tuple[str, str]] | None = None,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each document's ``doc_id`` and its licence ``findings`` in text order.

    Each finding has a ``license``, ``start`` and exclusive ``end`` offsets in code points, and a
    ``coverage``: the fraction of template words matched by patience alignment. The search window is
    1.5 times the template length or eight words longer than it, whichever is larger. Case,
    punctuation and line breaks are ignored. Overlapping matches are resolved by score (matched
    minus unmatched words), then by higher coverage, then by licence name.

    ``wordings`` holds ``(licence, text)`` templates and defaults to
    ``get_standard_license_texts()``. Null and empty texts have no findings. Rows are scanned
    independently, without a shuffle.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("The least coverage must lie above 0 and at most at 1.")
    wordings = get_standard_license_texts() if wordings is None else wordings
    templates = [_LicenseTemplate(name, text, min_coverage) for name, text in wordings]

    def scan_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, _find_licenses(text, templates)

    texts = select_documents(docs).select("doc_id", "text")
    return map_rows(texts, scan_rows, f"doc_id long, findings {_FINDINGS_SCHEMA}")


def _normalise_text(text: str) -> str:
    return text.casefold().replace("licence", "license")


def _filter_candidate_templates(
    text: str, templates: Iterable[_LicenseTemplate]
) -> Iterator[_LicenseTemplate]:
    """Yield templates whose required words all occur in ``text``. Most texts have no candidates."""
    normalised_text = _normalise_text(text)
    is_present = {}
    for template in templates:
        for word in template.keywords:
            if word not in is_present:
                is_present[word] = word in normalised_text
            if not is_present[word]:
                break
        else:
            yield template


def _find_licenses(text: str, templates: Iterable[_LicenseTemplate]) -> list[tuple]:
    if not (templates := list(_filter_candidate_templates(text, templates))):
        return []
    tokens = list(_WORD_PATTERN.finditer(text))
    words = [_normalise_text(token[1]) for token in tokens]
    matches = [match for template in templates for match in template.matches(words)]
    findings, matched_positions = [], set()
    for match in sorted(
        matches, key=lambda m: (-m.score, -m.coverage, m.license, m.first)
    ):
        span = range(match.first, match.last + 1)
        if matched_positions.isdisjoint(span):
            matched_positions.update(span)
            start = tokens[match.first].start()
            end = tokens[match.last].end()
            findings.append((match.license, start, end, match.coverage))
    return sorted(findings, key=lambda finding: finding[1])
