"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the ``(text, template)`` positions of matching words, ascending in both.

    Words that occur exactly once on each side are anchors. The longest increasing subsequence of
    anchors is matched first. The gaps between them are then aligned in the same way, since more
    words are unique within a gap.
    """
    pairs: list[Pair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        anchors = _longest_increasing_subsequence(
            _find_anchors(
                _index_word_positions(text, text_span),
                _index_word_positions(template, template_span),
            )
        )
        if not anchors:
            continue
        pairs += anchors
        boundaries = [
            (text_span.start - 1, template_span.start - 1),
            *anchors,
            (text_span.stop, template_span.stop),
        ]
        for (text_left, template_left), (text_right, template_right) in pairwise(
            boundaries
        ):
            text_span = range(text_left + 1, text_right)
            template_span = range(template_left + 1, template_right)
            # Extend each match over adjacent equal words, even if they recur elsewhere in the gap.
            while (
                text_left >= 0
                and text_span
                and template_span
                and text[text_span[0]] == template[template_span[0]]
            ):
                pairs.append((text_span[0], template_span[0]))
                text_span = text_span[1:]
                template_span = template_span[1:]
            while (
                text_right < len(text)
                and text_span
                and template_span
                and text[text_span[-1]] == template[template_span[-1]]
            ):
                pairs.append((text_span[-1], template_span[-1]))
                text_span = text_span[:-1]
                template_span = template_span[:-1]
            if text_span and template_span:
                gaps.append((text_span, template_span))
    return sorted(pairs)


def _index_word_positions(words: Sequence[str], span: range) -> dict[str, list[int]]:
    positions = defaultdict(list)
    for pos in span:
        positions[words[pos]].append(pos)
    return positions


def _find_anchors(
    text_index: dict[str, list[int]], template_index: dict[str, list[int]]
) -> list[Pair]:
    """Pair the positions of the rarest shared words in order, ideally those unique on each side."""
    shared = [
        (positions, template_index[word])
        for word, positions in text_index.items()
        if word in template_index
    ]
    min_count = min(
        (len(text_hits) + len(template_hits) for text_hits, template_hits in shared),
        default=0,
    )
    rarest_pairs = [
        zip(text_hits, template_hits)
        for text_hits, template_hits in shared
        if len(text_hits) + len(template_hits) == min_count
    ]
    return sorted(pair for pairs in rarest_pairs for pair in pairs)


def _longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    pile_indices = []
    for _, value in pairs:
        pile = bisect_left(pile_tops, value)
        pile_tops[pile : pile + 1] = [value]
        pile_indices.append(pile)
    subsequence = []
    for pair, pile in zip(reversed(pairs), reversed(pile_indices)):
        if pile == len(pile_tops) - 1 - len(subsequence):
            subsequence.append(pair)
    return subsequence[::-1]
