"""Detect and redact PII, along with the terms that could re-identify it after masking.

Identifiers are detected with regular expressions. Each distinct identifier ``c`` is a protected
entity under C-sanitisation (Sánchez and Batet, 2016). Its information content is
``IC(c) = -log p(c)``, of which a term ``t`` discloses ``PMI(c; t) = log(p(c | t) / p(c))``, with
probabilities estimated over all documents. A term that reaches the disclosure threshold is
generalised to its prefix, or removed if the prefix also reaches the threshold.

Most identifiers occur in only one text, where raw counts would make every rare word of that text
fully disclosive. ``p(c | t)`` is therefore smoothed for pairs with low support, with stronger
smoothing when the co-occurrence is more likely to be coincidental.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    first,
    inline,
    length,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from postyard.llm.corpus import select_documents
from postyard.operators.skew import LookupTable, salted_join
from postyard.session import write_scratch_table


class Detector(NamedTuple):
    """A regex with a cheap SQL prefilter on ``text`` and a SQL validator for each matched ``value``."""

    pattern: str
    possible: str = "true"
    valid: str = "true"


_DIGITS_SQL = "regexp_replace(value, '[^0-9]', '')"
_LUHN_SUM_SQL = f"""aggregate(
    transform(split(reverse({_DIGITS_SQL}), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, product) -> total + product % 10 + int(product DIV 10))"""

# Quantifiers are possessive and matches are anchored to the start of a character run. This yields
# the same leftmost matches in linear time and constant stack space, regardless of run length.
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
DETECTORS = {
    "email": Detector(
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        possible="contains(text, '@')",
    ),
    "ip": Detector(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        possible="text RLIKE '[0-9]'",
        valid="forall(split(value, '[.]'), part -> try_cast(part AS double) <= 255)",
    ),
    "card": Detector(
        r"[0-9](?:[\x20-]?[0-9]){15,}+",
        possible="text RLIKE '[0-9]'",
        valid=f"if(length({_DIGITS_SQL}) <= 19, {_LUHN_SUM_SQL} % 10 = 0, false)",
    ),
    "phone": Detector(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        possible="contains(text, '+')",
        valid=f"length({_DIGITS_SQL}) BETWEEN 8 AND 15",
    ),
}

NAMED_ENTITY = "entity"
GENERALISED = "generalised"
REMOVED = "removed"
SPAN_KINDS = [*DETECTORS, NAMED_ENTITY, GENERALISED, REMOVED]

_WORD_CHARS = r"\p{L}\p{M}\p{N}"
_WORD_DETECTORS = {"word": Detector(f"[{_WORD_CHARS}]+")}
_STEM_LENGTH = 3
_MIN_SMOOTHING = 0.5
_MASK_SQL = "'[' || upper(kind) || ']'"
_PRECEDING_SPANS_WINDOW = """PARTITION BY text_key ORDER BY start, end DESC, kind
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""


def sanitise(
    docs: DataFrame,
    protected: Sequence[str] = (),
    max_disclosure: float = 0.9,
    min_support: int = 2,
    smoothing_distance: float = 80,
) -> DataFrame:
    """Return the ``doc_id``, PII ``spans`` and ``sanitised`` text of each document.

    Each span has a ``kind`` from ``SPAN_KINDS``, ``start`` and exclusive ``end`` offsets in code
    points, and a ``replacement``. Spans are sorted by start offset. Identifiers of different kinds
    may overlap, but term spans never overlap another span. ``protected`` lists additional
    entities, such as names or diagnoses, which are matched case-insensitively as whole words.

    A term is generalised or removed in documents that mention an entity if it discloses at least
    the fraction ``max_disclosure`` of that entity's information content. Each entity is scored
    against all terms in the texts that contain it. If a pair co-occurs in fewer than
    ``min_support`` distinct texts, a pseudo-count is added to the term's document frequency: 0.5,
    plus 1 per text that contains the entity but not the term, plus 1 per ``smoothing_distance``
    code points between the term and the nearest identifier.

    Documents with no entities, including null and empty ones, are returned unchanged with no
    spans. Duplicate texts are processed once, but every copy counts towards the frequencies.
    """
    if smoothing_distance <= 0:
        raise ValueError("The smoothing distance must be positive.")
    detectors = {
        **DETECTORS,
        **({NAMED_ENTITY: _build_phrase_detector(protected)} if protected else {}),
    }
    corpus = select_documents(docs).selectExpr(
        "doc_id", "text", "unhex(sha2(text, 256)) AS text_key"
    )
    match_conditions = [
        expr(d.possible) & col("text").rlike(d.pattern) for d in detectors.values()
    ]
    candidate_texts = write_scratch_table(
        corpus.where(reduce(or_, match_conditions))
        .groupBy("text_key")
        .agg(first("text").alias("text"), count("*").alias("copies"))
    )
    identifiers = write_scratch_table(_find_matches(candidate_texts, detectors))
    cooccurrences = _find_cooccurrences(candidate_texts, identifiers, detectors)
    pair_counts = _count_cooccurrences(cooccurrences, min_support, smoothing_distance)
    disclosive_terms = _find_disclosive_terms(
        corpus, cooccurrences, pair_counts, max_disclosure
    )

    identifier_spans = identifiers.selectExpr(
        "text_key", "kind", "start", "end", f"{_MASK_SQL} AS replacement"
    )
    spans = LookupTable.of(
        _collect_spans_per_text(
            identifier_spans, _find_term_spans(candidate_texts, disclosive_terms)
        )
    )
    return (
        spans.join_to(corpus, ["text_key"], spread_by=["doc_id"], how="left")
        .selectExpr("doc_id", "text", "ifnull(spans, array()) AS spans")
        .select(
            "doc_id",
            transform("spans", lambda span: span.dropFields("covered")).alias("spans"),
            _redact_text().alias("sanitised"),
        )
    )


def _build_phrase_detector(phrases: Sequence[str]) -> Detector:
    if not all(phrases):
        raise ValueError("A protected entity cannot be empty.")
    longest_first = sorted(phrases, key=len, reverse=True)
    alternation = "|".join(
        "".join(rf"\x{{{ord(c):x}}}" for c in phrase) for phrase in longest_first
    )
    return Detector(rf"(?iu)(?<![{_WORD_CHARS}])(?:{alternation})(?![{_WORD_CHARS}])")


def _find_matches(texts: DataFrame, detectors: Mapping[str, Detector]) -> DataFrame:
    """Return the valid matches in each text. Offsets are running sums of gap and match lengths."""

    def extract_matches_with_gaps(detector: Detector) -> Column:
        values = regexp_extract_all("text", lit(detector.pattern), 0)
        gap_lengths = transform(
            split("text", detector.pattern), lambda gap: length(gap)
        )
        matches_with_gaps = arrays_zip(values.alias("value"), gap_lengths.alias("gap"))
        return when(expr(detector.possible), matches_with_gaps).alias("pieces")

    match_structs = [
        struct(lit(kind).alias("kind"), extract_matches_with_gaps(d))
        for kind, d in detectors.items()
    ]
    validation_cases = " ".join(
        f"WHEN '{kind}' THEN {d.valid}" for kind, d in detectors.items()
    )
    offset_window = "PARTITION BY text_key, kind ORDER BY pos ROWS UNBOUNDED PRECEDING"
    return (
        texts.repartition("text_key")
        .select("text_key", "copies", inline(array(*match_structs)))
        .select("text_key", "copies", "kind", posexplode_outer("pieces"))
        .select("text_key", "copies", "kind", "pos", "col.*")
        .where("value IS NOT NULL")
        .selectExpr("*", f"int(sum(gap + length(value)) OVER ({offset_window})) AS end")
        .where(f"CASE kind {validation_cases} END")
        .selectExpr(
            "text_key",
            "copies",
            "kind",
            "value",
            "`end` - length(value) AS start",
            "end",
        )
    )


def _stem(term: Column) -> Column:
    """Generalise a term to its prefix followed by ``*``, or return null if it is too short."""
    stem = concat(substring(term, 1, _STEM_LENGTH), lit("*"))
    return when(length(term) > _STEM_LENGTH, stem)


def _extract_terms(texts: DataFrame) -> DataFrame:
    """Return one row per distinct ``term`` in each text, including stems."""
    words = array_distinct(split(lower("text"), f"[^{_WORD_CHARS}]+"))
    stems = array_distinct(transform("words", _stem))
    return (
        texts.select(words.alias("words"))
        .select(explode_outer(concat("words", stems)).alias("term"))
        .where("term != ''")
    )


def _compute_term_distances(
    texts: DataFrame, detectors: Mapping[str, Detector]
) -> DataFrame:
    """Return each distinct ``term`` per text with its minimum ``distance`` to an identifier."""
    position_window = "PARTITION BY text_key ORDER BY start"
    distance_to_previous = (
        f"start - max(if(kind = 'word', NULL, `end`)) OVER ({position_window})"
    )
    distance_to_next = (
        f"min(if(kind = 'word', NULL, start)) OVER ({position_window} DESC) - `end`"
    )
    term_and_stem = array(lower("value"), _stem(lower("value")))
    return (
        _find_matches(texts, {**detectors, **_WORD_DETECTORS})
        .selectExpr(
            "*",
            f"greatest(least({distance_to_previous}, {distance_to_next}), 0) AS distance",
        )
        .where("kind = 'word'")
        .select("text_key", "copies", "distance", explode(term_and_stem).alias("term"))
        .where("term IS NOT NULL")
        .groupBy("text_key", "copies", "term")
        .agg(F.min("distance").alias("distance"))
    )


def _find_cooccurrences(
    candidate_texts: DataFrame,
    identifiers: DataFrame,
    detectors: Mapping[str, Detector],
) -> DataFrame:
    """Return one row per ``(entity, term)`` pair in each text."""
    normalised_value = f"if(kind IN ('card', 'phone'), {_DIGITS_SQL}, lower(value))"
    mentions = identifiers.selectExpr(
        "text_key", "copies", f"kind || ':' || {normalised_value} AS entity"
    )
    mentions = mentions.distinct()

    # Deduplicate entities that occur in exactly the same texts, e.g. copies of a contact directory.
    text_set_hash = "bit_xor(xxhash64(text_key)) AS text_set"
    aggregations = [
        "count(*) AS entity_texts",
        "sum(copies) AS with_entity",
        text_set_hash,
    ]
    entity_stats = LookupTable.of(
        mentions.groupBy("entity").agg(*map(expr, aggregations))
    )
    entity_struct = "struct(text_set AS entity, entity_texts, with_entity)"
    text_entities = (
        entity_stats.join_to(mentions, ["entity"], spread_by=["text_key"])
        .groupBy("text_key")
        .agg(expr(f"collect_set({entity_struct}) AS entities"))
        .selectExpr("text_key", "inline(entities)")
    )
    return _compute_term_distances(candidate_texts, detectors).join(
        text_entities, "text_key"
    )


def _count_cooccurrences(
    cooccurrences: DataFrame, min_support: int, smoothing_distance: float
) -> DataFrame:
    """Compute the document count (``with_both``) and ``smoothing`` for each entity-term pair."""
    aggregations = [
        "count(*) AS texts",
        "sum(copies) AS with_both",
        "min(distance) AS distance",
    ]
    coincidence_penalty = (
        expr("entity_texts - texts") + col("distance") / smoothing_distance
    )
    smoothing = when(
        col("texts") < min_support, _MIN_SMOOTHING + coincidence_penalty
    ).otherwise(0.0)
    return (
        cooccurrences.groupBy("entity", "entity_texts", "with_entity", "term")
        .agg(*map(expr, aggregations))
        .select(
            "entity", "with_entity", "term", "with_both", smoothing.alias("smoothing")
        )
    )


def _find_disclosive_terms(
    corpus: DataFrame,
    cooccurrences: DataFrame,
    pair_counts: DataFrame,
    max_disclosure: float,
) -> LookupTable:
    """Return each ``(text_key, term)`` that reaches ``max_disclosure`` for an entity in the text."""
    information_content = -log(col("with_entity") / max(corpus.count(), 1))

    def is_disclosive(frequency_col: str) -> Column:
        pmi = (
            log(expr(f"with_both / ({frequency_col} + smoothing)"))
            + information_content
        )
        return (pmi > 0) & (pmi >= information_content * max_disclosure)

    # PMI is highest when a term occurs only with the entity. Prune on that bound before the join.
    candidate_pairs = write_scratch_table(pair_counts.where(is_disclosive("with_both")))
    doc_frequencies = (
        _extract_terms(corpus).groupBy("term").agg(count("*").alias("with_term"))
    )
    disclosive_pairs = LookupTable.of(
        salted_join(candidate_pairs, doc_frequencies, ["term"], spread_by=["entity"])
        .where(is_disclosive("with_term"))
        .select("entity", "term")
    )
    disclosive_terms = disclosive_pairs.join_to(
        cooccurrences, ["entity", "term"], spread_by=["text_key"]
    )
    return LookupTable.of(disclosive_terms.select("text_key", "term").distinct())


def _find_term_spans(
    candidate_texts: DataFrame, disclosive_terms: LookupTable
) -> DataFrame:
    affected_texts = candidate_texts.join(
        disclosive_terms.rows.select("text_key").distinct(), "text_key"
    )
    words = (
        _find_matches(affected_texts, _WORD_DETECTORS)
        .withColumn("term", lower("value"))
        .withColumn("stem", _stem(col("term")))
    )
    for join_key in ("term", "stem"):
        disclosure_flags = disclosive_terms.select(
            "text_key", f"term AS {join_key}", f"true AS {join_key}_reveals"
        )
        words = words.join(disclosure_flags.hinted(), ["text_key", join_key], "left")
    kind_sql = f"if(stem IS NULL OR stem_reveals, '{REMOVED}', '{GENERALISED}') AS kind"
    return (
        words.where("term_reveals OR stem_reveals")
        .selectExpr("text_key", kind_sql, "start", "end", "stem")
        .selectExpr(
            "* EXCEPT (stem)",
            f"if(kind = '{REMOVED}', {_MASK_SQL}, stem) AS replacement",
        )
    )


def _collect_spans_per_text(
    identifier_spans: DataFrame, term_spans: DataFrame
) -> DataFrame:
    """Collect sorted ``spans`` per text. ``covered`` is the maximum end offset of earlier spans."""
    is_term = f"kind IN ('{GENERALISED}', '{REMOVED}')"
    position_window = "PARTITION BY text_key ORDER BY start"
    overlaps_identifier = f"""
        max(if({is_term}, NULL, `end`)) OVER ({position_window}) > start
        OR min(if({is_term}, NULL, start)) OVER ({position_window} DESC) < `end`"""
    span = struct("start", "end", "kind", "replacement", "covered")
    return (
        identifier_spans.unionByName(term_spans)
        .selectExpr(
            "*", f"ifnull({is_term} AND ({overlaps_identifier}), false) AS redundant"
        )
        .where("NOT redundant")
        .selectExpr(
            "*", f"ifnull(max(`end`) OVER ({_PRECEDING_SPANS_WINDOW}), 0) AS covered"
        )
        .groupBy("text_key")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )


def _redact_text() -> Column:
    return expr("""
        array_join(transform(spans, span -> if(
            span.end > span.covered,
            substring(text, span.covered + 1, span.start - span.covered) || span.replacement,
            '')), '')
        || substring(text, ifnull(array_max(spans.end), 0) + 1)""")
