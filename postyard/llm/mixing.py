"""Mix sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_count,
    sort_array,
    when,
    xxhash64,
)

from postyard.llm.corpus import WORD_PATTERN, select_documents, repeat_documents
from postyard.operators.ordered import sort_with_position, with_running_aggregates
from postyard.operators.skew import TwoPhaseAggregate, LookupTable
from postyard.session import write_with_metrics, write_scratch_table

Weights = Mapping[str | None, float] | Sequence[float]

# Queue key prefixes, chosen so that sources sort by code point with the null source last.
_NAMED, _UNNAMED = "+", "~"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count and offsets in a mix of ``budget_share`` of all words.

    ``weights`` maps ``source`` values to weights; unlisted sources get zero. A sequence of weights
    is instead assigned round-robin to the sources in code point order, nulls last. The budget is
    split between sources by weight. Each target is capped at ``max_epochs`` times the source's
    size, and the excess is redistributed to the other sources.

    Each source enqueues its documents ``max_epochs`` times, reshuffled for every epoch. An entry's
    virtual finish time is its queue's cumulative word count, including the entry, divided by the
    target. All entries are range-sorted by finish time and cut off at the budget. Documents are
    never split, and every prefix of the mix also has the target proportions. The result is
    deterministic for a given ``seed``, regardless of input partitioning.

    Returns one row per document: ``doc_id``, ``size`` in words, ``source_size``, ``target``,
    ``taken`` (words across all copies), ``copies``, ``source``, ``starts`` (the word offset of each
    copy in the mix) and ``content_hash``. Null is treated as a separate source, and duplicate rows
    as separate documents. A source with zero weight or no words contributes nothing.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "A mix needs weights and a budget of at least 0, and at least one epoch."
        )
    doc_sizes = write_scratch_table(
        select_documents(docs, "source").select(
            "doc_id",
            "content_hash",
            "source",
            expr(f"ifnull('{_NAMED}' || string(source), '{_UNNAMED}') AS queue"),
            regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("size"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    sources = _assign_weights(
        doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size")), weights
    )
    targets, budget = _compute_targets(sources, budget_share, max_epochs)
    doc_sizes = targets.join_to(doc_sizes, ["queue"], spread_by=["row_no"])

    selected_docs = (
        _schedule(doc_sizes.where("target > 0"), max_epochs, seed)
        .where(col("start") + col("size") <= budget)
        .groupBy("row_no")
        .agg(
            count("*").alias("copies"),
            sort_array(collect_list("start")).alias("starts"),
        )
    )
    return doc_sizes.join(selected_docs, "row_no", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * ifnull(copies, 0) AS taken",
        "ifnull(copies, 0) AS copies",
        "source",
        "ifnull(starts, array()) AS starts",
        "content_hash",
    )


def mix_documents(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Repeat each row of ``docs`` by its ``plan_mix`` copy count, preserving all columns."""
    return repeat_documents(docs, plan_mix(docs, weights, **options), "source")


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        queue_keys = [_UNNAMED if name is None else _NAMED + name for name in weights]
        weight_map = map_from_arrays(
            lit(queue_keys), lit([float(w) for w in weights.values()])
        )
        return sources.withColumn(
            "weight", coalesce(weight_map[col("queue")], lit(0.0))
        )
    ranked = with_running_aggregates(
        sort_with_position(sources, "queue"),
        "position",
        before={"rank": TwoPhaseAggregate("sum", "1")},
    )
    weight_index = expr(f"int(ifnull(rank, 0) % {len(weights)})")
    weight = get(lit([float(w) for w in weights]), weight_index)
    return ranked.select(*sources.columns, weight.alias("weight"))


def _compute_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> tuple[LookupTable, float]:
    """Return each queue's ``target`` word count and the total budget.

    Uses water-filling: raises the words per unit weight until no more sources reach their cap.
    """
    sources, totals = write_with_metrics(
        sources.selectExpr(
            "*", f"if(weight > 0, source_size * {max_epochs}, 0) AS room"
        ),
        words="ifnull(sum(source_size), 0)",
        room="ifnull(sum(room), 0)",
    )
    budget = min(budget_share * totals["words"], totals["room"])
    level = 0.0
    while True:
        is_capped = col("room") <= col("weight") * level
        capped_words, uncapped_weight = sources.select(
            F.sum(when(is_capped, col("room"))), F.sum(when(~is_capped, col("weight")))
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget - (capped_words or 0)) / uncapped_weight) <= level
        ):
            break
        level = next_level
    target = least(col("room").cast("double"), col("weight") * level)
    return (
        LookupTable.of(sources.select("queue", "source_size", target.alias("target"))),
        budget,
    )


def _schedule(doc_sizes: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Return each queue entry with its ``start`` word offset in virtual finish time order."""
    entries = doc_sizes.selectExpr("*", f"explode(sequence(1, {max_epochs})) AS epoch")
    entries = entries.drop("source", "source_size")
    random_key = xxhash64(lit(seed), "epoch", "doc_id", "content_hash")
    queued = sort_with_position(
        entries, "queue", "epoch", random_key, "doc_id", "row_no"
    )
    finish_times = with_running_aggregates(
        queued,
        "position",
        ["queue"],
        before={"ahead": TwoPhaseAggregate("sum", "size")},
    )
    finish_expr = "(ifnull(ahead, 0) + size) / target AS finish"
    finish_times = finish_times.selectExpr(
        "row_no", "size", "queue", "position AS place", finish_expr
    )
    merged = sort_with_position(finish_times, "finish", "queue", "place").select(
        "row_no", "size", "position"
    )
    offsets = with_running_aggregates(
        merged, "position", before={"start": TwoPhaseAggregate("sum", "size")}
    )
    return offsets.selectExpr("row_no", "size", "ifnull(start, 0) AS start")
