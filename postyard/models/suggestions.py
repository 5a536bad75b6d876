"""Suggest additional tags for a post using pairwise association rules."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from postyard.functions.cleaning import distinct_tags
from postyard.models.blocks import Block, ranges, score_in_blocks
from postyard.models.features import IS_HELD_OUT
from postyard.operators.keys import top_per_group
from postyard.operators.skew import LookupTable
from postyard.operators.tag_sets import find_frequent_pairs, count_tags
from postyard.session import write_scratch_table

# Pairs seen only once are too noisy. Damping adds a pseudocount to lower rare tags' confidence.
_MIN_COOCCURRENCES = 2
_DAMPING_POSTS = 5

_MIN_TAGS_FOR_HOLDOUT = 3

# Number of top rules per tag to try in each pass. Affects performance only, not the result.
_DEPTHS = (32, 512)

_CANDIDATE_SCHEMA = (
    "unique_id string, companion string, confidence long, terms array<string>"
)


def drop_held_out_tags(batch_posts: DataFrame) -> DataFrame:
    """Return ``(unique_id, tags)``, withholding the last tag of held-out posts for evaluation."""
    holdout_sql = f"{IS_HELD_OUT} AND size(tags) >= {_MIN_TAGS_FOR_HOLDOUT}"
    return batch_posts.withColumn("tags", distinct_tags("tag_list")).selectExpr(
        "unique_id", f"if({holdout_sql}, slice(tags, 1, size(tags) - 1), tags) AS tags"
    )


def suggest_tags(post_tags: DataFrame, count: int = 5) -> DataFrame:
    """Suggest ``count`` new tags for each ``(unique_id, tags)`` row, best first.

    Rules come from tags that co-occur in a list. A suggestion's score is the summed confidence of
    all rules leading to it from the post's existing tags. Tags without such a rule follow by
    popularity, so a post gets fewer than ``count`` only if no tags remain. Rule mining is quadratic
    in the length of a tag list.

    Each tag's top rules bound the contribution of its other rules (Fagin et al., 2001). This prunes
    most posts to a few candidates, whose remaining rules are then looked up. Posts that the bounds
    cannot resolve are scored against all rules. Both paths give the same result.
    """
    tags = LookupTable.of(count_tags(post_tags))
    rules = LookupTable.of(_build_association_rules(post_tags, tags))
    terms = expr("flatten(collect_list(tags)) AS terms")
    unresolved = write_scratch_table(post_tags.groupBy("unique_id").agg(terms))
    candidate_dfs = []
    for depth in _DEPTHS:
        top_rules = _select_top_rules(rules.rows, depth)
        score_fn = partial(_generate_candidates, count)
        scored = write_scratch_table(
            score_in_blocks(unresolved, top_rules, score_fn, _CANDIDATE_SCHEMA)
        )
        candidate_dfs.append(scored.where("companion IS NOT NULL"))
        unresolved = scored.where("companion IS NULL").select("unique_id", "terms")
    ranked = _rank_candidates(
        reduce(DataFrame.union, candidate_dfs), rules, count
    ).unionByName(
        _rank_with_all_rules(unresolved.toDF("unique_id", "tags"), tags, rules, count),
        allowMissingColumns=True,
    )
    return ranked.selectExpr("unique_id", "position", "tag AS suggested_tag")


def _select_top_rules(rules: DataFrame, depth: int) -> DataFrame:
    """Return each tag's top ``depth`` rules and an upper ``bound`` on the others' confidence."""
    return write_scratch_table(
        top_per_group(rules, ["tag"], "confidence DESC, companion", depth + 1)
        .groupBy("tag")
        .agg(
            expr(
                f"collect_list(if(position > {depth}, NULL, (companion, confidence))) AS kept"
            ),
            expr(f"max(if(position > {depth}, confidence, 0)) AS bound"),
        )
        .selectExpr(
            "tag AS term", "kept.companion AS targets", "kept.confidence", "bound"
        )
    )


def _generate_candidates(count: int, block: Block) -> Iterator[list]:
    """Yield the tags that could rank in a post's top ``count``, with their partial scores.

    ``terms`` lists the post's tags whose pruned rules may still add to the score. An unresolved
    post instead yields one row with a null companion and all its tags.
    """
    posts = block.posts
    num_targets = len(block.targets)
    confidence = block.entries("confidence")
    bound = block.model["bound"].to_numpy()
    entry_term = np.repeat(np.arange(len(bound)), block.entry_counts)
    above_bound = confidence - bound[entry_term]
    unseen_bound = block.per_post(bound)
    existing = (
        pc.index_in(pc.list_flatten(posts["terms"]), block.targets)
        .fill_null(-1)
        .to_numpy()
    )
    existing = np.sort(
        (pc.list_parent_indices(posts["terms"]).to_numpy() * num_targets + existing)[
            existing >= 0
        ]
    )
    rule_keys = np.sort(entry_term * num_targets + block.target)
    is_pruned = bound[block.use_term] > 0
    pruned_post = block.use_post[is_pruned]
    pruned_term = block.use_term[is_pruned]

    # Score that ``count`` tags are guaranteed to reach, set only if it exceeds all unseen tags.
    threshold = np.full(posts.num_rows, np.inf)
    for step in block.steps():
        post_idx, target_idx, lower_bound, gain = block.sums(
            step, confidence, above_bound
        )
        eligible = np.flatnonzero(lower_bound > unseen_bound[post_idx])
        eligible = eligible[
            ~_isin_sorted(
                existing, post_idx[eligible] * num_targets + target_idx[eligible]
            )
        ]
        eligible = eligible[np.lexsort((-lower_bound[eligible], post_idx[eligible]))]
        kth_idx = eligible[
            np.arange(len(eligible))
            - np.searchsorted(post_idx[eligible], post_idx[eligible])
            == count - 1
        ]
        threshold[post_idx[kth_idx]] = lower_bound[kth_idx]

        candidates = np.flatnonzero(
            unseen_bound[post_idx] + gain >= threshold[post_idx]
        )
        candidates = candidates[
            ~_isin_sorted(
                existing, post_idx[candidates] * num_targets + target_idx[candidates]
            )
        ]
        post_idx = post_idx[candidates]
        target_idx = target_idx[candidates]
        lower_bound = lower_bound[candidates].astype(np.int64)
        starts = np.searchsorted(pruned_post, post_idx)
        ends = np.searchsorted(pruned_post, post_idx, "right")
        row_idx = np.repeat(np.arange(len(post_idx)), ends - starts)
        term_idx = pruned_term[ranges(starts, ends - starts)]
        needs_lookup = ~_isin_sorted(
            rule_keys, term_idx * num_targets + target_idx[row_idx]
        )
        offsets = np.searchsorted(row_idx[needs_lookup], np.arange(len(post_idx) + 1))
        term_names = block.model["term"].take(term_idx[needs_lookup]).combine_chunks()
        terms = pa.ListArray.from_arrays(offsets, term_names)
        yield [
            posts["unique_id"].take(post_idx),
            block.targets.take(target_idx),
            lower_bound,
            terms,
        ]

    unresolved = posts.filter(np.isinf(threshold))
    nulls = pa.nulls(unresolved.num_rows)
    yield [unresolved["unique_id"], nulls, nulls, unresolved["terms"]]


def _isin_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    return sorted_keys.take(np.searchsorted(sorted_keys, values), mode="clip") == values


def _rank_candidates(
    candidates: DataFrame, rules: LookupTable, count: int
) -> DataFrame:
    lookup_keys = candidates.selectExpr(
        "unique_id", "companion", "explode(terms) AS tag"
    )
    remaining_rules = rules.join_to(
        lookup_keys, ["tag", "companion"], spread_by=["unique_id"]
    )
    scores = (
        candidates.drop("terms")
        .unionByName(remaining_rules.drop("tag"))
        .repartition("unique_id")
        .groupBy("unique_id", col("companion").alias("tag"))
        .agg(expr("sum(confidence) AS score"))
    )
    return top_per_group(scores, ["unique_id"], "score DESC, tag", count)


def _rank_with_all_rules(
    post_tags: DataFrame, tags: LookupTable, rules: LookupTable, count: int
) -> DataFrame:
    # The rule join has a high fan-out, so set the partition count explicitly, not by input size.
    num_partitions = int(
        post_tags.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    posts = post_tags.repartition(num_partitions, "unique_id")
    existing_tags = posts.selectExpr("unique_id", "explode(tags) AS tag")
    rule_matches = rules.join_to(existing_tags, ["tag"], spread_by=["unique_id"])

    # For a post with n tags, the n + count most popular tags include at least count new ones.
    ranks = posts.selectExpr(
        "unique_id", f"explode(sequence(1, size(tags) + {count})) AS place"
    )
    (max_tags,) = post_tags.selectExpr("ifnull(max(size(tags)), 0)").first()
    popular_tags = _get_most_popular_tags(tags, max_tags + count).join_to(
        ranks, ["place"], ["unique_id"]
    )

    candidates = (
        rule_matches.selectExpr("unique_id", "companion AS tag", "confidence")
        .unionByName(popular_tags, allowMissingColumns=True)
        .unionByName(
            existing_tags.selectExpr("*", "true AS is_own"), allowMissingColumns=True
        )
        .groupBy("unique_id", "tag")
        .agg(
            *map(
                expr,
                ["sum(confidence) score", "min(place) place", "any(is_own) is_own"],
            )
        )
        .where("is_own IS NULL")
    )
    order_by = "score DESC, if(score IS NULL, place, 0), tag"
    return top_per_group(candidates, ["unique_id"], order_by, count)


def _build_association_rules(post_tags: DataFrame, tags: LookupTable) -> DataFrame:
    """Return ``(tag, companion, confidence)`` association rules.

    Confidence is stored as an integer scaled by 1e9 so that sums are order-independent.
    """
    pairs = find_frequent_pairs(
        post_tags, tags.where(f"posts >= {_MIN_COOCCURRENCES}"), _MIN_COOCCURRENCES
    )
    directed_pairs = pairs.selectExpr(
        "stack(2, tag_a, tag_b, tag_b, tag_a) AS (tag, companion)", "together"
    )
    confidence_sql = (
        f"bigint(1e9 * together / (posts + {_DAMPING_POSTS})) AS confidence"
    )
    pairs_with_counts = tags.join_to(directed_pairs, ["tag"], spread_by=["companion"])
    return pairs_with_counts.selectExpr("tag", "companion", confidence_sql)


def _get_most_popular_tags(tags: LookupTable, limit: int) -> LookupTable:
    top_tags = tags.rows.orderBy(desc("posts"), "tag").limit(limit)
    rank_sql = "row_number() OVER (ORDER BY posts DESC, tag) AS place"
    return tags.bounding(top_tags.selectExpr(rank_sql, "tag"))
