"""Block-partitioned scoring that sums a model's weights over each post's terms.

A join would produce a row for every post, term and weight. Instead, posts are hash-partitioned into
blocks. Each block receives one copy of the weights for the terms it uses and emits only its results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postyard.workers import lean_memory, ship_package

# Approximate number of terms and weights per block, and of weights summed per batch.
_VALUES_PER_BLOCK = 1_500_000
_WEIGHTS_PER_STEP = 100_000

# Blocks are hash-partitioned, so extra partitions make it less likely that two share a task.
_TASKS_PER_BLOCK = 2


class ScoringBatch(NamedTuple):
    """The weights for a range of posts, as batch-relative post indices and model entry indices."""

    posts: range
    post: np.ndarray
    entry: np.ndarray


class Block:
    """A block of posts and the model rows they use. An entry is one term's weight for one target.

    ``targets`` is sorted, and ``target`` holds each entry's index into it. For each occurrence of
    an in-vocabulary term, ``use_post`` is its row index in ``posts`` and ``use_term`` is its row
    index in ``model``.
    """

    def __init__(self, posts: pa.Table, model: pa.Table) -> None:
        self.posts = posts.combine_chunks()
        self.model = model.combine_chunks()
        targets = pc.list_flatten(self.model["targets"])
        self.targets = pc.unique(targets).sort()
        self.target = pc.index_in(targets, self.targets).to_numpy()
        self.entry_counts = pc.list_value_length(self.model["targets"]).to_numpy()
        term_idx = pc.index_in(pc.list_flatten(self.posts["terms"]), self.model["term"])
        term_idx = term_idx.fill_null(-1).to_numpy().astype(np.int64)
        self.use_term = term_idx[term_idx >= 0]
        self.use_post = pc.list_parent_indices(self.posts["terms"]).to_numpy()[
            term_idx >= 0
        ]

    def entries(self, column: str) -> np.ndarray:
        """Flatten an array column of the model into one value per entry."""
        return pc.list_flatten(self.model[column]).to_numpy()

    def per_post(self, term_values: np.ndarray) -> np.ndarray:
        """Sum ``term_values`` over each post's in-vocabulary terms."""
        return np.bincount(
            self.use_post, term_values[self.use_term], self.posts.num_rows
        )

    def steps(self) -> Iterator[ScoringBatch]:
        """Yield the weights for all posts in batches, never splitting a post across batches."""
        offsets = np.cumsum(self.entry_counts) - self.entry_counts
        batch_ids = (np.cumsum(self.per_post(self.entry_counts)) // _WEIGHTS_PER_STEP)[
            self.use_post
        ]
        boundaries = np.flatnonzero(np.diff(batch_ids)) + 1
        for post_idx, term_idx in zip(
            np.split(self.use_post, boundaries), np.split(self.use_term, boundaries)
        ):
            if len(post_idx):
                counts = self.entry_counts[term_idx]
                relative_idx = np.repeat(post_idx - post_idx[0], counts)
                yield ScoringBatch(
                    range(post_idx[0], post_idx[-1] + 1),
                    relative_idx,
                    ranges(offsets[term_idx], counts),
                )

    def sums(self, batch: ScoringBatch, *weights: np.ndarray) -> tuple[np.ndarray, ...]:
        """Group a batch by (post, target) and return the sorted keys and each weight's sums."""
        num_targets = len(self.targets)
        group_idx = batch.post * num_targets + self.target[batch.entry]
        # When posts match most targets, accumulating into a dense array is faster than sorting.
        if len(batch.posts) * num_targets <= 2 * len(group_idx):
            keys = selection = np.flatnonzero(np.bincount(group_idx))
        else:
            (keys, group_idx), selection = np.unique(
                group_idx, return_inverse=True
            ), slice(None)
        sums = [
            np.bincount(group_idx, weight[batch.entry])[selection] for weight in weights
        ]
        post_idx = keys // num_targets
        return post_idx + batch.posts.start, keys - post_idx * num_targets, *sums


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def score_in_blocks(
    posts: DataFrame,
    model: DataFrame,
    score_fn: Callable[[Block], Iterator[list]],
    schema: str,
) -> DataFrame:
    """Apply ``score_fn``, which yields lists of columns, to each block and combine the results.

    ``posts`` has one ``(unique_id, terms)`` row per post. ``model`` has one row per ``term``,
    with a ``targets`` array and any additional columns. Both inputs are read more than once.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def score_block(block_posts: pa.Table, block_model: pa.Table) -> pa.Table:
        with lean_memory():
            block = Block(block_posts, block_model)
            tables = [
                pa.table(columns, schema=arrow_schema) for columns in score_fn(block)
            ]
            return pa.concat_tables(
                [arrow_schema.empty_table(), *tables]
            ).combine_chunks()

    num_blocks = _choose_block_count(posts, model)
    block_expr = f"pmod(xxhash64(unique_id), {num_blocks}) AS block"
    block_terms = posts.selectExpr(block_expr, "explode(terms) AS term").distinct()
    grouped = [
        df.repartition(_TASKS_PER_BLOCK * num_blocks, "block").groupBy("block")
        for df in (
            posts.selectExpr("*", block_expr),
            block_terms.join(model.hint("merge"), "term"),
        )
    ]
    ship_package(posts.sparkSession)
    return grouped[0].cogroup(grouped[1]).applyInArrow(score_block, schema)


def _choose_block_count(posts: DataFrame, model: DataFrame) -> int:
    """Choose the fewest blocks that use all cores and are estimated to fit the block size limit."""
    candidates = [
        posts.sparkSession.sparkContext.defaultParallelism * 2**n for n in range(16)
    ]
    term_counts = posts.selectExpr("explode(terms) AS term").groupBy("term").count()
    target_counts = model.selectExpr("term", "size(targets) AS size").hint("merge")
    size_exprs = [
        f"sum(count / {n} + ifnull(size, 0) * least(1, count / {n}))"
        for n in candidates
    ]
    estimated_sizes = (
        term_counts.join(target_counts, "term", "left").selectExpr(*size_exprs).first()
    )
    within_limit = (
        n
        for n, size in zip(candidates, estimated_sizes)
        if (size or 0) <= _VALUES_PER_BLOCK
    )
    return next(within_limit, candidates[-1])
