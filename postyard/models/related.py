"""Find related posts with a set similarity join: signature blocking, then exact verification.

Two posts are related if they share at least two tags and have a Jaccard similarity of at least
0.5. For lists of ``a`` and ``b`` tags, that requires an overlap of at least ``(a + b) / 3``.

Short lists use a prefix filter (Xiao et al., 2008), which has no false negatives. Tags are ordered
globally, rarest first, and two posts match on the first two tags they share. A signature's
``room`` in a list is the maximum possible overlap from that position on, and signatures are only
generated where that bound is high enough. Frequent tags sort last, so they are in few signatures.

Long lists share two tags by chance too often. As in MinHash, their signatures are the first three
tags under each of several random permutations. Recall is 95% for pairs at the similarity
threshold, and close to 100% for more similar pairs.

Posts with the same signature are divided into small buckets and compared within each bucket. This
fully covers signatures that fit in one bucket, and finds enough matches for nearly every post in a
large group of similar posts. Only posts that still lack matches search the whole signature group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from postyard.operators.keys import top_per_group
from postyard.operators.skew import LookupTable, get_salt_count
from postyard.operators.tag_sets import count_tags, extract_post_tags
from postyard.session import write_with_metrics, write_scratch_table

# Pairs with a list longer than this use random signatures. Related lists then share at least 5 of
# their 10 or more tags, so each signature collides with a probability of at least 1/12.
_MAX_SHORT_LIST_SIZE = 8
_NUM_PERMUTATIONS = 36

# Signatures with more posts than this are salted across tasks.
_POSTS_PER_SPLIT = 1_000

# Target number of posts per task, small enough to sort their signatures in memory.
_POSTS_PER_TASK = 20_000

_PAIR_SIGNATURES_SQL = """
    flatten(transform(slice(ranked, 1, size(ranked) - needed + 2), (second, j) ->
      transform(slice(ranked, 1, j), first -> named_struct(
        'signature', xxhash64(first, second), 'room', size(ranked) - j + 1, 'is_pair', true))))"""
_RANDOM_SIGNATURES_SQL = f"""
    transform(sequence(1, {_NUM_PERMUTATIONS}), seed -> named_struct(
      'signature', xxhash64(slice(sort_array(transform(hashes, tag -> xxhash64(seed, tag))), 1, 3)),
      'room', 0, 'is_pair', false))"""

# Each tag sets one of 64 bits, so the masks' Hamming distance is a lower bound on differing tags.
_CANDIDATE_PAIR_FILTER = """
    post.unique_id != other.unique_id
    AND 3 * bit_count(post.mask ^ other.mask) <= post.size + other.size"""


def find_related(posts: DataFrame, count: int = 5) -> DataFrame:
    """Return ``(unique_id, related_id, shared_tags, similarity)`` for ``count`` matches per post.

    If a post has fewer matches, all of them are returned.
    """
    ranked, metrics = write_with_metrics(
        _with_ranked_tags(extract_post_tags(posts)), posts="count(*)"
    )
    parallelism = posts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, metrics["posts"] // _POSTS_PER_TASK)
    buckets = _group_into_buckets(
        _build_signatures(ranked).repartition(num_partitions, "signature", "split"),
        count,
    )
    is_full_sql = f"max(position) OVER (PARTITION BY unique_id) = {count} AS is_full"
    matches = _select_top_matches(_verified(_find_bucket_candidates(buckets)), count)
    matches = write_scratch_table(matches.selectExpr("*", is_full_sql))
    complete_ids = LookupTable.of(
        matches.where(f"position = {count}").select("unique_id")
    ).hinted()
    fallback_matches = _verified(
        _find_fallback_candidates(buckets, complete_ids, num_partitions)
    )
    merged = _select_top_matches(
        matches.where("NOT is_full")
        .select(fallback_matches.columns)
        .union(fallback_matches),
        count,
    )
    return (
        matches.where("is_full")
        .select(fallback_matches.columns)
        .union(merged.drop("position"))
    )


def _with_ranked_tags(post_tags: DataFrame) -> DataFrame:
    """Return each post's tag count (``size``) and shared tag IDs, rarest first (``ranked``)."""
    tag_counts = count_tags(post_tags, min_posts=2)
    indexed_tags = tag_counts.selectExpr("*", "monotonically_increasing_id() AS no")
    exploded_tags = post_tags.selectExpr(
        "unique_id", "size(tags) AS size", "explode(tags) AS tag"
    )
    return (
        LookupTable.of(indexed_tags)
        .join_to(exploded_tags, ["tag"], spread_by=["unique_id"])
        .groupBy("unique_id", "size")
        .agg(
            expr("sort_array(collect_list(struct(posts, tag, no))).no AS ranked"),
            expr("collect_list(xxhash64(tag)) AS hashes"),
            expr("bit_or(shiftleft(1L, hash(tag) & 63)) AS mask"),
        )
        .selectExpr("*", "greatest(2, int(ceil(size / 2))) AS needed")
        .where("size(ranked) >= needed")
    )


def _build_signatures(ranked_posts: DataFrame) -> DataFrame:
    """Return one row per post and signature, with a salt in ``split`` for skewed signatures."""
    # Short lists over half the size limit can match long lists, so they need both signature types.
    signatures_sql = f"""
        concat(if(size <= {_MAX_SHORT_LIST_SIZE}, {_PAIR_SIGNATURES_SQL}, array()),
               if(2 * size > {_MAX_SHORT_LIST_SIZE}, {_RANDOM_SIGNATURES_SQL}, array()))"""
    signatures = ranked_posts.selectExpr(
        "struct(size, mask, ranked, unique_id) AS post", f"inline({signatures_sql})"
    )
    splits_sql = f"least(count div {_POSTS_PER_SPLIT} + 1, {get_salt_count(signatures)}) AS splits"
    hot_keys = (
        signatures.groupBy("signature")
        .count()
        .selectExpr("signature", splits_sql)
        .where("splits > 1")
    )
    return (
        LookupTable.of(hot_keys)
        .join_to(signatures, ["signature"], spread_by=["post"], how="left")
        .selectExpr(
            "* EXCEPT (splits)", "pmod(xxhash64(post.unique_id), splits) AS split"
        )
    )


def _group_into_buckets(signatures: DataFrame, count: int) -> DataFrame:
    """Return one row per bucket, with its members in ``seats``.

    ``is_crowded`` marks signatures that may span several buckets. Posts with identical tag lists
    sort together and are interchangeable as matches, so only the first ``count + 1`` are marked
    ``is_offered``.
    """
    bucket_size = 2 * (count + 1)
    window = "PARTITION BY signature, split ORDER BY post.size, post.mask, post.ranked"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return write_scratch_table(
        signatures.selectExpr(
            "*",
            f"row_number() OVER ({window}) - 1 AS seat",
            f"row_number() OVER ({window}) - rank() OVER ({window}) <= {count} AS is_offered",
            f"count(*) OVER ({window} {unbounded_frame}) AS posts",
        )
        .where("posts > 1 OR split IS NOT NULL")
        .groupBy("signature", "split", expr(f"seat div {bucket_size} AS circle"))
        .agg(
            expr("collect_list(struct(post, room, is_pair, is_offered)) AS seats"),
            expr(f"any(posts > {bucket_size} OR split IS NOT NULL) AS is_crowded"),
        )
    )


def _find_bucket_candidates(buckets: DataFrame) -> DataFrame:
    members = buckets.selectExpr("seats", "explode(seats.post) AS post")
    return members.selectExpr("post", "explode(seats.post) AS other")


def _find_fallback_candidates(
    buckets: DataFrame, complete_ids: DataFrame, num_partitions: int
) -> DataFrame:
    """Pair each ``post`` with too few matches with every viable ``other`` in its signature groups.

    Unsalted groups are bounded in size, so each is shuffled once and joined within a single task.
    """
    members = buckets.where("is_crowded").selectExpr(
        "signature", "split", "inline(seats)"
    )
    candidates = members.where("is_offered")
    unsalted, salted = (
        members.where(predicate).join(
            complete_ids, expr("post.unique_id = unique_id"), "left_anti"
        )
        for predicate in ("split IS NULL", "split IS NOT NULL")
    )
    left = unsalted.select("signature", "post", "room", "is_pair").repartition(
        num_partitions, "signature"
    )
    right = candidates.where("split IS NULL").selectExpr(
        "signature", "post AS other", "room AS other_room"
    )
    return (
        left.join(
            right.repartition(num_partitions, "signature").hint("merge"), "signature"
        )
        .where("NOT is_pair OR post.size + other.size <= 3 * least(room, other_room)")
        .select("post", "other")
        .union(
            _find_skewed_group_candidates(salted, candidates.where("split IS NOT NULL"))
        )
    )


def _find_skewed_group_candidates(
    query_posts: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return ``(post, other)`` candidates from groups too large for an all-pairs comparison.

    Both sides generate secondary join keys. Pair signatures use the combinations of list sizes that
    the overlap bound allows. Random signatures use a list's rarest tags, at least one of which
    related posts must share. A group that shares only a few frequent tags thus produces no pairs.
    """
    min_overlap = "greatest(2, int(ceil(post.size / 2)))"
    match_sizes = (
        f"sequence({min_overlap}, least(3 * room - post.size, {_MAX_SHORT_LIST_SIZE}))"
    )
    prefix_tags = f"slice(post.ranked, 1, size(post.ranked) - {min_overlap} + 1)"

    def build_join_keys(sizes_sql: str) -> str:
        size_keys = f"transform({match_sizes}, partner -> xxhash64({sizes_sql}))"
        return f"explode(if(is_pair, {size_keys}, {prefix_tags})) AS point"

    query_keys = query_posts.selectExpr(
        "signature", "post", build_join_keys("post.size, partner")
    )
    candidate_keys = candidates.selectExpr(
        "signature", "split", "post AS other", build_join_keys("partner, post.size")
    )
    joined = LookupTable.of(query_keys).join_to(
        candidate_keys, ["signature", "point"], ["split"]
    )
    return joined.select("post", "other")


def _verified(candidates: DataFrame) -> DataFrame:
    return (
        candidates.where(_CANDIDATE_PAIR_FILTER)
        .selectExpr(
            "*", "size(array_intersect(post.ranked, other.ranked)) AS shared_tags"
        )
        .where("3 * shared_tags >= greatest(6, post.size + other.size)")
        .selectExpr(
            "post.unique_id",
            "other.unique_id AS related_id",
            "shared_tags",
            "shared_tags / (post.size + other.size - shared_tags) AS similarity",
        )
    )


def _select_top_matches(pairs: DataFrame, count: int) -> DataFrame:
    return top_per_group(
        pairs.distinct(), ["unique_id"], "similarity DESC, related_id", count
    )
