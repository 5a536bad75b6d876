"""Brute-force invariant checks for plans that have no single exact result.

Each check is named after its plan and takes that plan's output rows and the snapshot directory.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from postyard.schemas import BATCH_POST, STREAM_POST
from tests.comparing import run_sql, fetch_sql_rows

Rows = list[dict]


def archive_compact(rows: Rows, data_dir: str) -> None:
    columns = ["object_key", "modified_at", "body", "unique_id"]
    query = """
        SELECT object_key, modified_at, body, unique_id
        FROM {{parsed_objects}} WHERE object_key != 'posts/'"""
    assert _to_row_multiset(rows, columns) == Counter(fetch_sql_rows(data_dir, query))
    id_files = {
        (row["unique_id"], row["packed_file"])
        for row in rows
        if row["unique_id"] is not None
    }
    assert len(id_files) == len(dict(id_files))
    assert len({row["packed_file"] for row in rows}) <= 64 + len(rows) // 10_000


def batch_table_export(rows: Rows, data_dir: str) -> None:
    expected = fetch_sql_rows(
        data_dir, f"SELECT {', '.join(BATCH_POST.names)} FROM batch_posts"
    )
    assert _to_row_multiset(rows, BATCH_POST.names) == Counter(expected)
    category_dirs = {(row["category"], row["folder"]) for row in rows}
    assert (
        len(category_dirs)
        == len(dict(category_dirs))
        == len(set(dict(category_dirs).values()))
    )


def log_repartition(rows: Rows, data_dir: str) -> None:
    query = "SELECT log_offset, unique_id, msg_time, sha256(msg_value) FROM {{parsed_messages}}"
    columns = ["log_offset", "new_key", "msg_time", "value_sha256"]
    assert _to_row_multiset(rows, columns) == Counter(fetch_sql_rows(data_dir, query))
    key_partitions = {
        (row["new_key"], row["new_partition"])
        for row in rows
        if row["new_key"] is not None
    }
    assert len(key_partitions) == len(dict(key_partitions))
    offsets_by_partition = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["log_offset"]):
        offsets_by_partition[row["new_partition"]].append(row["new_offset"])
    assert sorted(offsets_by_partition) == (list(range(8)) if rows else [])
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def stream_clean_republish(rows: Rows, data_dir: str) -> None:
    cleaned = run_sql(
        data_dir, "SELECT log_offset, {{stream_fields}} FROM {{cleaned_messages}}"
    )
    expected = {post.pop("log_offset"): post for post in cleaned.to_pylist()}
    assert sorted(row["log_offset"] for row in rows) == sorted(expected)
    for row in rows:
        post = expected[row["log_offset"]]
        assert row["msg_key"] == post["unique_id"]
        assert {name: row[name] for name in STREAM_POST.names} == post
        assert json.loads(row["value_json"]) == post


def stream_closed_hours(rows: Rows, data_dir: str) -> None:
    query = """
        SELECT {{msg_hour}} AS hour_start,
               count(*) FILTER (coalesce(msg_time >= high - INTERVAL 1 HOUR, true)), count(*)
        FROM (SELECT msg_time, max(msg_time) OVER (ORDER BY log_offset) AS high FROM post_messages)
        GROUP BY hour_start
        HAVING hour_start + INTERVAL 2 HOUR <= (SELECT max(msg_time) FROM post_messages)"""
    published_counts = {row["hour_start"]: row["messages"] for row in rows}
    assert len(published_counts) == len(rows)
    for hour, on_time_count, total_count in fetch_sql_rows(data_dir, query):
        assert on_time_count <= published_counts.pop(hour, 0) <= total_count
    assert not published_counts


def packed_posts(rows: Rows, data_dir: str) -> None:
    expected = run_sql(data_dir, "FROM stream_posts").to_pylist()
    assert len(rows) == len(expected)
    deserialized = {row["unique_id"]: json.loads(row["value"]) for row in rows}
    assert deserialized == {post["unique_id"]: post for post in expected}


def approx_distinct_posts(rows: Rows, data_dir: str) -> None:
    query = """
        SELECT ['both', 'day', 'category', 'total'][grouping(msg_day, category) + 1], msg_day,
               category, count(*), count(DISTINCT unique_id)
        FROM {{cleaned_posts}} GROUP BY CUBE (msg_day, category) HAVING count(*) > 0"""
    exact = {row[:3]: row[3:] for row in fetch_sql_rows(data_dir, query)}
    assert _to_row_multiset(rows, ["level", "msg_day", "category"]) == Counter(
        exact.keys()
    )
    outlier_levels = []
    for row in rows:
        message_count, post_count = exact[row["level"], row["msg_day"], row["category"]]
        error = abs(row["posts_estimate"] - post_count)
        assert row["messages"] == message_count and error <= max(0.15 * post_count, 3)
        if error > max(0.05 * post_count, 2):
            outlier_levels.append(row["level"])
    assert "total" not in outlier_levels and len(outlier_levels) <= 0.05 * len(rows)


def approx_follower_quantiles(rows: Rows, data_dir: str) -> None:
    query = """
        SELECT category, list_sort(list(follower_count)) FROM {{cleaned_posts}}
        WHERE follower_count IS NOT NULL GROUP BY category"""
    counts = dict(fetch_sql_rows(data_dir, query))
    expected = [
        (category, percentile)
        for category in counts
        for percentile in (25, 50, 75, 90, 99)
    ]
    assert _to_row_multiset(rows, ["category", "percentile"]) == Counter(expected)
    for row in rows:
        values = counts[row["category"]]
        quantile = row["percentile"] / 100
        rank_lo = bisect_left(values, row["estimate"])
        rank_hi = bisect_right(values, row["estimate"])
        assert row["messages"] == len(values) and rank_lo < rank_hi
        assert rank_lo <= (quantile + 0.01) * len(values) and rank_hi >= (
            quantile - 0.01
        ) * len(values)


def approx_hot_ids(rows: Rows, data_dir: str) -> None:
    query = """
        SELECT msg_day, unique_id, count(*), (sum(count(*)) OVER (PARTITION BY msg_day))::BIGINT
        FROM {{cleaned_posts}} GROUP BY msg_day, unique_id"""
    exact = {row[:2]: row[2:] for row in fetch_sql_rows(data_dir, query)}
    actual = {(row["msg_day"], row["unique_id"]): row for row in rows}
    assert len(actual) == len(rows)
    assert actual.keys() >= {
        key for key, (count, day_total) in exact.items() if 100 * count >= day_total
    }
    for key, row in actual.items():
        count, day_total = exact[key]
        assert row["day_messages"] == day_total and count >= 0.008 * day_total
        assert abs(row["messages_estimate"] - count) <= 0.002 * day_total


def approx_stored_key_screen(rows: Rows, data_dir: str) -> None:
    id_counts = fetch_sql_rows(
        data_dir, "SELECT unique_id, count(*) FROM {{cleaned_posts}} GROUP BY unique_id"
    )
    stored_ids = {
        row[0] for row in fetch_sql_rows(data_dir, "SELECT unique_id FROM stream_posts")
    }
    assert _to_row_multiset(rows, ["unique_id", "messages"]) == Counter(id_counts)
    assert all(row["maybe_stored"] for row in rows if row["unique_id"] in stored_ids)
    false_positive_flags = [
        row["maybe_stored"] for row in rows if row["unique_id"] not in stored_ids
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def tag_rank(rows: Rows, data_dir: str) -> None:
    pair_counts = _count_tag_pairs(_load_tags_by_post(data_dir))
    tags = sorted({tag for pair in pair_counts for tag in pair})
    actual = sorted(rows, key=lambda row: row["tag"])
    assert [row["tag"] for row in actual] == tags
    if not tags:
        return
    tag_index = {tag: index for index, tag in enumerate(tags)}
    edges = np.array([(tag_index[a], tag_index[b]) for a, b in pair_counts])
    src, dst = np.concatenate([edges, edges[:, ::-1]]).T
    weights = np.tile(list(pair_counts.values()), 2)
    strength = np.bincount(src, weights)
    pagerank = np.full(len(tags), 1 / len(tags))
    for _ in range(150):
        pagerank = 0.15 / len(tags) + 0.85 * np.bincount(
            dst, (pagerank / strength)[src] * weights
        )
    assert [row["strength"] for row in actual] == strength.tolist()
    np.testing.assert_allclose([row["score"] for row in actual], pagerank, rtol=0.01)


def tag_communities(rows: Rows, data_dir: str) -> None:
    tags_by_post = _load_tags_by_post(data_dir)
    links = {
        pair: count
        for pair, count in _count_tag_pairs(tags_by_post).items()
        if count >= 2
    }
    assert sorted(row["tag"] for row in rows) == sorted(
        {tag for pair in links for tag in pair}
    )
    community = {row["tag"]: row["community"] for row in rows}
    internal_adjacency = defaultdict(set)
    for a, b in links:
        if community[a] == community[b]:
            internal_adjacency[a].add(b)
            internal_adjacency[b].add(a)
    members = {
        name: _find_reachable(name, internal_adjacency)
        for name in set(community.values())
    }
    assert all(name == min(tags) for name, tags in members.items())
    for row in rows:
        assert row["tag"] in members[row["community"]]
        assert row["community_size"] == len(members[row["community"]])

    category_counts = defaultdict(Counter)
    for post_id, category in fetch_sql_rows(
        data_dir, "SELECT unique_id, category FROM batch_posts"
    ):
        for tag in tags_by_post[post_id]:
            category_counts[tag][category or ""] += 1
    category_baseline = {
        tag: _sort_by_frequency(category_counts[tag])[0] for tag in community
    }
    assert compute_modularity(links, community) >= 0.8 * compute_modularity(
        links, category_baseline
    )


def related_posts(rows: Rows, data_dir: str) -> None:
    tags_by_post = {
        post_id: set(tags) for post_id, tags in _load_tags_by_post(data_dir).items()
    }
    for row in rows:
        post_tags = tags_by_post[row["unique_id"]]
        related_tags = tags_by_post[row["related_id"]]
        assert row["unique_id"] != row["related_id"]
        assert row["shared_tags"] == len(post_tags & related_tags) >= 2
        assert (
            row["similarity"]
            == len(post_tags & related_tags) / len(post_tags | related_tags)
            >= 0.5
        )
    assert len(_to_row_multiset(rows, ["unique_id", "related_id"])) == len(rows)
    query = """
        WITH uses AS (SELECT *, count(*) OVER (PARTITION BY unique_id) AS size FROM {{batch_tags}})
        SELECT unique_id, least(count(*), 5)
        FROM (SELECT a.unique_id FROM uses a JOIN uses b USING (tag)
              WHERE a.unique_id != b.unique_id GROUP BY a.unique_id, b.unique_id, a.size, b.size
              HAVING count(*) >= 2 AND 3 * count(*) >= a.size + b.size)
        GROUP BY unique_id"""
    expected_counts = Counter(dict(fetch_sql_rows(data_dir, query)))
    missing_counts = expected_counts - Counter(row["unique_id"] for row in rows)
    # Posts with at most four tags can only match short tag lists, where the search is exact.
    assert all(len(tags_by_post[post_id]) > 4 for post_id in missing_counts)
    assert missing_counts.total() <= 0.05 * expected_counts.total()


def tag_suggestions(rows: Rows, data_dir: str) -> None:
    train = _load_tags_by_post(data_dir)
    test_ids = fetch_sql_rows(
        data_dir, "SELECT unique_id FROM batch_posts WHERE index_var % 5 = 0"
    )
    held_out = {
        post_id: train[post_id].pop()
        for (post_id,) in test_ids
        if len(train[post_id]) >= 3
    }
    counts = Counter(tag for tags in train.values() for tag in tags)
    popular = _sort_by_frequency(counts)
    suggested = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["position"]):
        suggested[row["unique_id"]].append(row["suggested_tag"])
        assert row["position"] == len(suggested[row["unique_id"]])
        assert row["suggested_tag"] in counts
    for post_id, tags in train.items():
        expected_count = min(5, len(counts) - len(tags))
        assert (
            len(suggested[post_id])
            == len(set(suggested[post_id]) - set(tags))
            == expected_count
        )

    def suggest_popular(post_id: str) -> list[str]:
        return [
            tag
            for tag in popular[: len(train[post_id]) + 5]
            if tag not in train[post_id]
        ][:5]

    if len(held_out) >= 150:
        hits = sum(tag in suggested[post_id] for post_id, tag in held_out.items())
        assert hits >= 1.5 * sum(
            tag in suggest_popular(post_id) for post_id, tag in held_out.items()
        )


def category_classifier(rows: Rows, data_dir: str) -> None:
    query = """
        SELECT unique_id, category,
               CASE WHEN coalesce(category, '') = '' THEN 'unlabelled'
                    WHEN index_var % 5 = 0 THEN 'test' ELSE 'train' END
        FROM batch_posts"""
    assert _to_row_multiset(rows, ["unique_id", "category", "role"]) == Counter(
        fetch_sql_rows(data_dir, query)
    )
    train_counts = Counter(row["category"] for row in rows if row["role"] == "train")
    assert {row["predicted_category"] for row in rows} <= (
        train_counts.keys() or {None}
    )
    if train_counts.total() >= 500:
        test = [row for row in rows if row["role"] == "test"]
        majority_class = _sort_by_frequency(train_counts)[0]
        accuracy = np.mean(
            [row["category"] == row["predicted_category"] for row in test]
        )
        baseline = np.mean([row["category"] == majority_class for row in test])
        assert accuracy >= baseline + (0.5 if train_counts.total() >= 5000 else 0.25)


def follower_count_estimate(rows: Rows, data_dir: str) -> None:
    query = """
        SELECT unique_id,
               CASE WHEN coalesce(follower_count, -1) < 0 THEN 'unknown'
                    WHEN index_var % 5 = 0 THEN 'test' ELSE 'train' END
        FROM batch_posts"""
    assert _to_row_multiset(rows, ["unique_id", "role"]) == Counter(
        fetch_sql_rows(data_dir, query)
    )
    followers = dict(
        fetch_sql_rows(data_dir, "SELECT unique_id, follower_count FROM batch_posts")
    )
    train = [row["actual_log"] for row in rows if row["role"] == "train"]
    for row in rows:
        if row["role"] == "unknown":
            assert row["actual_log"] is None
        else:
            assert math.isclose(
                row["actual_log"], math.log10(1 + followers[row["unique_id"]])
            )
        assert (
            math.isfinite(row["predicted_log"])
            if train
            else row["predicted_log"] is None
        )
    if len(train) >= 500:
        test = [
            (row["actual_log"], row["predicted_log"])
            for row in rows
            if row["role"] == "test"
        ]
        actual, predicted = np.array(test).T
        assert np.corrcoef(actual, predicted)[0, 1] > 0
        if len(train) >= 5000:
            baseline_mae = np.abs(actual - np.mean(train)).mean()
            assert np.abs(actual - predicted).mean() <= 0.96 * baseline_mae


def post_topics(rows: Rows, data_dir: str) -> None:
    topics = sorted(row["topic"] for row in rows if row["kind"] == "topic")
    posts = [row for row in rows if row["kind"] == "post"]
    assert topics == list(range(len(rows) - len(posts)))
    assert sorted(row["unique_id"] for row in posts) == sorted(
        _load_tags_by_post(data_dir)
    )
    for row in posts:
        weights = row["topic_mix"]
        assert (
            len(weights) == len(topics)
            and min(weights) >= 0
            and math.isclose(sum(weights), 1)
        )
        assert max(weights) == (
            min(weights) if row["topic"] is None else weights[row["topic"]]
        )


def compute_modularity(
    links: dict[tuple[str, str], int], community: dict[str, str]
) -> float:
    """Compute the weighted modularity of a community assignment at resolution 1."""
    total_weight = sum(links.values()) or 1
    volumes = Counter()
    for pair, weight in links.items():
        for tag in pair:
            volumes[community[tag]] += weight
    internal_weight = sum(
        weight for (a, b), weight in links.items() if community[a] == community[b]
    )
    return internal_weight / total_weight - sum(
        (volume / 2 / total_weight) ** 2 for volume in volumes.values()
    )


def _to_row_multiset(rows: Rows, columns: list[str]) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in rows)


def _sort_by_frequency(counts: Counter) -> list[str]:
    return sorted(counts, key=lambda name: (-counts[name], name))


def _load_tags_by_post(data_dir: str) -> dict[str, list[str]]:
    return {
        post_id: [tag for tag in dict.fromkeys((tag_list or "").split(",")) if tag]
        for post_id, tag_list in fetch_sql_rows(
            data_dir, "SELECT unique_id, tag_list FROM batch_posts"
        )
    }


def _count_tag_pairs(tags_by_post: dict[str, list[str]]) -> Counter:
    return Counter(
        pair for tags in tags_by_post.values() for pair in combinations(sorted(tags), 2)
    )


def _find_reachable(start: str, adjacency: dict[str, set[str]]) -> set[str]:
    visited, frontier = set(), {start}
    while frontier:
        visited |= frontier
        frontier = {
            neighbour for node in frontier for neighbour in adjacency[node]
        } - visited
    return visited
