"""Tests for model accuracy on held-out posts and correctness on inputs with known results."""

from __future__ import annotations

import random

import pytest

from postyard.models import related
from postyard.models.communities import find_communities
from postyard.models.predictions import predict_categories, predict_followers
from postyard.models.suggestions import suggest_tags, drop_held_out_tags
from postyard.models.topics import fit_topics
from postyard.plans.catalog import discover_plans
from postyard.sources.snapshot import TABLES, load
from tests import guarantees
from tests.comparing import values
from tests.samples import make_df, write_snapshot


def run_and_check_plan(spark, name: str, data_dir: str) -> list[dict]:
    rows = discover_plans()[name](spark, data_dir).toArrow().to_pylist()
    getattr(guarantees, name)(rows, data_dir)
    return rows


def make_tagged_posts(tag_lists: list[list[str]]) -> list[dict]:
    return [
        {"unique_id": f"p{n}", "tag_list": ",".join(tags)}
        for n, tags in enumerate(tag_lists)
    ]


def make_posts_df(spark, rows: list[dict]):
    return make_df(spark, rows, TABLES["batch_posts"])


@pytest.mark.parametrize(
    ("name", "snapshot"),
    [
        ("category_classifier", "sf0.01"),
        ("category_classifier", "sf0.1"),
        ("follower_count_estimate", "sf0.1"),
        ("tag_suggestions", "sf0.01"),
        ("tag_communities", "sf0.01"),
    ],
)
def test_accuracy_on_larger_snapshot(spark, data_root, name, snapshot):
    run_and_check_plan(spark, name, str(data_root / snapshot))


@pytest.mark.parametrize(
    ("predict", "column", "other_value", "prediction"),
    [
        (predict_categories, "category", "'tea'", "predicted_category"),
        (predict_followers, "follower_count", "7", "predicted_log"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, odd_snapshot, predict, column, other_value, prediction
):
    posts_df = load(spark, odd_snapshot, "batch_posts")
    modified_df = posts_df.selectExpr(
        f"* EXCEPT ({column})",
        f"if(index_var % 5 = 0, {other_value}, {column}) AS {column}",
    )
    before, after = (
        values(predict(df), "unique_id", prediction) for df in (posts_df, modified_df)
    )
    assert before == after


def mixed_lists() -> list[list[str]]:
    rng = random.Random(6)
    tags = [f"t{n:02}" for n in range(40)]
    tag_lists = [rng.sample(tags, rng.choice([0, 1, 3, 6])) for _ in range(400)]
    return [*tag_lists, tags[:38], ["alone"]]


def lists_with_many_companions() -> list[list[str]]:
    """Build tag lists where "shared" is the top suggestion for "a" and "b" combined.

    For either tag alone, it ranks last of the 61 co-occurring candidates.
    """
    strong_pairs = [[tag, f"{tag}{n}"] for tag in "ab" for n in range(60)]
    return [*strong_pairs * 3, *[["a", "shared"], ["b", "shared"]] * 2, ["a", "b"]]


def lists_with_distant_companions() -> list[list[str]]:
    """Build tag lists where 100 tags separate "first" from its top co-occurring tag."""
    long_lists = [
        ["first", *[f"t{n}-{post_idx // 2}" for n in range(100)], "last"]
        for post_idx in range(4)
    ]
    return [*long_lists, ["first"], ["last"]]


@pytest.mark.parametrize(
    ("make_lists", "broadcast"),
    [
        (mixed_lists, True),
        (lists_with_many_companions, True),
        (lists_with_distant_companions, True),
        (lists_with_distant_companions, False),
    ],
)
def test_suggestions_match_brute_force_scoring(spark, request, make_lists, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    tag_lists = make_lists()
    posts_by_tag = {
        tag: {n for n, post_tags in enumerate(tag_lists) if tag in post_tags}
        for tag in set().union(*tag_lists)
    }

    def sort_key(post_tags: list[str], tag: str) -> tuple:
        rule_counts = [
            (len(posts_by_tag[source] & posts_by_tag[tag]), len(posts_by_tag[source]))
            for source in post_tags
        ]
        score = sum(
            int(1e9 * pair_count / (source_count + 5))
            for pair_count, source_count in rule_counts
            if pair_count >= 2
        )
        return -score, 0 if score else -len(posts_by_tag[tag]), tag

    expected = [
        (f"p{n}", position, candidate[-1])
        for n, post_tags in enumerate(tag_lists)
        for position, candidate in enumerate(
            sorted(sort_key(post_tags, t) for t in posts_by_tag.keys() - post_tags)[:5],
            1,
        )
    ]
    suggestions_df = suggest_tags(
        drop_held_out_tags(make_posts_df(spark, make_tagged_posts(tag_lists)))
    )
    assert values(suggestions_df, *suggestions_df.columns) == sorted(expected)


def test_suggestions_handle_long_tag_lists_and_hot_tags(spark, data_root, tmp_path):
    posts = load(spark, str(data_root / "sf0.01"), "batch_posts").toArrow().to_pylist()
    for post in posts[::3]:
        post["tag_list"] = "hot,warm"
    posts += make_tagged_posts([[f"t{n}" for n in range(5000)]] * 2)
    run_and_check_plan(
        spark, "tag_suggestions", write_snapshot(tmp_path, {"batch_posts": posts})
    )


def test_classifier_handles_many_imbalanced_categories(spark, tmp_path):
    categories = [f"c{n % 300}" for n in range(6000)] + ["large"] * 3000 + ["rare"] * 10
    posts = [
        {
            "unique_id": str(n),
            "index_var": n // 300 + n,
            "category": category,
            "title": f"the {category}",
        }
        for n, category in enumerate(categories)
    ]
    rows = run_and_check_plan(
        spark, "category_classifier", write_snapshot(tmp_path, {"batch_posts": posts})
    )
    assert all(row["predicted_category"] == row["category"] for row in rows)


def test_follower_predictions_distinguish_large_tag_counts(spark):
    samples = [(20, 9), (200, 99_999)] * 500
    rows = [
        {"tag_list": "," * size, "follower_count": followers}
        for size, followers in samples
    ]
    errors = values(
        predict_followers(make_posts_df(spark, rows)), "abs(predicted_log - actual_log)"
    )
    assert max(errors) < 0.2


def test_drops_only_last_tag_of_held_out_posts(spark):
    posts = [(5, "a,b,c,a"), (-10, "a,b"), (6, "a,b,c"), (None, "a,b,c")]
    rows = [{"index_var": index, "tag_list": tag_list} for index, tag_list in posts]
    result_df = drop_held_out_tags(make_df(spark, rows, TABLES["batch_posts"]))
    assert values(result_df, "array_join(tags, '')") == ["ab", "ab", "abc", "abc"]


@pytest.mark.usefixtures("no_broadcast")
def test_finds_related_posts_with_hot_tags_and_long_tag_lists(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(related, "_POSTS_PER_SPLIT", 25)
    rng = random.Random(7)
    small_vocab = [f"f{n}" for n in range(30)]
    large_vocab = [f"m{n}" for n in range(60)]
    tag_lists = [
        *[["hot", "warm", "same"]] * 80,
        *[["hot", "warm", f"own{n}", f"twin{n // 2}", f"also{n}"] for n in range(120)],
        *[["cold", "cool", f"single{n}", f"other{n}"] for n in range(60)],
        *[["cold", "cool"]] * 2,
        *[rng.sample(small_vocab, rng.randint(1, 9)) for _ in range(500)],
        *[rng.sample(large_vocab, rng.randint(15, 45)) for _ in range(25)],
        large_vocab[:17],
        large_vocab[:34],
    ]
    run_and_check_plan(
        spark,
        "related_posts",
        write_snapshot(tmp_path, {"batch_posts": make_tagged_posts(tag_lists)}),
    )


def test_candidate_count_scales_linearly_with_post_count(spark, monkeypatch):
    def count_and_verify(candidates_df, verify=related._verified):
        candidate_counts[-1] += candidates_df.where(
            "post.unique_id != other.unique_id"
        ).count()
        return verify(candidates_df)

    candidate_counts = []
    rng = random.Random(2)
    tags = [f"t{n}" for n in range(2000)]
    monkeypatch.setattr(related, "_verified", count_and_verify)
    for num_posts in (2000, 4000):
        tag_lists = [rng.sample(tags, 20) for _ in range(num_posts)]
        tag_lists += [
            post_tags[:14] + rng.sample(tags, 6)
            for post_tags in tag_lists[: num_posts // 20]
        ]
        candidate_counts.append(0)
        assert (
            related.find_related(
                make_posts_df(spark, make_tagged_posts(tag_lists))
            ).count()
            >= 0.9 * num_posts / 10
        )
    assert (
        candidate_counts[1] < 2.4 * candidate_counts[0]
        and candidate_counts[1] < num_posts
    )


def test_large_dense_clusters_form_one_community_each(spark):
    rng = random.Random(1)
    clusters = [[f"{prefix}{n}" for n in range(300)] for prefix in "abcd"]
    tag_lists = [rng.sample(cluster, 10) for cluster in clusters * 10_000]
    communities_df = find_communities(
        make_posts_df(spark, make_tagged_posts(tag_lists))
    )
    assert set(values(communities_df, "left(tag, 1)", "community")) == {
        (t, f"{t}0") for t in "abcd"
    }


@pytest.mark.usefixtures("no_broadcast")
def test_recovers_planted_communities(spark, tmp_path):
    clusters = [[f"{prefix}{n}" for n in range(5)] for prefix in "abc"]
    tag_lists = clusters * 4 + [["a0", "b0"], ["b1", "c1"]] * 2 + [["a0", "once"]]
    rows = run_and_check_plan(
        spark,
        "tag_communities",
        write_snapshot(tmp_path, {"batch_posts": make_tagged_posts(tag_lists)}),
    )
    assert all(row["community"] == row["tag"][0] + "0" for row in rows)


def test_generic_tags_do_not_collapse_communities(spark, tmp_path):
    rng = random.Random(9)
    clusters = [[f"{prefix}{n}" for n in range(6)] for prefix in "abcdefghijkl"]
    generic_tags = ["x0", "x1", "x2", "x3"]
    tag_lists = [
        rng.sample(cluster, 3) + rng.sample(generic_tags, 2)
        for cluster in clusters * 150
    ]
    tag_lists += [generic_tags] * 100
    rows = run_and_check_plan(
        spark,
        "tag_communities",
        write_snapshot(tmp_path, {"batch_posts": make_tagged_posts(tag_lists)}),
    )
    assert len({row["community"] for row in rows}) >= len(clusters)


@pytest.mark.usefixtures("no_broadcast")
def test_tag_rank_converges_on_star_and_chain_graphs(spark, tmp_path):
    star = [["hub", f"leaf{n}"] for n in range(200)]
    chain = [[f"link{n}", f"link{n + 1}"] for n in range(30)]
    run_and_check_plan(
        spark,
        "tag_rank",
        write_snapshot(tmp_path, {"batch_posts": make_tagged_posts(star + chain)}),
    )


def test_recovers_planted_topics_despite_noise_words(spark):
    rng = random.Random(8)
    noise_words = [f"word{n}" for n in range(100)]
    rows = [
        {
            "unique_id": f"{label}{post_idx}",
            "title": " ".join(f"{label}{n}" for n in rng.sample(range(12), 4)).upper(),
            "description": " ".join(["the", *rng.sample(noise_words, 5)]),
        }
        for label in "abcdef"
        for post_idx in range(150)
    ]
    posts_df = make_df(spark, [*rows, {"unique_id": "wordless"}], TABLES["batch_posts"])
    model = fit_topics(posts_df, topics=12)
    mixtures_df = model.mixes(posts_df)
    assert values(mixtures_df.where("topic IS NULL"), "unique_id") == ["wordless"]
    joined_df = mixtures_df.join(model.describe(posts_df, main_words=3), "topic")
    matches_label = "forall(main_words, word -> left(word, 1) = left(unique_id, 1))"
    assert values(joined_df, f"avg(int({matches_label}))")[0] > 0.9


@pytest.mark.parametrize("rare_words", [0, 100_000])
def test_separates_equal_sized_topics_regardless_of_vocabulary_size(spark, rare_words):
    rng, labels = random.Random(3), "abcde" * 1000
    titles = [
        " ".join(f"{label}{n}" for n in rng.sample(range(6), 5)) for label in labels
    ]
    rows = [
        {"unique_id": label, "title": title} for label, title in zip(labels, titles)
    ]
    rare_titles = [
        " ".join(f"w{n + offset}" for offset in range(50))
        for n in range(0, rare_words, 50)
    ]
    posts_df = make_posts_df(
        spark,
        rows + [{"unique_id": "rare", "title": title} for title in rare_titles * 2],
    )
    assignments = values(
        fit_topics(posts_df, topics=24).mixes(posts_df), "topic", "unique_id"
    )
    assert None not in dict(assignments)
    topic_label_pairs = {pair for pair in assignments if pair[1] != "rare"}
    assert len(topic_label_pairs) == len(dict(topic_label_pairs))
