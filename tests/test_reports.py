"""Report tests using small inputs with hand-computed expected results."""

from __future__ import annotations
from postyard.reports import archive, log, posts, sketches, tags
from postyard.sources.snapshot import TABLES
from postyard.sources.stores import QuarantineTables
from tests.comparing import values
from tests.samples import make_timestamp, make_df, make_message, make_post_json


def test_spelling_variants_normalize_unicode_case_and_trim_only_spaces(spark):
    rows = [
        {"tag_list": text} for text in ["ΟΔΟΣ,οδος,οδοσ", " οδος, ,  ", "οδος,\tοδος"]
    ]
    variants_df = tags.find_spelling_variants(
        make_df(spark, rows, TABLES["batch_posts"])
    )
    assert values(variants_df, "tag") == [" οδος", "ΟΔΟΣ", "οδος"]
    assert set(values(variants_df, "preferred")) == {"οδος"}


def test_session_can_span_multiple_days(spark):
    hours = [-30, -20, -10, 0, 10, 20, 30, 40, 40, 51, 62]
    messages_df = make_df(
        spark, [make_message(n, "x", 60 * hour) for n, hour in enumerate(hours)]
    )
    sessions_df = log.sessionize_messages(messages_df, idle_timeout=10 * 3600 * 10**6)
    assert values(
        sessions_df, "run_start", "messages", "idle_before_ms div 3600000"
    ) == [
        (make_timestamp(-30 * 60), 9, None),
        (make_timestamp(51 * 60), 1, 11),
        (make_timestamp(62 * 60), 1, 11),
    ]


def test_backdated_message_overrides_snapshots_from_its_event_date(spark):
    events = [("a", "tea", 0), ("a", "kites", 2), ("b", "tea", 4), ("a", "pets", 1)]
    messages = [
        make_message(n, make_post_json(unique_id, category=category), 1440 * day)
        for n, (unique_id, category, day) in enumerate(events)
    ]
    snapshots_df = posts.compute_daily_snapshots(make_df(spark, messages))
    actual = values(
        snapshots_df, "date_diff(report_day, DATE '2024-03-31')", "category"
    )
    assert actual == [(0, "tea"), (1, "pets"), (2, "pets"), (4, "pets"), (4, "tea")]


def test_strict_load_failure_reports_id_from_earlier_batch_as_duplicate(spark):
    messages_df = make_df(spark, [make_message(offset, "x") for offset in (5, 7, 9)])
    initial_df = make_df(spark, [{"unique_id": "old"}], TABLES["stream_posts"])
    reasons = {"'new'": "repeat", "'old'": "already_stored", "NULL": "null_key"}
    for unique_id, reason in reasons.items():
        violation_df = spark.sql(
            f"SELECT 7L AS log_offset, string({unique_id}) AS unique_id"
        )
        diagnosis_df = log.diagnose_load_failure(violation_df, messages_df, initial_df)
        assert values(
            diagnosis_df, "reason", "messages_before", "messages_blocked"
        ) == [(reason, 1, 2)]


def test_daily_sketches_merge_into_total(spark, tmp_path):
    table = sketches.open_sketch_table(spark, str(tmp_path))
    for day, unique_ids in [(0, ["a", ""]), (1, ["a"]), (1, ["a", "a", "b"])]:
        messages = [
            make_message(n, make_post_json(unique_id), 1440 * day)
            for n, unique_id in enumerate(unique_ids)
        ]
        sketches.write_post_sketches(make_df(spark, messages), table)
    total_df = sketches.estimate_distinct_posts(table.read()).where("level = 'total'")
    assert values(total_df, "messages", "posts_estimate") == [(5, 3)]
