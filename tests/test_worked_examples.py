"""Test tie-breaking and boundary conditions of the jobs on small datasets with hand-computed results."""

import json
from datetime import timedelta

import pytest

from tests.sample_tables import VALID_REPLY, START_TIME, write_tables
from tests.support import PAIR_COLUMNS, collect_by_key, latest
from twinsift.jobs import clustering, reporting, streams

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *args, **tables: job(
        spark, write_tables(tables, tmp_path / "tables"), *args
    )


def make_vendors(count):
    return [{"record_id": record_id} for record_id in range(1, count + 1)]


def make_matches(*pairs, score=1.0):
    return [
        dict(zip(PAIR_COLUMNS, pair), final_score=score, is_match="True")
        for pair in pairs
    ]


def test_golden_record_ranks_values_by_frequency_then_recency_then_code_point(run):
    columns = ("record_id", "name", "address", "city", "phone", "updated_at")
    rows = [
        (1, " Acme", "1 old st", "oslo", "1", None),
        (2, "ACME", None, None, "9", START_TIME),
        (3, "Acme Ltd", "2 new st", "NaN", "10", START_TIME),
    ]
    members = [dict(zip(columns, row)) for row in rows]
    golden_df = run(
        clustering.merge_golden_records,
        vendor_records=members,
        prior_results=make_matches((1, 2), (3, 2)),
    )
    assert golden_df.collect() == [(1, 3, "acme", "2 new st", "oslo", "10", None, 3)]


def test_classifies_cluster_changes_as_same_merged_split_or_regrouped(run):
    prior_matches = make_matches((1, 2), (5, 6), (7, 8), (9, 10))
    exact_score = {
        "score_type": "exact_score",
        "score": 1.0,
        "source": "exact_matcher",
        "scored_at": START_TIME,
    }
    new_scores = [
        dict(zip(PAIR_COLUMNS, pair)) | exact_score for pair in [(2, 1), (3, 4), (8, 9)]
    ]
    job = clustering.cluster_changes_between_runs
    assert sorted(
        run(
            job,
            vendor_records=make_vendors(10),
            prior_results=prior_matches,
            matcher_scores=new_scores,
        ).collect()
    ) == [
        (1, 1, 2, "same"),
        (3, 3, 1, "merged"),
        (4, 3, 1, "merged"),
        (5, 5, 1, "split"),
        (5, 6, 1, "split"),
        (7, 7, 1, "split"),
        (7, 8, 1, "regrouped"),
        (9, 8, 1, "regrouped"),
        (9, 10, 1, "split"),
    ]


def test_only_rejected_pairs_inside_a_cluster_are_written_as_conflicts(
    spark, run, tmp_path
):
    rejection = {
        "payload_id": 1,
        "replied_at": START_TIME,
        "reply_text": VALID_REPLY.replace("match", "no_match"),
    }
    replies = [
        dict(zip(PAIR_COLUMNS, pair), reply_id=sum(pair)) | rejection
        for pair in [(3, 1), (3, 4)]
    ]
    pairs = make_matches((1, 2), (2, 3)) + make_matches((1, 3), (3, 4), score=0.8)
    tables = {
        "vendor_records": make_vendors(4),
        "prior_results": pairs,
        "review_replies": replies,
    }
    clustered_df = run(clustering.cluster_reviewed_pairs, str(tmp_path), **tables)
    assert collect_by_key(clustered_df, "record_id", "conflicts") == {
        1: 1,
        2: 1,
        3: 1,
        4: 0,
    }
    assert collect_by_key(
        spark.read.parquet(str(latest(tmp_path, "conflicting_pairs")))
    ).keys() == {(1, 3)}


def test_each_metric_uses_the_last_matching_log_line(run):
    lines = [
        "Loaded input (a.csv) -> 10 rows, 4 columns",
        "Loaded input (b -> 1 rows,) -> 5000000000 rows, 4 columns",
        "Completed 45 comparisons.",
        "Completed 46 comparisons",
        "Fuzzy matcher found 3 matched pairs; done",
        f"Fuzzy matcher found {2**63} matched pairs; done",
        "generated ensemble output with 2 rows.",
        None,
    ]
    log_rows = [
        {"run_id": 1, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]
    assert run(
        reporting.run_log_metrics, run_log_lines=log_rows[::-1] * 2
    ).collect() == [(1, 5_000_000_000, 45, None, None)]


def test_duplicate_entry_window_includes_seven_day_boundary(run):
    week = timedelta(days=7)
    base_change = {"change_type": "upsert", "name": "a", "address": "b", "city": "c"}
    feed = [
        base_change
        | {
            "change_id": change_id,
            "record_id": record_id,
            "changed_at": START_TIME + delay,
            "arrived_at": START_TIME - delay,
        }
        for change_id, (record_id, delay) in enumerate(
            [(10, 0 * week), (20, week), (20, week + ONE_MICROSECOND)], 1
        )
    ]
    assert run(streams.stream_double_entries, vendor_feed=feed).collect() == [
        (1, 2, 10, 20, 604_800)
    ]


def test_reply_window_includes_queue_time_and_one_hour_boundary(run):
    line = json.dumps(
        {"record1": {}, "record2": {}, "scores": {"final_score": 0.8}, "metadata": {}}
    )
    delays = dict(
        enumerate(
            [
                -ONE_MICROSECOND,
                0 * ONE_MICROSECOND,
                timedelta(hours=1),
                timedelta(hours=1) + ONE_MICROSECOND,
            ]
        )
    )
    queue = [
        {"payload_id": payload_id, "queued_at": START_TIME, "line": line}
        for payload_id in delays
    ]
    replies = [
        {
            "reply_id": n,
            "payload_id": n,
            "replied_at": START_TIME + delays[n],
            "reply_text": VALID_REPLY,
        }
        for n in delays
    ]
    verdicts_df = run(
        streams.stream_review_verdicts, payload_lines=queue, review_replies=replies
    )
    assert collect_by_key(verdicts_df, "payload_id", "status") == {
        0: "overdue",
        1: "answered",
        2: "answered",
        3: "overdue",
    }
