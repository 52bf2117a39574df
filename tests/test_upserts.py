"""Tests for upsert idempotency, quarantined changes and outcome metrics."""

from collections import Counter

import pytest

from tests.support import assert_same_table, figures, read_json_rows, latest
from twinsift.jobs.ensemble import upsert_resolved_pairs
from twinsift.jobs.records import upsert_vendor_records


@pytest.mark.parametrize("job", [upsert_vendor_records, upsert_resolved_pairs])
def test_upsert_is_idempotent(spark, sample_dir, tmp_path, job):
    first_run_df, second_run_df = (
        job(spark, sample_dir, str(tmp_path)) for _ in range(2)
    )
    assert not first_run_df.filter("outcome = 'inserted'").isEmpty()
    assert second_run_df.filter("outcome = 'inserted'").isEmpty()
    assert_same_table(
        second_run_df.drop("outcome").toArrow(), first_run_df.drop("outcome").toArrow()
    )


def test_invalid_changes_are_quarantined_once_with_reason(spark, sample_dir, tmp_path):
    upsert_vendor_records(spark, sample_dir, str(tmp_path))
    quarantined = read_json_rows(latest(tmp_path, "invalid_changes"))
    assert {row["reason"] for row in quarantined} == {
        "missing record_id",
        "missing changed_at",
        "unknown change_type",
    }
    assert (
        len({row["change_id"] for row in quarantined})
        == len(quarantined)
        == figures(tmp_path)["invalid_changes"]
    )


def test_pair_outcomes_are_counted(spark, sample_dir, tmp_path):
    outcome_counts = Counter(
        row.outcome
        for row in upsert_resolved_pairs(spark, sample_dir, str(tmp_path)).collect()
    )
    assert figures(tmp_path) == dict(outcome_counts) | {"removed": 3}
