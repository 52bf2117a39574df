"""Tests for the request queue, rate limiter and payload file review. All replies are fake."""

import io
import json
import os
import threading
import urllib.error
from importlib import resources

import pytest

from tests.sample_tables import VALID_REPLY
from tests.support import read_csv_rows, figures, read_json_rows, collect_by_key, latest
from twinsift.__main__ import main
from twinsift.sources import files
from twinsift.sources.language_model import ask_model


def make_requests_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id AS payload_id", "'Judge.' AS system_message", "string(id) AS prompt"
    )


def make_payload_json(record1_id, record2_id, score):
    return json.dumps(
        {
            "scores": {"final_score": score},
            "metadata": {"record1_id": record1_id, "record2_id": record2_id},
        }
    )


def test_rate_limit_applies_across_tasks(spark):
    replies_df = ask_model(
        make_requests_df(spark, 30),
        lambda system, prompt: "yes",
        tasks=3,
        calls_per_minute=900,
    )
    reply_times = collect_by_key(replies_df, "payload_id", "replied_at").values()
    assert (
        len(reply_times) == 30
        and (max(reply_times) - min(reply_times)).total_seconds() > 26 / 15
    )


def test_payload_file_review_writes_to_configured_paths(
    spark, sample_dir, tmp_path, caplog
):
    def run_review(*lines):
        (tmp_path / "in.jsonl").write_text("\n".join(lines))
        variables = {
            "payloads": tmp_path / "in.jsonl",
            "data_dir": sample_dir,
            "output_dir": tmp_path,
        }
        settings_path = str(resources.files("twinsift.plans") / "review_doubtful.toml")
        main(
            [
                settings_path,
                "--step",
                "review",
                *[f"--set={name}={value}" for name, value in variables.items()],
            ]
        )
        outputs = read_json_rows(tmp_path / "verdicts.jsonl"), read_csv_rows(
            tmp_path / "verdicts.csv"
        )
        return [sorted(row["llm_verdict"] for row in rows) for rows in outputs]

    lines = [
        make_payload_json("a", "b", score) for score in (0.99, 0.99, 0.8, 0.5, 0.1)
    ]
    assert (
        run_review(*lines, " ", "{cut off")
        == [["auto_match", "auto_match", "auto_no_match", "error", "skipped"]] * 2
    )
    assert (
        figures(tmp_path) == {"pairs_adjudicated": 5, "malformed_lines": 1}
        and "1 malformed" in caplog.text
    )
    assert spark.read.text(str(latest(tmp_path, "malformed_lines"))).collect() == [
        ("{cut off",)
    ]
    assert run_review("") == [[], []]
