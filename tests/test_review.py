"""Tests for payload files, prompts, reply parsing and model calls. All replies and API keys are fake."""

import io
import json
import urllib.error
import urllib.request

import pytest

from tests import sample_tables
from tests.support import (
    read_csv_rows,
    figures,
    read_json_rows,
    collect_by_key,
    latest,
    read_rows,
    collect_rows,
    run_sql,
)
from twinsift.jobs import reporting, review
from twinsift.jobs.review_sql import FLAT_PAYLOADS_SQL, PARSED_REPLIES_SQL
from twinsift.operators.review import parse_replies, with_bands
from twinsift.session import create_small_dataframe
from twinsift.settings import ModelSettings, ReviewBands
from twinsift.sources.language_model import (
    MODEL_CONF_KEY,
    ChatCompletionsClient,
    call_with_retries,
    get_configured_model,
)

ANSWER = sample_tables.VALID_REPLY
REPLY_CASES = {
    f"Sure.\n```json\n{ANSWER}\n```\n": ("match", "Same door."),
    '{"llm_verdict":"match","llm_explanation":null}': ("match", None),
    '{"llm_verdict": "a", "llm_verdict": "b", "llm_explanation": { "k" : [1, 2.5] }}': (
        "b",
        '{"k":[1,2.5]}',
    ),
    '{"llm_verdict": "a", "llm_verdict": null, "llm_explanation": false}': (
        None,
        "false",
    ),
    '{"llm_verdict":"match"}': None,
    '{"LLM_VERDICT":"match","llm_explanation":""}': None,
    '{"inner": {"llm_verdict":"match","llm_explanation":""}}': None,
    '{"llm_verdict":"match","llm_explanation":NaN}': None,
    '{"llm_verdict":"match","llm_explanation":"raw\nbreak"}': None,
    "{'llm_verdict':'match','llm_explanation':'x'}": None,
    f"{ANSWER} junk": None,
    f"{ANSWER},1] }}": None,
    f"```json\n{ANSWER}": None,
    "[1,2]": None,
    "": None,
}


@pytest.fixture(scope="module")
def doubtful(sample_dir):
    payloads = run_sql(FLAT_PAYLOADS_SQL, sample_dir).to_pylist()
    return {
        row["payload_id"]: row
        for row in payloads
        if 0.7 <= (row["final_score"] or 0) < 0.95
    }


def test_reply_parsing(spark):
    parsed_df = parse_replies(
        create_small_dataframe(
            spark,
            [(text, text) for text in REPLY_CASES],
            "text string, reply_text string",
        )
    )
    expected = {
        text: (True, *verdict) if verdict else (False, "error", text)
        for text, verdict in REPLY_CASES.items()
    }
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_review_band_boundaries(spark):
    expected = {
        0.95: (
            "auto_match",
            "Final score (0.9500) is above auto-match threshold (0.95).",
        ),
        0.9499: ("review", None),
        0.7: ("review", None),
        0.6999: ("skipped", "Final score (0.6999) is below LLM call threshold (0.70)."),
        0.2: (
            "auto_no_match",
            "Final score (0.2000) is below auto-non-match threshold (0.20).",
        ),
    }
    banded_df = with_bands(
        create_small_dataframe(
            spark, [(score,) for score in expected], "final_score double"
        ),
        ReviewBands(),
    )
    assert {row[0]: row[1:] for row in banded_df.collect()} == expected


def test_prompts_cover_only_review_band_pairs_and_include_all_values(
    spark, sample_dir, doubtful, tmp_path
):
    prompts = collect_by_key(
        review.render_review_prompts(spark, sample_dir, str(tmp_path)),
        "payload_id",
        "prompt",
    )
    assert prompts.keys() == doubtful.keys()
    assert {
        row["payload_id"]: row["prompt"]
        for row in read_json_rows(latest(tmp_path, "requests"))
    } == prompts
    prefix_by_heading = {
        "Record 1:": "record1_",
        "Record 2:": "record2_",
        "Matching Scores:": "",
        "Metadata:": "",
    }
    for payload_id, remaining_text in prompts.items():
        prompt_fields = {"payload_id": payload_id}
        for heading, prefix in prefix_by_heading.items():
            remaining_text = remaining_text.partition(f"{heading}\n")[2]
            prompt_fields |= {
                prefix + key: value
                for key, value in json.JSONDecoder()
                .raw_decode(remaining_text)[0]
                .items()
            }
        assert prompt_fields == {
            key: value
            for key, value in doubtful[payload_id].items()
            if value is not None
        }
        assert all(
            word in remaining_text
            for word in (
                '"match"',
                '"no_match"',
                "```json",
                "llm_verdict",
                "llm_explanation",
            )
        )


def test_writes_verdict_file_and_quarantines_malformed_lines(
    spark, sample_dir, tmp_path
):
    returned_rows = collect_rows(
        review.validate_review_payloads(spark, sample_dir, str(tmp_path))
    )
    written_rows = read_csv_rows(latest(tmp_path, "verdicts"))
    assert len(written_rows) == len(returned_rows)
    assert list(written_rows[0])[:3] == [
        "llm_verdict",
        "llm_explanation",
        "record1_data.name",
    ]
    assert list(written_rows[0])[-3:] == [
        "scores.graph_score",
        "metadata.record1_id",
        "metadata.record2_id",
    ]
    assert (
        len(read_json_rows(latest(tmp_path, "malformed_lines")))
        == figures(tmp_path)["malformed_lines"]
        == 6
    )


def test_empty_input_writes_no_verdict_file(spark, tmp_path, caplog):
    review.validate_review_payloads(
        spark, sample_tables.write_tables({}, tmp_path / "empty"), str(tmp_path)
    )
    assert not any(tmp_path.rglob("verdicts")) and "no verdict file" in caplog.text


def test_resumed_queue_preserves_pending_payload_lines(
    spark, sample, sample_dir, tmp_path
):
    pending = collect_by_key(
        review.resume_review_queue(spark, sample_dir, str(tmp_path)), "payload_id"
    )
    queued = collect_by_key(
        spark.read.parquet(str(latest(tmp_path, "payload_lines.parquet"))),
        "payload_id",
        "line",
    )
    assert queued == {
        row["payload_id"]: row["line"]
        for row in sample["payload_lines"]
        if row["payload_id"] in pending
    }


def test_live_review_records_errors_and_retries_only_failed_payloads(
    spark, sample_dir, doubtful, tmp_path
):
    def partially_failing_model(system, prompt):
        if "Dairy" in prompt:
            raise ValueError("refused")
        return ANSWER

    first_run = collect_by_key(
        review.live_model_review(
            spark, sample_dir, str(tmp_path), partially_failing_model
        ),
        "payload_id",
    )
    failed_ids = {
        payload_id for payload_id, row in doubtful.items() if "Dairy" in str(row)
    }
    assert first_run.keys() == doubtful.keys() and failed_ids
    assert {
        key
        for key, row in first_run.items()
        if row["llm_explanation"] == "ValueError: refused"
    } == failed_ids
    second_run_df = review.live_model_review(
        spark,
        sample_dir,
        str(tmp_path),
        lambda system, prompt: ANSWER.replace("match", "no_match"),
    )
    assert collect_by_key(second_run_df, "payload_id", "llm_verdict") == {
        key: "no_match" if key in failed_ids else "match" for key in doubtful
    }
    with pytest.raises(ValueError, match=MODEL_CONF_KEY):
        review.live_model_review(spark, sample_dir)


def test_hosted_model_request_and_retries(spark, configure, monkeypatch):
    error_statuses, requests = [429, 503], []

    def fake_urlopen(request, timeout):
        requests.append(request)
        if error_statuses:
            raise urllib.error.HTTPError(
                request.full_url, error_statuses.pop(), "busy", {}, io.BytesIO()
            )
        return io.StringIO(json.dumps({"choices": [{"message": {"content": "yes"}}]}))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    configure(
        MODEL_CONF_KEY,
        json.dumps(
            {"url": "https://example.com/chat", "api_key_env_var": "MADE_UP_KEY"}
        ),
    )
    with pytest.raises(PermissionError, match="MADE_UP_KEY"):
        review.live_model_review(spark, "never read")

    monkeypatch.setenv("MADE_UP_KEY", "made-up")
    model = get_configured_model(spark)
    assert model == ChatCompletionsClient(
        ModelSettings("https://example.com/chat", "MADE_UP_KEY")
    )
    assert call_with_retries(model, "Judge.", "Same?", pause=0) == ("yes", None)
    assert requests[-1].get_header("Authorization") == "Bearer made-up"
    messages = [
        {"role": "system", "content": "Judge."},
        {"role": "user", "content": "Same?"},
    ]
    assert json.loads(requests[-1].data) == {"messages": messages, "temperature": 0.0}
    error_statuses.append(400)
    assert (
        call_with_retries(model, "Judge.", "Same?", pause=0)[0] is None
        and len(requests) == 4
    )
    for status in (401, 403):
        error_statuses.append(status)
        with pytest.raises(PermissionError, match=str(status)):
            call_with_retries(model, "Judge.", "Same?")


@pytest.mark.parametrize("tables", ["sample_dir", "generated_dir"])
def test_audit_trail_records_each_attempt_once(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    prompts = collect_by_key(
        review.render_review_prompts(spark, data_dir), "payload_id", "prompt"
    )
    verdicts = {
        row["reply_id"]: row["llm_verdict"]
        for row in run_sql(PARSED_REPLIES_SQL, data_dir).to_pylist()
    }
    replies = read_rows(data_dir, "review_replies")
    expected = {}
    for payload_id in prompts:
        payload_replies = [row for row in replies if row["payload_id"] == payload_id]
        attempts = sorted(
            {
                (row["replied_at"], row["reply_id"], row["reply_text"])
                for row in payload_replies
            }
        )
        for attempt, (_, reply_id, text) in enumerate(attempts, 1):
            expected[payload_id, attempt] = (
                reply_id,
                text,
                verdicts[reply_id],
                attempt == len(attempts),
            )
        if not attempts:
            expected[payload_id, 0] = (None, None, "error", True)

    actual = collect_by_key(
        review.review_with_audit_trail(spark, data_dir, str(tmp_path)),
        ("payload_id", "attempt"),
    )
    compared_columns = ("reply_id", "raw_reply", "llm_verdict", "is_final")
    assert {
        key: tuple(map(row.get, compared_columns)) for key, row in actual.items()
    } == expected
    assert all(
        row["prompt"] == prompts[key[0]] and "JSON" in row["system_message"]
        for key, row in actual.items()
    )
    assert spark.read.parquet(str(latest(tmp_path, "audit_trail"))).count() == len(
        actual
    )
    assert len(list(tmp_path.glob("audited_replies/*/_COMMITTED"))) == 2


def test_narrative_report_uses_model_with_template_fallback(spark, sample, sample_dir):
    def failing_model(system, prompt):
        raise ValueError("refused")

    pair_count = len(sample["prior_results"])
    author, text = reporting.narrative_run_report(
        spark, sample_dir, model=lambda system, prompt: prompt
    ).first()
    assert author == "model" and f'"total_final_pairs": {pair_count}' in text
    author, text = reporting.narrative_run_report(
        spark, sample_dir, model=failing_model
    ).first()
    assert (
        author == "template"
        and f"kept {pair_count} scored pairs" in text
        and "Recommendations\n- " in text
    )
