"""Jobs that queue pairs for review, request verdicts and evaluate the results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from twinsift.functions.scores import PAIR_COLUMNS
from twinsift.jobs.inputs import (
    load_cleaned_vendors,
    load_queued_payload_lines,
    load_raw_replies,
)
from twinsift.operators import payloads, review
from twinsift.operators.pairs import parse_pair_decisions
from twinsift.plans.reply_log import ReplyLog
from twinsift.plans.steps import write_verdicts
from twinsift.session import run_concurrently, repartition_if_needed
from twinsift.settings import VENDOR_COLUMNS, ReviewBands
from twinsift.sources.language_model import (
    MODEL_CONF_KEY,
    REQUEST_COLUMNS,
    LanguageModel,
    ask_model,
    get_configured_model,
)
from twinsift.sources.outputs import Outputs, publishing
from twinsift.sources.tables import read_table
from twinsift.workspace import materialize, materialize_with_count

BANDS = ReviewBands()
PAYLOAD_KEYS = ("payload_id", "metadata.record1_id", "metadata.record2_id")


@publishing
def export_review_payloads(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Enrich each final pair with both vendor records and all scores, and export the payloads as JSON Lines."""
    final_pairs = repartition_if_needed(
        read_table(spark, data_dir, "prior_results"), *PAIR_COLUMNS
    )
    review_payloads = payloads.build_payloads(
        final_pairs, load_cleaned_vendors(spark, data_dir), VENDOR_COLUMNS
    )
    review_payloads = materialize(review_payloads, "payloads")
    outputs.report(
        lines_written=outputs.lines(
            review_payloads.select(payloads.payload_line()), "payloads"
        )
    )
    return review_payloads.drop("metadata")


@publishing
def read_review_payloads(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Flatten the queued payloads into columns and quarantine malformed lines."""
    parsed = materialize(_load_parsed_payloads(spark, data_dir), "payloads")
    outputs.report(
        malformed_lines=outputs.json_lines(
            payloads.malformed_lines(parsed), "malformed_lines"
        )
    )
    record_exprs = [
        f"{side}.{column} AS {side}_{column}"
        for side in ("record1", "record2")
        for column in VENDOR_COLUMNS
    ]
    return payloads.readable_payloads(parsed).selectExpr(
        *PAYLOAD_KEYS, *record_exprs, "scores.*"
    )


def route_review_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each final pair to automatic match, automatic non-match, review or skip, with an explanation."""
    final_pairs = parse_pair_decisions(read_table(spark, data_dir, "prior_results"))
    return review.with_bands(final_pairs.select(*PAIR_COLUMNS, "final_score"), BANDS)


@publishing
def render_review_prompts(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Write one LLM request per queued pair in the review band, as JSON Lines."""
    requests = materialize(_build_review_requests(spark, data_dir), "requests")
    outputs.json_lines(requests, "requests")
    return requests.drop("system_message")


def parse_review_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw reply into a verdict and an explanation, marking invalid replies as errors."""
    return (
        _load_parsed_replies(spark, data_dir)
        .select("reply_id", "payload_id", "is_valid", *review.VERDICT_COLUMNS)
        .distinct()
    )


@publishing
def validate_review_payloads(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Adjudicate the queued pairs by score or by their latest reply, and write the flattened result as CSV."""
    parsed = materialize(_load_parsed_payloads(spark, data_dir), "payloads")
    adjudicated, malformed_count = run_concurrently(
        spark,
        lambda: materialize(
            _adjudicate_payloads(spark, data_dir, parsed).drop("line"), "verdicts"
        ),
        lambda: outputs.json_lines(payloads.malformed_lines(parsed), "malformed_lines"),
    )
    outputs.report(
        pairs_adjudicated=write_verdicts(adjudicated, outputs),
        malformed_lines=malformed_count,
    )
    return adjudicated.select(*PAYLOAD_KEYS, "final_score", *review.VERDICT_COLUMNS)


def verdict_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the adjudicated pairs by verdict to show the review volume and error rate."""
    return review.summarize_verdicts(
        _adjudicate_payloads(spark, data_dir, _load_parsed_payloads(spark, data_dir))
    )


@publishing
def resume_review_queue(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Requeue only the review-band pairs without a valid reply, to avoid paying for duplicate requests."""
    review_payloads = review.filter_review_payloads(
        payloads.readable_payloads(_load_parsed_payloads(spark, data_dir)), BANDS
    )
    pending_reviews = review.get_pending_reviews(
        review_payloads.drop(*payloads.PARTS), _load_parsed_replies(spark, data_dir)
    )
    queue = outputs.table(pending_reviews, "payload_lines.parquet")
    return queue.select(
        "payload_id", "final_score", "attempts", "last_replied_at", "reason"
    )


def verdict_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each pair's latest valid verdict against human labels."""
    verdicts = review.get_valid_pair_verdicts(load_raw_replies(spark, data_dir))
    return review.compute_verdict_accuracy(
        verdicts, read_table(spark, data_dir, "pair_labels")
    )


@publishing
def live_model_review(
    spark: SparkSession,
    data_dir: str,
    outputs: Outputs,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Request and store an LLM verdict for each review-band pair, recording failed calls as error verdicts.

    Raw replies are persisted incrementally. A rerun with the same ``output_dir`` sends requests only for pairs
    that have no valid reply yet. A missing or rejected API key fails the job.
    """
    model = model or get_configured_model(spark)
    if model is None:
        raise ValueError(
            f"Pass a model, or name an endpoint in the session setting {MODEL_CONF_KEY}."
        )
    requests = materialize(_build_review_requests(spark, data_dir), "requests")
    reply_log = ReplyLog(spark, f"{outputs.root}/replies", ["payload_id"])
    replies = reply_log.ask(
        requests.select("payload_id", *REQUEST_COLUMNS),
        partial(ask_model, model=model),
        retry_unusable=True,
    )
    verdicts = requests.drop(*REQUEST_COLUMNS).join(
        review.get_latest_call_verdicts(replies, ["payload_id"]), "payload_id"
    )
    return outputs.table(verdicts, "verdicts")


@publishing
def review_with_audit_trail(
    spark: SparkSession,
    data_dir: str,
    outputs: Outputs,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Process the review-band pairs in two passes, and store every request with each raw reply and its verdict.

    The first pass stops halfway, and the second resumes with only the requests that have no stored reply.
    Without a ``model``, the recorded replies are replayed and no LLM calls are made.
    """
    requests, request_count = materialize_with_count(
        _build_review_requests(spark, data_dir).select("payload_id", *REQUEST_COLUMNS),
        "requests",
    )
    for stop_after in (request_count // 2, None):
        reply_log = ReplyLog(spark, f"{outputs.root}/audited_replies", ["payload_id"])
        if model:
            replies = reply_log.ask(
                requests, partial(ask_model, model=model), stop_after=stop_after
            )
        else:
            replies = reply_log.replay(
                requests, read_table(spark, data_dir, "review_replies"), stop_after
            )
    return outputs.table(review.audit_trail(requests, replies), "audit_trail")


def _load_parsed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.parse_payloads(load_queued_payload_lines(spark, data_dir))


def _load_parsed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.parse_replies(load_raw_replies(spark, data_dir))


def _build_review_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = review.build_review_requests(
        payloads.readable_payloads(_load_parsed_payloads(spark, data_dir)), BANDS
    )
    return requests.select(*PAYLOAD_KEYS, "final_score", *REQUEST_COLUMNS)


def _adjudicate_payloads(
    spark: SparkSession, data_dir: str, parsed: DataFrame
) -> DataFrame:
    verdicts = review.get_latest_verdicts(
        _load_parsed_replies(spark, data_dir), ["payload_id"]
    )
    banded_payloads = review.assign_payload_bands(
        payloads.readable_payloads(parsed), BANDS
    )
    return review.adjudicate(banded_payloads, verdicts, ["payload_id"])
