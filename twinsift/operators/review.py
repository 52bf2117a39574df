"""Classify high-confidence pairs by score and use an LLM's verdict for ambiguous pairs.

Requests and replies are ordinary tables, so a review can run live, run as an external batch job, or be replayed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    from_json,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    regexp_extract,
    struct,
    substring,
    when,
)

from twinsift.functions.evaluation import with_columns_once
from twinsift.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    to_json_object,
)
from twinsift.functions.scores import PAIR_COLUMNS, ordered_pair, round_score
from twinsift.functions.text import strip
from twinsift.operators.labels import majority_labels
from twinsift.operators.ordering import with_row_number
from twinsift.operators.payloads import PARTS
from twinsift.settings import ReviewBands
from twinsift.workspace import materialize

VERDICT_COLUMNS = ["llm_verdict", "llm_explanation"]
FENCED_JSON_PATTERN = "(?s)```json(.*?)```"
# Maximum number of characters of an invalid reply to keep as the explanation for its error verdict.
ERROR_EXCERPT_LENGTH = 200

# Explanation for each band that needs no review, formatted with the score and the band's threshold.
EXPLANATION_TEMPLATES = {
    "auto_match": "Final score (%.4f) is above auto-match threshold ({bands.auto_match:.2f}).",
    "auto_no_match": "Final score (%.4f) is below auto-non-match threshold ({bands.auto_no_match:.2f}).",
    "skipped": "Final score (%.4f) is below LLM call threshold ({bands.review_from:.2f}).",
}

SYSTEM_MESSAGE = (
    "You are an expert in matching vendor records, and you answer only in JSON."
)
PROMPT_TEMPLATE = """Do these two records describe the same business? They may differ by typing errors, short forms \
and word order. Two branches of a chain, or two tenants of a building, are different businesses.

Record 1:
%s

Record 2:
%s

Matching Scores:
%s

Metadata:
%s

Scores run from 0 to 1, and final_score combines the others. Answer "match" or "no_match" and give your \
reason in a sentence or two. Reply with nothing but this fenced JSON:
```json
{"llm_verdict": "...", "llm_explanation": "..."}
```"""


def with_bands(pairs: DataFrame, bands: ReviewBands) -> DataFrame:
    """Add a ``band`` based on ``final_score``, and an ``explanation`` for every band except "review"."""
    score = col("final_score")
    band = (
        when(score >= bands.auto_match, "auto_match")
        .when(score <= bands.auto_no_match, "auto_no_match")
        .when(score >= bands.review_from, "review")
        .otherwise("skipped")
    )
    explanations = [
        when(
            col("band") == band_name,
            format_string(template.format(bands=bands), round_score("final_score")),
        )
        for band_name, template in EXPLANATION_TEMPLATES.items()
    ]
    return pairs.withColumn("band", band).withColumn(
        "explanation", coalesce(*explanations)
    )


def assign_payload_bands(payloads: DataFrame, bands: ReviewBands) -> DataFrame:
    """Extract each payload's ``final_score``, defaulting to 0, and assign its band."""
    return with_bands(
        payloads.withColumn("final_score", coalesce("scores.final_score", lit(0.0))),
        bands,
    )


def filter_review_payloads(payloads: DataFrame, bands: ReviewBands) -> DataFrame:
    """Return the payloads in the review band, with their ``final_score``."""
    return (
        assign_payload_bands(payloads, bands)
        .filter("band = 'review'")
        .drop("band", "explanation")
    )


def build_prompt() -> Column:
    """Build a column expression that renders the LLM prompt for a payload."""
    return format_string(
        PROMPT_TEMPLATE,
        *[
            to_json_object(part, pretty="true", ignoreNullFields="true")
            for part in PARTS
        ],
    )


def build_review_requests(payloads: DataFrame, bands: ReviewBands) -> DataFrame:
    """Return the payloads in the review band, with the ``system_message`` and ``prompt`` to send to the LLM."""
    return filter_review_payloads(payloads, bands).withColumns(
        {"system_message": lit(SYSTEM_MESSAGE), "prompt": build_prompt()}
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Replace ``reply_text`` with the parsed ``is_valid``, ``llm_verdict`` and ``llm_explanation`` columns.

    A reply is valid if its first fenced JSON block (or its full text, if it has none) is one object with both keys.
    Invalid replies get the verdict "error", with the truncated reply text as the explanation.
    """
    text, body = col("_text"), col("_body")
    required_keys = lit(VERDICT_COLUMNS)
    is_valid = is_json_object(body) & (
        array_intersect(required_keys, json_object_keys(body)) == required_keys
    )
    parsed_verdict = when(
        is_valid,
        from_json(
            body,
            ", ".join(f"{key} string" for key in VERDICT_COLUMNS),
            STRICT_JSON_OPTIONS,
        ),
    )
    json_body = when(
        text.rlike(FENCED_JSON_PATTERN),
        strip(regexp_extract(text, FENCED_JSON_PATTERN, 1)),
    ).otherwise(text)
    extracted = replies.withColumn(
        "_text", strip(coalesce("reply_text", lit("")))
    ).withColumn("_body", json_body)
    parsed = with_columns_once(extracted, {"_answer": parsed_verdict})
    error_verdict = struct(
        lit("error").alias("llm_verdict"),
        substring(text, 1, ERROR_EXCERPT_LENGTH).alias("llm_explanation"),
    )
    verdict = coalesce("_answer", error_verdict)
    passthrough_columns = [
        column for column in replies.columns if column != "reply_text"
    ]
    return parsed.select(
        *passthrough_columns,
        isnotnull("_answer").alias("is_valid"),
        *[verdict[key].alias(key) for key in VERDICT_COLUMNS],
    )


def get_latest_call_verdicts(calls: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the latest live call's verdict per key. Failed calls get "error", with ``call_error`` as the explanation."""
    explanation = coalesce("call_error", "llm_explanation")
    return get_latest_verdicts(
        parse_replies(calls).withColumn("llm_explanation", explanation), group_keys
    )


def audit_trail(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Return one row per request and reply, with a 1-based ``attempt``, ``raw_reply``, ``llm_verdict`` and ``is_final``.

    A request with no replies gets a single error row with attempt 0. Attempts are numbered with a distributed
    sort, so a request with many replies does not overload a single task.
    """
    parsed = parse_replies(replies.withColumn("raw_reply", col("reply_text")))
    numbered = with_row_number(
        parsed, ["payload_id", "replied_at", "reply_id"], "position"
    )
    position_bounds = numbered.groupBy("payload_id").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    request_bounds = materialize(
        requests.join(position_bounds, "payload_id", "left"), "requests"
    )
    attempts = request_bounds.join(numbered, "payload_id").unionByName(
        request_bounds.filter("first IS NULL"), allowMissingColumns=True
    )
    return attempts.selectExpr(
        "payload_id",
        "int(coalesce(position - first + 1, 0)) AS attempt",
        "reply_id",
        "replied_at",
        "system_message",
        "prompt",
        "raw_reply",
        "if(first IS NULL, 'error', llm_verdict) AS llm_verdict",
        "position <=> last AS is_final",
    )


def normalize_reply_pairs(replies: DataFrame) -> DataFrame:
    """Drop replies that are missing either record id and put the smaller id first."""
    return replies.dropna(subset=PAIR_COLUMNS).withColumns(
        dict(zip(PAIR_COLUMNS, ordered_pair()))
    )


def get_latest_verdicts(
    parsed_replies: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return the verdict and explanation from the latest parsed reply for each key."""
    latest = F.max(struct("replied_at", "reply_id", *VERDICT_COLUMNS))
    return parsed_replies.groupBy(*group_keys).agg(
        *[latest[name].alias(name) for name in VERDICT_COLUMNS]
    )


def get_valid_pair_verdicts(replies: DataFrame) -> DataFrame:
    """Return the verdict and explanation from the latest valid reply for each pair."""
    return get_latest_verdicts(
        parse_replies(normalize_reply_pairs(replies)).filter("is_valid"), PAIR_COLUMNS
    )


def adjudicate(
    banded_pairs: DataFrame, verdicts: DataFrame | None, join_keys: Sequence[str]
) -> DataFrame:
    """Add ``llm_verdict`` and ``llm_explanation`` to every banded pair.

    Only the review band uses ``verdicts``, which must have one row per key. Review pairs with no verdict get "error".
    """
    if verdicts is None:
        joined = banded_pairs.withColumn("_reply", lit(None))
    else:
        joined = banded_pairs.join(
            verdicts.select(*join_keys, struct(*VERDICT_COLUMNS).alias("_reply")),
            list(join_keys),
            "left",
        )
    error_verdict = struct(
        lit("error").alias("llm_verdict"), lit("").alias("llm_explanation")
    )
    auto_verdict = struct(
        col("band").alias("llm_verdict"), col("explanation").alias("llm_explanation")
    )
    verdict = when(
        col("band") == "review", coalesce("_reply", error_verdict)
    ).otherwise(auto_verdict)
    return joined.withColumns({name: verdict[name] for name in VERDICT_COLUMNS}).drop(
        "_reply", "explanation"
    )


def format_verdict_records(adjudicated: DataFrame) -> DataFrame:
    """Project adjudicated payloads to the verdict file schema."""
    return adjudicated.selectExpr(
        *VERDICT_COLUMNS,
        "record1 AS record1_data",
        "record2 AS record2_data",
        "scores",
        "metadata",
    )


def get_pending_reviews(
    review_payloads: DataFrame, parsed_replies: DataFrame
) -> DataFrame:
    """Return review payloads that have no valid reply, with their ``attempts``, ``last_replied_at`` and ``reason``."""
    reply_stats = parsed_replies.groupBy("payload_id").agg(
        bool_or("is_valid").alias("settled"),
        count_distinct("reply_id").alias("attempts"),
        F.max("replied_at").alias("last_replied_at"),
    )
    pending = (
        review_payloads.join(reply_stats, "payload_id", "left")
        .filter("settled IS NOT TRUE")
        .drop("settled")
    )
    reason = when(isnull("attempts"), "unanswered").otherwise("failed")
    return pending.withColumn("reason", reason).fillna({"attempts": 0})


def summarize_verdicts(adjudicated: DataFrame) -> DataFrame:
    """Compute the pair count, share of all pairs, mean final score and number sent to review for each verdict."""
    counts = adjudicated.groupBy("llm_verdict").agg(
        count("*").alias("pairs"),
        avg("final_score").alias("mean_final_score"),
        count_if(col("band") == "review").alias("sent_to_review"),
    )
    counts = materialize(counts, "verdicts")
    share = col("pairs") / counts.agg(F.sum("pairs")).scalar()
    return counts.select(
        "llm_verdict",
        "pairs",
        share.alias("share"),
        "mean_final_score",
        "sent_to_review",
    )


def compute_verdict_accuracy(verdicts: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the accuracy of each verdict class against the majority human labels."""
    verdict_class = when(
        col("llm_verdict").isin("match", "no_match"), col("llm_verdict")
    ).otherwise("other")
    counts = (
        verdicts.join(majority_labels(labels), PAIR_COLUMNS, "left")
        .groupBy(verdict_class.alias("verdict_class"))
        .agg(
            count("*").alias("pairs"),
            count_if("is_same").alias("labelled_same"),
            count_if(~col("is_same")).alias("labelled_different"),
        )
    )
    correct_count_sql = "CASE verdict_class WHEN 'match' THEN labelled_same WHEN 'no_match' THEN labelled_different END"
    return counts.selectExpr(
        "*",
        f"try_divide({correct_count_sql}, labelled_same + labelled_different) AS accuracy",
    )
