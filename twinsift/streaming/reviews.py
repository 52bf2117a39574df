"""Streaming job that joins pairs queued for review with their replies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from twinsift.operators.payloads import is_malformed, parse_payloads
from twinsift.operators.review import assign_payload_bands, parse_replies
from twinsift.session import run_concurrently
from twinsift.settings import ReviewBands
from twinsift.streaming.runner import StreamJob

LINE = "line"
ANSWER = "answer"
MALFORMED = "malformed"
# Timestamps are in epoch microseconds.
EVENT_COLUMNS = ["kind", "at", "reply_id", "text"]


class ReviewVerdicts(StreamJob):
    """Matches each review-band line to its first valid reply within the deadline; until then it is "overdue".

    Replies may arrive at any time, even before their payload line. Each payload therefore has keyed state: its queue
    time and its distinct valid replies. A batch updates only the state of its own payloads and reads no stored table.
    Event time is bucketed into deadline-length periods, and the period is part of the key, which reduces skew from
    payloads with very many replies. Each line is emitted to its own period and the next.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bands: ReviewBands,
        deadline_seconds: int = 3600,
    ):
        super().__init__(spark, folder)
        self.bands = bands
        self.deadline = deadline_seconds * 1_000_000
        self.quarantine = self.table("quarantine")
        self.verdicts = self.table("verdicts")

    def transform(self, lines: DataFrame, replies: DataFrame) -> DataFrame:
        kind = when(is_malformed(), MALFORMED).when(
            col("is_readable") & (col("band") == "review"), LINE
        )
        queued = assign_payload_bands(parse_payloads(lines), self.bands).withColumn(
            "reply_id", lit(0)
        )
        valid_replies = parse_replies(replies).filter("is_valid")
        events = self._events(
            queued,
            kind,
            "queued_at",
            when(kind == MALFORMED, col("line")).otherwise(""),
        ).union(
            self._events(
                valid_replies, lit(ANSWER), "replied_at", to_json(array("llm_verdict"))
            )
        )
        # Give each malformed line its own state key, so replies to its payload do not re-emit it.
        malformed_key = expr(
            f"if(kind = '{MALFORMED}', struct(at, text), NULL) AS malformed"
        )
        state = events.groupBy("payload_id", "period", malformed_key).agg(
            expr(f"max(if(kind = '{LINE}', at, NULL)) AS queued"),
            expr(
                f"collect_set(if(kind = '{ANSWER}', struct(at, reply_id, text), NULL)) AS answers"
            ),
        )
        first_reply = f"array_min(filter(answers, a -> a.at >= queued AND a.at - queued <= {self.deadline})) AS answer"
        return state.selectExpr("payload_id", "malformed", "queued", first_reply)

    def _events(
        self, df: DataFrame, kind: Column, time_column: str, text: Column
    ) -> DataFrame:
        events = df.withColumns(
            {"kind": kind, "at": unix_micros(time_column), "text": text}
        ).dropna(subset=EVENT_COLUMNS)
        event_period = expr(
            f"(at - pmod(at, {self.deadline + 1})) DIV {self.deadline + 1}"
        )
        periods = sequence(
            event_period, event_period + (col("kind") == LINE).cast("int")
        )
        return events.select(
            "payload_id", explode(periods).alias("period"), *EVENT_COLUMNS
        )

    def write_batch(self, batch: DataFrame, version: int) -> None:
        verdict = from_json("answer.text", "array<string>")[0].alias("llm_verdict")
        reply = when(
            isnotnull("answer"), struct("answer.at", "answer.reply_id", verdict)
        ).alias("answer")
        queued_at = timestamp_micros("queued").alias("queued_at")
        verdicts = batch.filter("queued IS NOT NULL").select(
            "payload_id", queued_at, reply
        )
        malformed = batch.filter("malformed IS NOT NULL").selectExpr(
            "payload_id",
            "timestamp_micros(malformed.at) AS queued_at",
            "malformed.text AS line",
        )
        run_concurrently(
            self.spark,
            lambda: self.verdicts.add(verdicts, version),
            lambda: self.quarantine.add(malformed, version),
        )

    def result(self) -> DataFrame:
        first_replies = (
            self.verdicts.read()
            .groupBy("payload_id", "queued_at")
            .agg(F.min("answer").alias("answer"))
        )
        status = when(isnull("answer"), "overdue").otherwise("answered").alias("status")
        return first_replies.select(
            "payload_id", "queued_at", status, "answer.reply_id", "answer.llm_verdict"
        )
