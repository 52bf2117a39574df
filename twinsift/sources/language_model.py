"""Call a hosted language model from the executors."""

import json
import os
import secrets
import threading
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinsift.session import get_parallelism
from twinsift.settings import ModelSettings
from twinsift.sources.rate_limit import RateLimiter, retry_after
from twinsift.sources.reply_journal import ENTRY, Reply, recall, record

# Takes a system message and a prompt, and returns the reply text.
LanguageModel = Callable[[str, str], str]

REQUEST_COLUMNS = ["system_message", "prompt"]
CALL_COLUMNS = [*REQUEST_COLUMNS, ENTRY]
AUTH_ERROR_COLUMN = "refusal"
REPLY_SCHEMA = f"reply_id bigint, replied_at timestamp, reply_text string, call_error string, {AUTH_ERROR_COLUMN} string"
# Treat the quota as exhausted once the total Retry-After delay for a single call exceeds this.
MAX_WAIT_SECONDS = 600

# Spark config key whose value is a JSON object of ModelSettings fields.
MODEL_CONF_KEY = "spark.twinsift.languageModel"
TRANSIENT_STATUSES = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
AUTH_ERROR_STATUSES = (HTTPStatus.UNAUTHORIZED, HTTPStatus.FORBIDDEN)


@dataclass(frozen=True)
class ChatCompletionsClient:
    """Client for a chat-completions endpoint. Raises ``PermissionError`` if the API key is missing or rejected."""

    settings: ModelSettings

    def __post_init__(self):
        self._key()

    def __call__(self, system_message: str, prompt: str) -> str:
        request = self.request(system_message, prompt)
        try:
            with urllib.request.urlopen(
                request, timeout=self.settings.timeout_seconds
            ) as response:
                return json.load(response)["choices"][0]["message"]["content"]
        except urllib.error.HTTPError as error:
            if error.code in AUTH_ERROR_STATUSES:
                raise PermissionError(
                    f"The endpoint refused the API key with status {error.code}."
                ) from error
            raise

    def request(self, system_message: str, prompt: str) -> urllib.request.Request:
        """Build the HTTP request. The API key is read here so that it is never serialized into a task or plan."""
        settings, api_key = self.settings, self._key()
        options = {
            "model": settings.model,
            "temperature": settings.temperature,
            "max_tokens": settings.max_tokens,
        }
        body = {
            "messages": [
                {"role": "system", "content": system_message},
                {"role": "user", "content": prompt},
            ]
        }
        body |= {name: value for name, value in options.items() if value is not None}
        credential = (
            f"Bearer {api_key}"
            if settings.api_key_header == "Authorization"
            else api_key
        )
        request = urllib.request.Request(
            settings.url,
            json.dumps(body).encode(),
            {"Content-Type": "application/json"},
        )
        request.add_unredirected_header(settings.api_key_header, credential)
        return request

    def _key(self) -> str:
        if api_key := os.environ.get(self.settings.api_key_env_var):
            return api_key
        raise PermissionError(
            f"The environment variable {self.settings.api_key_env_var} holds no API key."
        )


def get_configured_model(spark: SparkSession) -> ChatCompletionsClient | None:
    """Return a client for the model in the Spark session config, or None if none is configured."""
    settings_json = spark.conf.get(MODEL_CONF_KEY, None)
    return (
        ChatCompletionsClient(ModelSettings(**json.loads(settings_json)))
        if settings_json
        else None
    )


def call_with_retries(
    model: LanguageModel,
    system_message: str,
    prompt: str,
    max_attempts: int = 3,
    pause: float = 1.0,
    limiter: RateLimiter | None = None,
) -> tuple[str | None, str | None]:
    """Return ``(reply, None)`` or ``(None, error_message)``, retrying transient failures with exponential backoff.

    ``Retry-After`` delays are respected and do not count as attempts. Each delay blocks all calls sharing ``limiter``.
    A rejected API key or an exhausted quota would fail every other call too, so both raise ``PermissionError``.
    """
    limiter = limiter or RateLimiter()
    failures = 0
    total_wait = 0.0
    while True:
        limiter.wait()
        try:
            return model(system_message, prompt), None
        except PermissionError:
            raise
        except Exception as error:
            retry_delay = retry_after(getattr(error, "headers", None))
            failures, total_wait = failures + (not retry_delay), total_wait + (
                retry_delay or 0
            )
            if failures >= max_attempts or not _is_transient(error):
                return None, f"{type(error).__name__}: {error}"
            if total_wait > MAX_WAIT_SECONDS:
                raise PermissionError(
                    f"The endpoint has asked to wait {total_wait:.0f} seconds for one call."
                ) from error
            limiter.hold(retry_delay or pause * 2 ** (failures - 1))


def ask_model(
    requests: DataFrame,
    model: LanguageModel,
    tasks: int | None = None,
    calls_per_task: int = 4,
    calls_per_minute: float | None = None,
) -> DataFrame:
    """Call the model for each row, replacing ``system_message`` and ``prompt`` with the ``REPLY_SCHEMA`` columns.

    A failed call sets ``call_error`` instead of ``reply_text``. After an auth or quota error, a task stops calling
    and returns its replies so far, plus a row with ``refusal`` set. At most ``tasks * calls_per_task`` calls run
    concurrently. The ``calls_per_minute`` limit is shared across tasks and defaults to the hosted model's setting.
    Replies to rows with a ``journal_entry`` are cached (see ``reply_journal``) and billed once. Other rows are
    billed again on every Spark action, so write the result once and read it back.
    """
    requests = (
        requests
        if ENTRY in requests.columns
        else requests.withColumn(ENTRY, lit(None).cast("string"))
    )
    reply_schema, tasks = StructType.fromDDL(REPLY_SCHEMA), tasks or get_parallelism(
        requests.sparkSession
    )
    output_schema = StructType([*requests.drop(*CALL_COLUMNS).schema, *reply_schema])
    arrow_schema = to_arrow_schema(reply_schema)
    rate_limit = calls_per_minute or (
        model.settings.calls_per_minute
        if isinstance(model, ChatCompletionsClient)
        else None
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        limiter = RateLimiter(rate_limit and rate_limit / tasks)
        stop_event = threading.Event()
        # Stagger the tasks to avoid an initial burst of calls.
        limiter.hold(limiter.interval * TaskContext.get().partitionId() / tasks)

        def fetch_reply(
            system_message: str, prompt: str, journal_entry: str | None
        ) -> Reply | None:
            if journal_entry and (cached_reply := recall(journal_entry)):
                return cached_reply
            if stop_event.is_set():
                return None
            try:
                result = (
                    *call_with_retries(model, system_message, prompt, limiter=limiter),
                    None,
                )
            except PermissionError as error:
                stop_event.set()
                result = None, None, str(error) or repr(error)
            reply = Reply(secrets.randbits(63), datetime.now(UTC), *result)
            if journal_entry and reply.reply_text is not None:
                record(journal_entry, reply)
            return reply

        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                replies = list(
                    pool.map(
                        fetch_reply, *batch.select(CALL_COLUMNS).to_pydict().values()
                    )
                )
                if any(replies):
                    processed_rows = batch.drop_columns(CALL_COLUMNS).filter(
                        pa.array(map(bool, replies))
                    )
                    reply_columns = [
                        pa.array(values, dtype)
                        for values, dtype in zip(
                            zip(*filter(None, replies)), arrow_schema.types
                        )
                    ]
                    yield pa.record_batch(
                        [*processed_rows.columns, *reply_columns],
                        names=output_schema.names,
                    )

    return requests.repartition(tasks, *requests.columns).mapInArrow(
        process_partition, output_schema
    )


def _is_transient(error: Exception) -> bool:
    if isinstance(error, urllib.error.HTTPError):
        return (
            error.code in TRANSIENT_STATUSES
            or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
        )
    return isinstance(error, OSError)
