"""Base class for streaming jobs, and utilities to backfill them from a stored table.

These jobs accept arbitrarily late data, so they set no watermark and retain state indefinitely.
Use the RocksDB state store, as configured by :func:`twinsift.session.build_session`.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from twinsift.session import run_concurrently
from twinsift.sources.versioned_table import VersionedTable
from twinsift.workspace import new_folder_path, temporary_tables


class StreamJob(ABC):
    """A streaming job that maintains tables in ``folder`` and resumes from its checkpoint on restart.

    Each micro-batch writes its tables under its own version number, so replaying a batch after a
    crash neither loses nor duplicates rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's transformations to the input streams."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, version: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process the available input and stop, or run indefinitely given a trigger interval like ``"1 minute"``."""
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    def table(
        self, name: str, keys: Sequence[str] = (), precedence: Sequence[Column] = ()
    ) -> VersionedTable:
        """Return the named versioned table in the job's directory."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", keys, precedence)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # State is committed only when the batch is fully consumed. This must happen even if the writes are
        # skipped as already committed, and only once if there are several writes.
        batch.persist()
        try:
            batch.write.format("noop").mode("append").save()
            with temporary_tables(self.spark):
                self.write_batch(batch, batch_id + 1)
        finally:
            batch.unpersist()


class Replay:
    """Replays a stored table into a stream source directory in roughly equal chunks, ordered by a timestamp column."""

    def __init__(
        self, df: DataFrame, schema: str, arrival_column: str, num_chunks: int = 3
    ):
        self.rows = df
        self.schema = schema
        self.deliveries = num_chunks
        self.arrival = col(arrival_column)
        self.inbox = new_folder_path(df.sparkSession, "inbox")
        probabilities = [index / num_chunks for index in range(1, num_chunks + 1)]
        quantiles = df.agg(
            percentile_approx(unix_micros(self.arrival), probabilities, 100)
        ).first()[0]
        self.borders = [
            timestamp_micros(lit(boundary))
            for boundary in quantiles or [0] * num_chunks
        ]

    def deliver(self, index: int) -> None:
        """Append one chunk to the source directory. Rows with a null timestamp go in the first chunk."""
        chunk = self.rows
        if index > 0:
            chunk = chunk.filter(self.arrival > self.borders[index - 1])
        if index < self.deliveries - 1:
            chunk = chunk.filter(
                self.arrival.isNull() | (self.arrival <= self.borders[index])
            )
        chunk.write.mode("append").parquet(self.inbox)

    def stream(self) -> DataFrame:
        """Read the source directory as a stream with the declared schema."""
        return self.rows.sparkSession.readStream.schema(self.schema).parquet(self.inbox)


def backfill(job: StreamJob, *replays: Replay) -> DataFrame:
    """Backfill a job in a new directory, simulating a schedule by running it to completion after each chunk."""
    for index in range(max(replay.deliveries for replay in replays)):
        write_tasks = [
            partial(replay.deliver, index)
            for replay in replays
            if index < replay.deliveries
        ]
        run_concurrently(job.spark, *write_tasks)
        job.start(*[replay.stream() for replay in replays]).awaitTermination()
    return job.result()
