"""Backfills that replay stored tables through streaming jobs, stopping and resuming between input batches."""

from pyspark.sql import DataFrame, SparkSession

from twinsift.jobs.inputs import load_queued_payload_lines, load_raw_replies
from twinsift.settings import (
    VENDOR_BLOCKING_RULES,
    EnsembleSettings,
    MatchSettings,
    ReviewBands,
)
from twinsift.sources import tables
from twinsift.sources.outputs import Outputs
from twinsift.sources.tables import read_table
from twinsift.streaming.feed import (
    CleanFeed,
    DoubleEntries,
    ScreenNewVendors,
    UpsertRecords,
)
from twinsift.streaming.reviews import ReviewVerdicts
from twinsift.streaming.runner import Replay, backfill
from twinsift.streaming.scores import ClusterUpdates, EnsembleScores, MatcherHourly


def stream_clean_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, deduplicate and clean vendor changes as they arrive."""
    job_dir = Outputs(spark, "clean_feed", output_dir).folder
    return backfill(CleanFeed(spark, job_dir), _vendor_feed_replay(spark, data_dir))


def stream_upsert_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge vendor changes into the cleaned master table, handling late and duplicate events."""
    job_dir = Outputs(spark, "live_master", output_dir).folder
    job = UpsertRecords(spark, job_dir, read_table(spark, data_dir, "vendor_records"))
    return backfill(job, _vendor_feed_replay(spark, data_dir))


def stream_screen_new_vendors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match incoming vendors against the master table and emit an alert for each likely duplicate."""
    job_dir = Outputs(spark, "screening", output_dir).folder
    settings = MatchSettings(blocking_rules=VENDOR_BLOCKING_RULES)
    job = ScreenNewVendors(
        spark, job_dir, read_table(spark, data_dir, "vendor_records"), settings
    )
    return backfill(job, _vendor_feed_replay(spark, data_dir))


def stream_double_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect vendors entered under two different IDs within a week."""
    job_dir = Outputs(spark, "double_entries", output_dir).folder
    return backfill(DoubleEntries(spark, job_dir), _vendor_feed_replay(spark, data_dir))


def stream_ensemble_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each pair's final score and match decision as matcher scores arrive asynchronously."""
    job_dir = Outputs(spark, "live_pairs", output_dir).folder
    return backfill(
        EnsembleScores(spark, job_dir, EnsembleSettings()),
        _matcher_scores_replay(spark, data_dir),
    )


def stream_matcher_hourly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each matcher's total, missing and accepted scores in hourly windows."""
    job_dir = Outputs(spark, "matcher_hours", output_dir).folder
    return backfill(
        MatcherHourly(spark, job_dir, accept_from=EnsembleSettings.threshold),
        _matcher_scores_replay(spark, data_dir),
    )


def stream_cluster_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update clusters as high-confidence matches arrive, merging clusters connected by a new match."""
    job_dir = Outputs(spark, "live_clusters", output_dir).folder
    return backfill(
        ClusterUpdates(spark, job_dir, link_from=ReviewBands.auto_match),
        _matcher_scores_replay(spark, data_dir),
    )


def stream_review_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the payload and reply streams, marking pairs with no valid reply within an hour as overdue."""
    job_dir = Outputs(spark, "live_verdicts", output_dir).folder
    payload_source = Replay(
        load_queued_payload_lines(spark, data_dir), tables.PAYLOAD_LINES, "queued_at"
    )
    reply_source = Replay(
        load_raw_replies(spark, data_dir), tables.REVIEW_REPLIES, "replied_at"
    )
    return backfill(
        ReviewVerdicts(spark, job_dir, ReviewBands()), payload_source, reply_source
    )


def _vendor_feed_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(
        read_table(spark, data_dir, "vendor_feed"), tables.VENDOR_FEED, "arrived_at"
    )


def _matcher_scores_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(
        read_table(spark, data_dir, "matcher_scores"),
        tables.MATCHER_SCORES,
        "scored_at",
    )
