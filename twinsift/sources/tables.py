"""Readers for the vendor tables in a data directory, and explicit schemas for those also read as streams."""

import logging

from pyspark.sql import DataFrame, SparkSession

from twinsift.sources import files

logger = logging.getLogger(__name__)

VENDOR_FEED = (
    "change_id bigint, record_id bigint, change_type string, name string, address string, city string, "
    "phone string, category string, changed_at timestamp, arrived_at timestamp"
)
MATCHER_SCORES = "record1_id bigint, record2_id bigint, score_type string, score double, source string, scored_at timestamp"
PAYLOAD_LINES = "payload_id bigint, queued_at timestamp, line string"
REVIEW_REPLIES = "reply_id bigint, payload_id bigint, record1_id bigint, record2_id bigint, replied_at timestamp, reply_text string"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_table_if_present(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read an optional table. If it is missing, log a warning and return None."""
    if files.exists(spark, f"{data_dir}/{name}.parquet"):
        return read_table(spark, data_dir, name)
    logger.warning("Table %s is missing from %s", name, data_dir)
    return None
