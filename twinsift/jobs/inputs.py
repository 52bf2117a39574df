"""Shared input loaders for the vendor jobs."""

from pyspark.sql import DataFrame, SparkSession

from twinsift.operators.cleaning import clean_records
from twinsift.operators.ensemble import final_pairs, merge_scores
from twinsift.operators.labels import labelled_records
from twinsift.session import repartition_if_needed
from twinsift.settings import MATCH_COLUMNS, EnsembleSettings
from twinsift.sources.tables import read_table


def load_cleaned_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load vendors with name, address and city normalized, dropping records that lack any of the three."""
    return clean_records(
        repartition_if_needed(
            read_table(spark, data_dir, "vendor_records"), "record_id"
        )
    )


def load_labelled_vendor_pairs(
    spark: SparkSession, data_dir: str, vendors_df: DataFrame
) -> DataFrame:
    """Load the labelled pairs whose records are in ``vendors_df``, with the match columns of both records."""
    return labelled_records(
        read_table(spark, data_dir, "pair_labels"), vendors_df, MATCH_COLUMNS
    )


def load_queued_payload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payload lines queued for review, repartitioning if needed for parallel parsing."""
    return repartition_if_needed(
        read_table(spark, data_dir, "payload_lines"), "payload_id"
    )


def load_raw_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw LLM replies, repartitioning if needed for parallel parsing."""
    return repartition_if_needed(
        read_table(spark, data_dir, "review_replies"), "reply_id"
    )


def compute_default_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final score and match decision for each scored pair using the default ensemble."""
    return final_pairs(
        merge_scores(read_table(spark, data_dir, "matcher_scores")), EnsembleSettings()
    )
