"""Jobs that clean, profile and maintain the vendor master."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from twinsift.jobs.inputs import load_cleaned_vendors
from twinsift.operators.cleaning import (
    clean_records,
    estimate_distinct,
    profile_columns,
    require_unique_ids,
)
from twinsift.operators.matchers.equality import with_exact_duplicate_groups
from twinsift.operators.upserts import MASTER_COLUMNS, apply_feed, invalid_changes
from twinsift.session import run_concurrently
from twinsift.settings import MATCH_COLUMNS, VENDOR_COLUMNS
from twinsift.sources.outputs import Outputs, publishing
from twinsift.sources.tables import read_table
from twinsift.sources.versioned_table import VersionedTable


@publishing
def preprocess_records(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Clean the match columns, drop the records that cannot be matched, and write the rest as CSV."""
    records = read_table(spark, data_dir, "vendor_records")
    cleaned = clean_records(records)
    input_count = require_unique_ids(records)
    output_count = outputs.csv(cleaned, "cleaned_records")
    outputs.report(
        rows_loaded=input_count,
        columns_loaded=len(records.columns),
        rows_kept=output_count,
    )
    return cleaned


def profile_input_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column before matching: missing value count, distinct count and most frequent value."""
    return profile_columns(
        read_table(spark, data_dir, "vendor_records"), VENDOR_COLUMNS
    )


def approx_distinct_vendors_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct name, address and vendor counts per city to show where duplicates are concentrated."""
    columns_by_metric = {
        "distinct_names": ["name"],
        "distinct_addresses": ["address"],
        "distinct_vendors": ["name", "address"],
    }
    return estimate_distinct(
        load_cleaned_vendors(spark, data_dir), "city", columns_by_metric
    )


@publishing
def exact_duplicate_groups(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Map each vendor to the lowest ID with identical match values, and write the deduplicated records."""
    grouped = with_exact_duplicate_groups(
        load_cleaned_vendors(spark, data_dir), MATCH_COLUMNS
    )
    grouped = outputs.table(
        grouped.withColumn("is_duplicate", col("record_id") != col("kept_id")), "groups"
    )
    outputs.table(
        grouped.filter("NOT is_duplicate").select(*MASTER_COLUMNS), "kept_records"
    )
    return grouped.select("record_id", "kept_id", "group_size", "is_duplicate")


@publishing
def upsert_vendor_records(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Merge the change feed into the master table (seeded from the vendor table) and quarantine invalid changes."""
    feed = read_table(spark, data_dir, "vendor_feed")
    master = VersionedTable(spark, f"{outputs.root}/master")
    current_records = (
        read_table(spark, data_dir, "vendor_records")
        if master.version is None
        else master.read()
    )
    updated_records, quarantined_count = run_concurrently(
        spark,
        lambda: master.replace(
            apply_feed(current_records, feed), check=require_unique_ids
        ),
        lambda: outputs.json_lines(invalid_changes(feed), "invalid_changes"),
    )
    outputs.report(invalid_changes=quarantined_count)
    return updated_records
