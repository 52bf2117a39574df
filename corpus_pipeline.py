"""Convert raw documents to token IDs: filter, deduplicate, redact, mix and encode."""

from pyspark.sql import DataFrame, SparkSession

from twinsift.llm import stages

STAGES = [
    ("quality_rules", stages.filter_quality),
    ("near_duplicates", stages.deduplicate),
    ("secret_scan", stages.redact),
    ("source_mix", stages.mix),
    ("piece_encoding", stages.encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, passing data between stages as Parquet."""
    return stages.run_stages(spark, sf_dir, STAGES)
