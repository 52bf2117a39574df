"""Pipeline stages that convert raw documents to token ids. Each takes ``(spark, docs, data_dir)``.

Every stage except the last returns the same columns as its input. See each stage's underlying operator for
its handling of nulls, empty texts, duplicate rows, column name collisions and empty tables.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from twinsift.llm.jaccard_join import drop_near_duplicates
from twinsift.llm.mixing import assign_cyclic_weights, mix_sources
from twinsift.llm.piece_model import PieceModel
from twinsift.llm.pieces import encode_pieces
from twinsift.llm.quality import drop_low_quality
from twinsift.llm.secret_scan import build_corpus_scanner, redact_secrets
from twinsift.sources.tables import read_table
from twinsift.workspace import new_folder_path, temporary_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
SOURCE_WEIGHTS = (5, 2, 1)


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or atypical for their language."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. Preserves all rows and null texts."""
    redacted = redact_secrets(docs, build_corpus_scanner(docs))
    return redacted.withColumn("n_chars", length("text")).to(docs.schema.toNullable())


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 5, 2, 1, preserving the word count. Each row appears 0 to 3 times."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each row's piece ``ids``, their byte ``offsets`` and ``n_tokens``. Null texts yield only BOS and EOS."""
    return encode_pieces(docs, PieceModel.load()).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run named stages on ``documents``, writing each stage's output to Parquet and dropping its temporary tables."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in stages:
        output_path = new_folder_path(spark, name)
        with temporary_tables(spark):
            stage_output = stage(spark, docs, data_dir)
            stage_output.write.parquet(output_path)
        docs = spark.read.schema(stage_output.schema).parquet(output_path)
    return docs
