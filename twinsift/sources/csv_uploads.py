"""Load uploaded CSV files that have per-file headers and no record ids.

Spark's CSV reader assumes one header per folder, silently repairs malformed quoting and does not expose line
numbers. Uploads are therefore read as text lines and parsed with column expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    concat,
    count,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
)

from twinsift.functions.text import NON_WHITESPACE_PATTERN
from twinsift.operators.ordering import with_row_number
from twinsift.settings import InputSettings
from twinsift.sources import files
from twinsift.workspace import materialize

# An RFC 4180 field. Possessive quantifiers prevent a stack overflow on long lines.
CSV_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^",]*+'
BOM_PATTERN = r"^\x{FEFF}"


@dataclass(frozen=True)
class Uploads:
    """Parse results: records from accepted files, files missing required columns, and lines with malformed quoting."""

    records: DataFrame
    rejected_files: DataFrame
    broken_lines: DataFrame


def read_upload_lines(
    spark: SparkSession, source: InputSettings, id_pattern: str = "([^/]+)$"
) -> DataFrame:
    """Read all uploads as ``file_id``, ``line_no`` and ``line`` rows. Large files are read in splits.

    ``id_pattern`` extracts the id from the file path and defaults to the file name. Files that share an id are
    treated as parts of one upload, ordered by file name.
    """
    if source.format != "csv":
        raise ValueError(f"Uploads must be CSV files, not '{source.format}'.")
    lines = spark.read.text(
        files.require_path(spark, source.path), lineSep="\n", recursiveFileLookup=True
    ).select(
        regexp_extract("_metadata.file_path", id_pattern, 1).alias("file_id"),
        struct("_metadata.file_name", "_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("slot"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    lines = materialize(lines, "lines")
    splits = lines.groupBy("file_id", "split").agg(
        count("*").alias("lines"), F.max("slot").alias("last_slot")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_id").orderBy("split"))
    offsets = materialize(
        splits.select(
            "file_id", "split", (last_line_no - col("last_slot")).alias("shift")
        ),
        "splits",
    )
    return lines.join(offsets, ["file_id", "split"]).selectExpr(
        "file_id", "slot + shift AS line_no", "line"
    )


def parse_uploads(
    lines: DataFrame, columns: Sequence[str], required_columns: Sequence[str]
) -> Uploads:
    """Parse ``file_id``, ``line_no`` and ``line`` rows into records with the given string ``columns``.

    ``record_id`` numbers the data lines within a file, and ``overall_id`` across all accepted files.
    Malformed lines still consume ids, so that ids remain stable once those lines are fixed.
    """
    non_blank_lines = lines.filter(col("line").rlike(NON_WHITESPACE_PATTERN))
    headers = materialize(
        _parse_headers(non_blank_lines, columns, required_columns), "headers"
    )
    has_valid_header = size("missing_columns") == 0
    data_lines = _number_data_lines(
        non_blank_lines.join(
            headers.filter(has_valid_header).drop("missing_columns"), "file_id"
        )
    )

    is_well_formed = col("line").rlike(
        rf"^(?:{CSV_FIELD_PATTERN})(?:,(?:{CSV_FIELD_PATTERN}))*+\z"
    )
    value_columns = [
        get("values", col("places")[index] - 1).alias(column)
        for index, column in enumerate(columns)
    ]
    parsed_lines = data_lines.filter(is_well_formed).withColumn(
        "values", _fields(col("line"))
    )
    return Uploads(
        records=parsed_lines.select(
            "file_id", "record_id", "overall_id", *value_columns
        ),
        rejected_files=headers.filter(~has_valid_header).select(
            "file_id", "missing_columns"
        ),
        broken_lines=data_lines.filter(~is_well_formed).select(
            "file_id", "line_no", "line"
        ),
    )


def _parse_headers(
    lines: DataFrame, columns: Sequence[str], required_columns: Sequence[str]
) -> DataFrame:
    """Return each file's ``header_no``, ``places`` (1-based column positions, 0 if absent) and ``missing_columns``."""
    header = regexp_replace(min_by("line", "line_no"), BOM_PATTERN, "")
    headers = lines.groupBy("file_id").agg(
        F.min("line_no").alias("header_no"), _fields(header).alias("names")
    )
    return headers.select(
        "file_id",
        "header_no",
        array(
            *[array_position("names", column).cast("int") for column in columns]
        ).alias("places"),
        array_except(lit(list(required_columns)), "names").alias("missing_columns"),
    )


def _number_data_lines(lines: DataFrame) -> DataFrame:
    """Assign ``record_id`` and ``overall_id`` to data lines. Headers are numbered too, to get each file's offset."""
    numbered = with_row_number(lines, ["file_id", "line_no"], "position")
    headers = numbered.filter("line_no = header_no").selectExpr(
        "file_id", "position AS header_position"
    )
    data_lines = numbered.filter("line_no != header_no").join(
        with_row_number(headers, ["file_id"], "headers_so_far"), "file_id"
    )
    return data_lines.selectExpr(
        "*",
        "position - header_position AS record_id",
        "position - headers_so_far AS overall_id",
    )


def _fields(line: Column) -> Column:
    """Split a line into unquoted values, stopping at the first malformed field. Empty values become null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(regexp_replace(field, r'^"|"\z', ""), lit('""'), lit('"'))
        return when(~field.isin("", '""'), unescaped)

    return transform(
        regexp_extract_all(concat(line, lit(",")), lit(rf"\G({CSV_FIELD_PATTERN}),")),
        unquote,
    )
