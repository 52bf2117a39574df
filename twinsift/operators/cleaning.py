"""Validation, id assignment, cleaning and profiling of records before matching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    input_file_block_start,
    input_file_name,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from twinsift.functions.evaluation import with_columns_once
from twinsift.functions.text import MISSING_TOKENS, to_comparable_text, strip_and_lower
from twinsift.operators.ordering import with_row_number
from twinsift.session import create_small_dataframe
from twinsift.settings import MATCH_COLUMNS

# 2^14 registers: a standard error under 1%, and exact for small counts.
SKETCH_PRECISION = 14


def require_columns(records: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``ValueError`` listing any match columns that are missing or have a dot in their name."""
    missing = [column for column in columns if column not in records.columns]
    if missing:
        raise ValueError(
            f"Match columns {missing} are not among the input's columns {records.columns}."
        )
    dotted = [column for column in columns if "." in column]
    if dotted:
        raise ValueError(
            f"Rename the match columns {dotted}: their names must not contain a dot."
        )


def require_unique_ids(records: DataFrame) -> int:
    """Raise ``ValueError`` if any ``record_id`` is null or duplicated; otherwise return the record count."""
    is_invalid = expr("count > 1 OR record_id IS NULL")
    n_records, n_invalid, example_id = (
        records.groupBy("record_id")
        .count()
        .agg(
            F.sum("count"),
            count_if(is_invalid),
            F.min(when(is_invalid, col("record_id"))),
        )
        .first()
    )
    if n_invalid:
        raise ValueError(
            f"Record ids must be unique and not null, but {n_invalid} are not, such as {example_id}."
        )
    return n_records or 0


def with_record_ids(records: DataFrame, id_column: str = "record_id") -> DataFrame:
    """Rename ``id_column`` to ``record_id``, or assign sequential ids from 1 in file order if it is absent."""
    if id_column in records.columns:
        if id_column != "record_id" and "record_id" in records.columns:
            raise ValueError(
                f"The id column '{id_column}' clashes with another column named record_id."
            )
        return records.withColumnRenamed(id_column, "record_id")
    file_position = struct(
        input_file_name(), input_file_block_start(), monotonically_increasing_id()
    )
    return with_row_number(
        records.withColumn("_place", file_position), ["_place"], "record_id"
    ).drop("_place")


def clean_columns(
    records: DataFrame,
    columns: Sequence[str],
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Cast the columns to trimmed, lowercase strings and replace missing-value placeholders with null."""
    require_columns(records, columns)
    normalized = with_columns_once(
        records, {name: strip_and_lower(col(name).cast("string")) for name in columns}
    )
    return (
        normalized.replace(list(missing_tokens), None, list(columns))
        if missing_tokens
        else normalized
    )


def clean_records(
    records: DataFrame,
    columns: Sequence[str] = MATCH_COLUMNS,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    drop_if_missing: str = "any",
) -> DataFrame:
    """Clean the match columns and drop records where ``any`` (or ``all``) of them are null."""
    return clean_columns(records, columns, missing_tokens).dropna(
        how=drop_if_missing, subset=list(columns)
    )


def normalize_match_columns(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the columns to normalized text, with nulls as empty strings, so matchers also work on raw records."""
    require_columns(records, columns)
    return with_columns_once(
        records, {name: to_comparable_text(name) for name in columns}
    )


def profile_columns(
    records: DataFrame, columns: Sequence[str], required: Sequence[str] = MATCH_COLUMNS
) -> DataFrame:
    """Profile each column: rows loaded and kept, null, missing and distinct counts, maximum length and top value."""
    flagged = records.withColumn(
        "_nulls", struct(*[isnull(name).alias(name) for name in columns])
    )
    cleaned = clean_columns(flagged, list(dict.fromkeys([*columns, *required])))
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("value"),
            col("_nulls")[name].alias("was_null"),
        )
        for name in columns
    ]
    value_counts = (
        cleaned.withColumn("kept", concat(*required).isNotNull())
        .select("kept", inline(array(*column_structs)))
        .groupBy("column_name", "value")
        .agg(
            count("*").alias("records"),
            count_if("kept").alias("kept"),
            count_if("was_null").alias("nulls"),
        )
    )
    # Add a zero-count row per column so that every column is profiled even when the input is empty.
    zero_counts = create_small_dataframe(
        records.sparkSession,
        [(name, None, 0, 0, 0) for name in columns],
        value_counts.schema.toDDL(),
    )
    most_frequent = F.min(
        when(isnotnull("value"), struct((-col("records")).alias("rarity"), "value"))
    )
    return (
        value_counts.unionByName(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum("records").alias("rows_loaded"),
            F.sum("kept").alias("rows_kept"),
            F.sum("nulls").alias("null_values"),
            F.sum(when(isnull("value"), col("records"))).alias("missing_values"),
            count("value").alias("distinct_values"),
            F.max(length("value")).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )
    )


def estimate_distinct(
    records: DataFrame, group_column: str, column_sets: dict[str, Sequence[str]]
) -> DataFrame:
    """Return each group's ``records`` count and a HyperLogLog distinct count for each named set of columns."""

    def estimate(columns: Sequence[str]) -> Column:
        sketch = hll_sketch_agg(xxhash64(*columns), SKETCH_PRECISION)
        return least(hll_sketch_estimate(sketch), count("*"))

    estimates = [estimate(columns).alias(name) for name, columns in column_sets.items()]
    return records.groupBy(group_column).agg(count("*").alias("records"), *estimates)
