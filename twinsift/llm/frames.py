"""Helpers for adding columns to a document DataFrame whose other columns may have arbitrary names."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegralType, NullType, StructType

from twinsift.functions.evaluation import named

DOCUMENT_KEY_COLUMNS = ["place", "version"]
MAX_POSITION = 2**63 - 1
ROWS_PER_CONVERSION = 256
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b""))


def document_key() -> dict[str, Column]:
    """Return the non-null expressions for ``DOCUMENT_KEY_COLUMNS``, which identify and order documents."""
    position = coalesce(col("doc_id").cast("bigint"), lit(MAX_POSITION))
    return dict(zip(DOCUMENT_KEY_COLUMNS, [position, xxhash64(text_bytes())]))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and add the ``DOCUMENT_KEY_COLUMNS``. The ids must be integers."""
    id_type = docs.select("doc_id").schema[0].dataType
    if not isinstance(id_type, IntegralType | NullType):
        raise TypeError(
            f"doc_id orders the documents, so it must hold whole numbers and not {id_type.simpleString()}."
        )
    return docs.select("doc_id", "text").withColumns(document_key())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def columns_except(df: DataFrame, excluded_names: Sequence[str]) -> list[Column]:
    """Return all columns except ``excluded_names``, which must be given in lowercase."""
    return [
        named(column) for column in df.columns if column.lower() not in excluded_names
    ]


def left_join_as_struct(
    df: DataFrame, lookup_df: DataFrame, join_keys: Mapping[str, Column], name: str
) -> DataFrame:
    """Null-safe left join that adds the matching row of ``lookup_df``, or null, as the struct column ``name``.

    The planner broadcasts a stored table if its measured size is small, and splits skewed keys otherwise.
    """
    join_conditions = [
        key.eqNullSafe(col(name)[column]) for column, key in join_keys.items()
    ]
    return df.join(lookup_df.select(struct("*").alias(name)), join_conditions, "left")


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured. The JVM and Python each hold several copies of a batch."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "4m")


def with_computed_columns(
    df: DataFrame, compute: Callable[..., tuple], schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the columns of ``schema`` by applying ``compute`` to the ``inputs`` of each row.

    Only the inputs are sent to the Python workers, as Arrow batches. Each task uses its own copy of ``compute``.
    """
    use_small_batches(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @arrow_udf(output_schema)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_CONVERSION):
                arguments = [
                    column.to_pylist()
                    for column in batch.slice(start, ROWS_PER_CONVERSION).flatten()
                ]
                results = zip(*map(compute, *arguments))
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # The generator blocks predicate pushdown, so filtering on the new columns does not re-evaluate the UDF.
    return df.select(
        *columns_except(df, output_schema.names), inline(array(apply(struct(*inputs))))
    )
