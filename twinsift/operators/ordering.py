"""Ranking and global row numbering without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from twinsift.session import create_small_dataframe
from twinsift.workspace import materialize


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a global 1-based row number. ``order_by`` must define an ordering with no ties.

    The rows are range-partitioned, sorted and materialized, so the numbering stays stable after executor
    loss. Only one summary row per partition is collected and broadcast.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        "_range": spark_partition_id(),
        "_slot": monotonically_increasing_id(),
    }
    materialized = materialize(sorted_df.withColumns(id_columns), "sorted")
    partition_stats = sorted(
        materialized.groupBy("_range").agg(F.min("_slot"), count("*")).collect()
    )
    start_numbers = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=1
    )
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(partition_stats, start_numbers)
    ]
    joined = materialized.join(
        broadcast(
            create_small_dataframe(
                df.sparkSession, offsets, "_range int, _shift bigint"
            )
        ),
        "_range",
    )
    return joined.withColumn(output_column, col("_slot") + col("_shift")).drop(
        "_range", "_slot", "_shift"
    )


def get_top_n(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, rank_column: str
) -> DataFrame:
    """Return the top ``limit`` rows, with a 1-based rank as the first column."""
    # After the limit, the few remaining rows form one sorted partition, so these ids are consecutive from 0.
    rank = (monotonically_increasing_id() + 1).cast("int")
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .coalesce(1)
        .sortWithinPartitions(*order_by)
        .select(rank.alias(rank_column), "*")
    )


def get_top_n_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group. Spark applies the limit before the shuffle, which reduces skew."""
    ranked = df.withColumn(
        rank_column,
        row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by)),
    )
    return ranked.filter(col(rank_column) <= limit)
