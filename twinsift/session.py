"""Spark session configuration and related helpers."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state is never evicted, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Keep Arrow batches small: Spark and Python each hold several copies, and text values can be large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # A run has hundreds of stages, and iterations and micro-batches reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    # Capturing a call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Number of rows a task can sort or aggregate in memory without spilling.
ROWS_PER_TASK = 300_000


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("twinsift").config(
        map=DEFAULT_SPARK_CONF | (options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a CPU-bound stage, whose cost AQE partition coalescing does not account for.

    Uses one task per core, or ``spark.sql.shuffle.partitions`` if that is set higher.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(int(shuffle_partitions or 1), spark.sparkContext.defaultParallelism)


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return the partition count needed for ``num_rows`` rows, with :func:`get_parallelism` as the minimum."""
    return max(get_parallelism(spark), -(-num_rows // ROWS_PER_TASK))


def repartition_if_needed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file scan by ``keys`` if it has fewer partitions than there are cores."""
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_partitions, *keys)
        if df.rdd.getNumPartitions() < num_partitions
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently to make use of idle task slots."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, using Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)
