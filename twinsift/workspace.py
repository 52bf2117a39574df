"""Manage intermediate tables in the cluster's shared folder.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. These tables survive executor loss,
support column pruning, and give the optimizer accurate size statistics.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from twinsift.sources import files

SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)
_cleanup_lock = threading.Lock()
_previous_cleanup_settings: dict[SparkSession, list[str]] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a local session without one gets a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="twinsift-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared folder."""
    parent = (
        _temporary_folder.get()
        or f"{get_shared_folder(spark)}/twinsift-{spark.sparkContext.applicationId}"
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Write tables materialized in this context to a temporary directory, and delete them on exit.

    Yields a list. Append a DataFrame to it to retain the tables that the DataFrame reads.
    """
    folder = new_folder_path(spark, "temporary")
    results = []
    token = _temporary_folder.set(folder)
    try:
        yield results
    finally:
        _temporary_folder.reset(token)
        referenced = {
            file.split("/")[-2] for result in results for file in result.inputFiles()
        }
        tables = files.glob(spark, f"{folder}/*")
        unreferenced = [
            table for table in tables if table.split("/")[-1] not in referenced
        ]
        for path in unreferenced if len(unreferenced) < len(tables) else [folder]:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach a row count metric to ``df``, available as ``observation.get["rows"]`` once it is written."""
    observation = Observation()
    return df.observe(observation, count("*").alias("rows")), observation


def materialize(df: DataFrame, prefix: str = "stage") -> DataFrame:
    """Compute ``df`` once and return a DataFrame that reads the stored result."""
    spark = df.sparkSession
    path = new_folder_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(
    df: DataFrame, prefix: str = "stage"
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    observed, observation = observe_row_count(df)
    return materialize(observed, prefix), observation.get["rows"]


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` in the shared folder and clean up the shuffle files used to compute it."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, prefix)


def store_with_count(df: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Like :func:`store`, but also return the row count."""
    with freeing_shuffles(df.sparkSession):
        return materialize_with_count(df, prefix)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each action in this context as soon as the action completes.

    With concurrent threads, the last to exit restores the original setting.
    """
    with _cleanup_lock:
        _previous_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_CONF_KEY)
        )
        spark.conf.set(SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(
                SHUFFLE_CLEANUP_CONF_KEY, _previous_cleanup_settings[spark].pop()
            )
            if not _previous_cleanup_settings[spark]:
                del _previous_cleanup_settings[spark]
