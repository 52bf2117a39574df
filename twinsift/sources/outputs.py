"""The files that a job leaves behind.

Each run writes into a folder of its own. Only when the whole run has finished does one small file,
``<root>/published/<job>/<time>.json``, list where its outputs are. The newest such file is in force. A run
thus replaces the earlier one as a whole, a failed run changes nothing, and nothing under a path that the
user gave is ever deleted.
"""

import inspect
import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial, wraps

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import DataType, StructType

from twinsift.functions.evaluation import named
from twinsift.session import run_concurrently
from twinsift.sources import files
from twinsift.workspace import (
    observe_row_count,
    new_folder_path,
    get_shared_folder,
    temporary_tables,
)

logger = logging.getLogger(__name__)

SaveFunction = Callable[[DataFrameWriter, str], None]

# RFC 4180 quoting, with values and timestamps kept as they are.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def get_latest_output_path(spark: SparkSession, root: str, name: str) -> str:
    """The path of the named output of a run that is in force; of several jobs that have one, the last to finish."""
    pointers = [
        path.rsplit("/", 2)[1:]
        for path in files.glob(spark, f"{root}/published/*/*.json")
    ]
    for job, pointer in sorted(
        dict(pointers).items(), key=lambda newest: newest[1], reverse=True
    ):
        outputs = json.loads(
            files.read_text(spark, f"{root}/published/{job}/{pointer}")
        )
        if name in outputs:
            return outputs[name]
    raise FileNotFoundError(f"No finished run in {root} has an output '{name}'.")


def flatten(rows: DataFrame) -> DataFrame:
    """Replace structs by columns with dotted names, after the columns that are plain already."""

    def leaves(name: str, column: Column, kind: DataType) -> Iterator[Column]:
        if isinstance(kind, StructType):
            for inner in kind:
                yield from leaves(
                    f"{name}.{inner.name}", column[inner.name], inner.dataType
                )
        else:
            yield column.alias(name)

    fields = sorted(
        rows.schema, key=lambda field: isinstance(field.dataType, StructType)
    )
    return rows.select(
        [
            leaf
            for top in fields
            for leaf in leaves(top.name, named(top.name), top.dataType)
        ]
    )


class Outputs:
    """The outputs of one run of a job. Without a ``root`` they go to a new folder beside the shared workspace.

    ``places`` gives outputs a path of their own, to which they are copied when the run is published. A text is one
    file there. A table is a folder of numbered files, all of which each run writes anew, so the folder holds the
    rows of the latest run and no others. Files with other names are left alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        root: str | None = None,
        places: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.job = job
        self.run = f"{job}-{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:6]}"
        self.root = root or f"{get_shared_folder(spark)}/twinsift-results/{self.run}"
        self.folder = f"{self.root}/{self.run}"
        self.places = places or {}
        self._written: dict[str, str] = {}
        self._texts: dict[str, str] = {}
        self._tables: dict[str, tuple[StructType, SaveFunction]] = {}

    def path(self, name: str) -> str:
        """Where this run writes the named output."""
        return f"{self.folder}/{name}"

    def record(self, name: str) -> None:
        """Note that the named output is complete."""
        self._written[name] = self.path(name)

    def publish(self) -> None:
        """Put all recorded outputs in force at once, in place of those of the job's earlier runs."""
        for name in self._texts.keys() & self.places.keys():
            files.write_text(self.spark, self.places[name], self._texts[name])
        run_concurrently(
            self.spark,
            *[
                partial(self._place, name)
                for name in self._tables.keys() & self.places.keys()
            ],
        )
        pointer = f"{self.root}/published/{self.job}/{datetime.now(UTC):%Y%m%d-%H%M%S-%f}.json"
        files.write_text_atomically(
            self.spark,
            pointer,
            json.dumps(self._written, indent=2, sort_keys=True) + "\n",
        )

    def table(
        self, rows: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write Parquet and return a DataFrame that reads it."""
        self._save(
            rows, name, partial(DataFrameWriter.parquet, partitionBy=list(partition_by))
        )
        return (
            self.spark.read.schema(rows.schema)
            .parquet(self.path(name))
            .to(rows.schema.toNullable())
        )

    def csv(self, rows: DataFrame, name: str, partition_by: Sequence[str] = ()) -> int:
        """Write CSV with a header and return the number of rows."""
        observed, observation = observe_row_count(rows)
        self._save(
            observed,
            name,
            lambda to, path: to.options(**CSV_OPTIONS)
            .partitionBy(list(partition_by))
            .csv(path),
        )
        return observation.get["rows"]

    def csv_and_read(self, rows: DataFrame, name: str) -> tuple[DataFrame, int]:
        """Write rows without line breaks in their values as CSV; return them read back, and their number."""
        written = self.csv(rows, name)
        return (
            self.spark.read.schema(rows.schema)
            .options(**CSV_OPTIONS)
            .csv(self.path(name)),
            written,
        )

    def lines(self, rows: DataFrame, name: str) -> int:
        """Write a single text column, one line per row, and return the number of lines."""
        observed, observation = observe_row_count(rows)
        self._save(observed, name, DataFrameWriter.text)
        return observation.get["rows"]

    def json_lines(self, rows: DataFrame, name: str) -> int:
        """Write each row as one JSON object, nulls included, and return the number of lines."""
        return self.lines(
            rows.select(to_json(struct("*"), {"ignoreNullFields": "false"})), name
        )

    def text(self, text: str, name: str) -> None:
        """Write one small text file."""
        self._texts[name] = text
        files.write_text(self.spark, self.path(name), text)
        self.record(name)

    def report(self, **figures: object) -> None:
        """Log the job's figures and keep them as ``figures.json``."""
        logger.info("%s: %s", self.job, json.dumps(figures, default=str))
        self.text(json.dumps(figures, indent=2, default=str) + "\n", "figures.json")

    def _save(self, rows: DataFrame, name: str, save: SaveFunction) -> None:
        save(rows.write, self.path(name))
        self._tables[name] = rows.schema, save
        self.record(name)

    def _place(self, name: str) -> None:
        """Copy a table to its own path. The numbered files there for which it has no rows get a table of none."""
        place, parts = self.places[name], files.glob(
            self.spark, f"{self.path(name)}/part-*"
        )
        ending = f"twinsift.{parts[0].rpartition('.')[2]}"
        spare = len(files.glob(self.spark, f"{place}/part-*-{ending}")) - len(parts)
        if spare > 0:
            (schema, save), blank = self._tables[name], new_folder_path(
                self.spark, "blank"
            )
            save(self.spark.createDataFrame([], schema).limit(0).write, blank)
            parts += files.glob(self.spark, f"{blank}/part-*")[:1] * spare
        files.copy_files(
            self.spark,
            {
                f"{place}/part-{number:05d}-{ending}": part
                for number, part in enumerate(parts)
            },
        )


def publishing(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Turn a job of ``(spark, data_dir, outputs)`` into one that takes an optional ``output_dir`` instead.

    The outputs are published if the job returns. Intermediate tables that its result does not read are freed.
    """

    @wraps(job)
    def run(
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        *more,
        **options,
    ) -> DataFrame:
        outputs = Outputs(spark, job.__name__, output_dir)
        with temporary_tables(spark) as results:
            results.append(job(spark, data_dir, outputs, *more, **options))
        outputs.publish()
        return results[0]

    run.__signature__ = inspect.signature(run, follow_wrapped=False)
    return run
