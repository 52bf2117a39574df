"""Helpers for reading and comparing results."""

import csv
import json
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from twinsift.sources.outputs import get_latest_output_path

PAIR_COLUMNS = ("record1_id", "record2_id")
# Maximum absolute error of a score rounded to 4 decimal places.
ROUNDING_TOLERANCE = 0.00005 + 1e-9


def collect_rows(df):
    return df.toArrow().to_pylist()


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_by_key(df, key=PAIR_COLUMNS, value=None):
    """Collect rows into a dict by ``key``, which must be unique. If ``value`` is given, keep only that column."""
    rows = collect_rows(df)
    keys = [
        row[key] if isinstance(key, str) else tuple(row[name] for name in key)
        for row in rows
    ]
    assert len(set(keys)) == len(keys), "a key comes twice"
    return {row_key: row[value] if value else row for row_key, row in zip(keys, rows)}


def latest(root, name):
    """Return the path to the latest version of the named output."""
    return Path(get_latest_output_path(SparkSession.active(), str(root), name))


def read_csv_rows(directory):
    rows = []
    for file in sorted(Path(directory).rglob("part-*.csv")):
        with file.open(newline="", encoding="utf-8") as stream:
            rows += csv.DictReader(stream)
    return rows


def read_json_rows(directory):
    lines = [
        line
        for file in sorted(Path(directory).glob("part-*"))
        for line in file.read_bytes().splitlines()
    ]
    return [json.loads(line, parse_constant=pytest.fail) for line in lines]


def figures(root):
    return json.loads(latest(root, "figures.json").read_text())


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return conn.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that columns and rows match, ignoring row order and comparing floats within 1e-9."""
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        [tuple(map(_normalize_value, row.values())) for row in table.to_pylist()]
        for table in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_non_float_sort_key),
        sorted(expected_rows, key=_non_float_sort_key),
    ):
        assert all(map(_values_close, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _non_float_sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def _values_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) < 1e-9 or math.isnan(a) and math.isnan(b)
    return type(a) is type(b) and a == b
