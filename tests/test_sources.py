"""Tests for readers, writers and the versioned table."""

import zipfile
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from tests import brute_force
from tests.support import (
    read_csv_rows,
    read_json_rows,
    collect_by_key,
    latest,
    collect_rows,
)
from twinsift.operators.cleaning import clean_records, require_unique_ids
from twinsift.plans.uploads import load_uploads
from twinsift.session import create_small_dataframe
from twinsift.settings import MATCH_COLUMNS, VENDOR_COLUMNS, InputSettings
from twinsift.sources.csv_uploads import read_upload_lines
from twinsift.sources.outputs import Outputs, flatten, publishing
from twinsift.sources.tables import read_table
from twinsift.sources.versioned_table import VersionedTable
from twinsift.workspace import materialize


def tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_cleaning(spark):
    rows = [
        (1, "  Acme Corp ", 7),
        (2, None, 7),
        (3, "\tNone\xa0", None),
        (4, "İSTANBUL ΟΔΟΣ", 8),
        (5, "N/A", 9),
    ]
    records_df = create_small_dataframe(
        spark, rows, "record_id int, name string, code int"
    )
    cleaned_df = clean_records(records_df, ["name", "code"])
    assert tuples(cleaned_df) == [
        (1, "acme corp", "7"),
        (4, "İSTANBUL ΟΔΟΣ".lower(), "8"),
        (5, "n/a", "9"),
    ]
    assert tuples(clean_records(cleaned_df, ["name", "code"])) == tuples(cleaned_df)
    assert (
        clean_records(records_df, ["name", "code"], drop_if_missing="all").count() == 4
    )
    assert (
        clean_records(records_df, ["name"], missing_tokens=("none", "n/a")).count() == 2
    )
    with pytest.raises(ValueError, match="city"):
        clean_records(records_df, ["name", "city"])
    with pytest.raises(ValueError, match="unique"):
        require_unique_ids(records_df.union(records_df.limit(1)))


def test_uploads(spark, sample, sample_dir, tmp_path):
    outputs = Outputs(spark, "test", str(tmp_path))
    records_df = load_uploads(
        read_table(spark, sample_dir, "upload_lines"),
        VENDOR_COLUMNS,
        MATCH_COLUMNS,
        outputs,
    )
    outputs.publish()
    assert collect_rows(
        records_df.orderBy("overall_id")
    ) == brute_force.parse_uploaded_records(sample["upload_lines"])
    rejected_files = {
        row["file_id"]: row["missing_columns"]
        for row in read_json_rows(latest(tmp_path, "rejected_files"))
    }
    assert rejected_files == {3: ["name", "address", "city"], 4: ["city"]}
    assert sorted(
        row["line_no"] for row in read_json_rows(latest(tmp_path, "broken_lines"))
    ) == [9, 11, 13]


def test_lines_are_numbered_across_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 64)
    (tmp_path / "big.csv").write_bytes(
        b"".join(b"%d\r\n" % line_no for line_no in range(1, 101))
    )
    (tmp_path / "small.csv").write_text("1\n2")
    lines = collect_by_key(
        read_upload_lines(spark, InputSettings(str(tmp_path))),
        ("file_id", "line_no"),
        "line",
    )
    assert lines == {
        (name, n): str(n)
        for name, num_lines in (("big.csv", 100), ("small.csv", 2))
        for n in range(1, num_lines + 1)
    }
    with pytest.raises(ValueError, match="CSV"):
        read_upload_lines(spark, InputSettings(str(tmp_path), "json"))


def write_workbook(path, sheets, shared_strings="", styles="", properties=""):
    """Write an XLSX workbook from XML fragments for its rows and shared strings."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rels_ns = "urn:relationships"
    sheets_xml = "".join(f'<sheet name="{name}" r:id="id{name}"/>' for name in sheets)
    rels_xml = "".join(
        f'<Relationship Id="id{name}" Target="/xl/sheets/{name}.xml"/>'
        for name in sheets
    )
    with zipfile.ZipFile(path, "w") as archive:
        content = f"{properties}<sheets>{sheets_xml}</sheets>"
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}">{content}</workbook>',
        )
        archive.writestr(
            "xl/styles.xml", f'<styleSheet xmlns="{main_ns}">{styles}</styleSheet>'
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/sharedStrings.xml", f'<sst xmlns="{main_ns}">{shared_strings}</sst>'
        )
        for name, rows in sheets.items():
            archive.writestr(
                f"xl/sheets/{name}.xml",
                f'<worksheet xmlns="{main_ns}"><sheetData>{rows}</sheetData></worksheet>',
            )


def test_run_publishes_atomically_and_cleans_up_intermediates(spark, tmp_path):
    intermediate_paths = []

    @publishing
    def job(spark, data_dir, outputs, names):
        for name in names:
            outputs.text(f"{data_dir} {1 / len(name)}", name)
        intermediate_df = materialize(spark.range(3))
        intermediate_paths.append(Path(urlparse(intermediate_df.inputFiles()[0]).path))
        return materialize(intermediate_df)

    assert job(spark, "first", str(tmp_path), ["a", "b"]).count() == 3
    assert not intermediate_paths[0].exists()
    with pytest.raises(ZeroDivisionError):
        job(spark, "failed", str(tmp_path), ["a", ""])
    assert [latest(tmp_path, name).read_text() for name in "ab"] == ["first 1.0"] * 2
    job(spark, "third", str(tmp_path), ["a"])
    assert latest(tmp_path, "a").read_text() == "third 1.0"
    with pytest.raises(FileNotFoundError):
        latest(tmp_path, "b")


def test_publish_to_custom_path_replaces_rows_and_preserves_unrelated_files(
    spark, tmp_path
):
    output_paths = {name: str(tmp_path / f"my {name}") for name in ("csv", "parquet")}

    def stage_outputs(num_rows, num_partitions):
        outputs = Outputs(spark, "test", str(tmp_path), output_paths)
        outputs.csv(spark.range(0, num_rows, 1, num_partitions), "csv")
        outputs.table(spark.range(0, num_rows, 1, num_partitions), "parquet")
        return outputs

    def read_published_ids():
        dfs = [
            spark.read.load(path, name, header=True)
            for name, path in output_paths.items()
        ]
        return [sorted(int(row.id) for row in df.collect()) for df in dfs]

    stage_outputs(6, 3).publish()
    (tmp_path / "my csv" / "_notes").write_text("mine")
    second_run = stage_outputs(2, 1)
    assert read_published_ids() == [list(range(6))] * 2
    second_run.publish()
    assert (
        read_published_ids() == [[0, 1]] * 2
        and (tmp_path / "my csv" / "_notes").read_text() == "mine"
    )


def test_default_output_root_is_outside_scratch_dir(spark):
    assert spark.sparkContext.applicationId not in Outputs(spark, "test").root


def test_versioned_table_upserts_once_per_version_and_compacts(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"], compact_after=2)
    for version in range(4):
        table.add(
            spark.range(version, version + 2).withColumn("written", lit(version)),
            version,
        )
    table.add(spark.range(9).withColumn("written", lit(-1)), 3)
    reloaded_df = VersionedTable(spark, str(tmp_path), ["id"]).read()
    assert collect_by_key(reloaded_df, "id", "written") == {
        0: 0,
        1: 1,
        2: 2,
        3: 3,
        4: 3,
    }
    assert len({file.rsplit("/", 2)[1] for file in reloaded_df.inputFiles()}) == 2


def test_write_that_fails_validation_is_not_committed(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    ids_df = spark.range(2).toDF("record_id")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(ids_df, check=require_unique_ids)
    with pytest.raises(ValueError):
        table.replace(ids_df.union(ids_df), check=require_unique_ids)
    assert (table.version, table.read().count()) == (0, 2)


def test_flattened_csv_puts_scalar_columns_first_and_replaces_previous_output(
    spark, tmp_path
):
    nested_df = spark.sql(
        "SELECT named_struct('a', 1, 'b', named_struct('c', 2)) AS outer, 'x' AS plain"
    )
    for _ in range(2):
        outputs = Outputs(spark, "test", str(tmp_path))
        outputs.csv(flatten(nested_df), "flat")
        outputs.publish()
    assert [list(row.items()) for row in read_csv_rows(latest(tmp_path, "flat"))] == [
        [("plain", "x"), ("outer.a", "1"), ("outer.b.c", "2")]
    ]
