"""Test that the CLI lists and runs the built-in jobs."""

import pytest

from tests.support import latest
from twinsift.jobs.__main__ import discover_jobs, main


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert discover_jobs() and all(name in help_tokens for name in discover_jobs())


@pytest.mark.parametrize(
    "job, outputs",
    [("top_scoring_pairs", []), ("preprocess_records", ["cleaned_records"])],
)
def test_job_runs_and_writes_outputs(spark, sample_dir, tmp_path, capsys, job, outputs):
    main([job, sample_dir, str(tmp_path)])
    assert not spark.read.parquet(capsys.readouterr().out.strip()).isEmpty()
    assert all(latest(tmp_path, name).exists() for name in [job, *outputs])
