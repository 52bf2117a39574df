import os

import pytest

from tests import brute_force, sample_tables
from twinsift.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so test with one that has a half-hour offset.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def generated_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample():
    return sample_tables.build_tables()


@pytest.fixture(scope="session")
def sample_dir(sample, tmp_path_factory):
    return sample_tables.write_tables(sample, tmp_path_factory.mktemp("sample"))


@pytest.fixture(scope="session")
def vendors(sample):
    """Return the cleaned vendor records from the sample dataset."""
    return brute_force.cleaned(sample["vendor_records"])
