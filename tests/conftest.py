import os
from pathlib import Path

import pytest

from wardclock.session import create_session
from wardclock.sources import scratch
from wardclock.sources.warehouse import Warehouse


def pytest_addoption(parser):
    parser.addoption(
        "--thorough",
        action="store_true",
        help="run every query on empty tables and without broadcasts",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler: its overhead outweighs the speedup on small tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Results must not depend on the time zone, so use one that is far from UTC and observes DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the test data directory, which has one subdirectory of tables per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(setting, monkeypatch):
    """Force large-table plans: disable auto broadcast joins and partition coalescing, and materialize summaries."""
    monkeypatch.setattr(scratch, "WORTH_STORING", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
