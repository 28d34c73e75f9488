import os
from pathlib import Path

import pytest

from reckonry.session import build_session
from reckonry.sources.raw import RawTables
from reckonry.storage.lake import Lake
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables

FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "reckonry tests",
        {
            "spark.master": "local[*]",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with DST, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.reckonry.maskingSecret": "made up for the tests",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def raw_tables(spark, tmp_path_factory):
    """Return a factory that builds raw tables from lists of rows. Omitted tables are empty."""

    def make_raw_tables(**tables) -> RawTables:
        return RawTables.in_folder(
            spark, write_tables(tmp_path_factory.mktemp("raw"), **tables)
        )

    return make_raw_tables


@pytest.fixture
def setting(spark):
    """Yield a setter for Spark config values and restore the originals after the test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
