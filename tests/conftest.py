"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path
from uuid import uuid4

import pytest

from bateia import LayerNames, Warehouse, build_session
from tests.dirty_data import generate_dirty_tables
from tests.landed import LANDING_FILES
from tests.support import write_extracts, write_files


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose results that depend on the session time zone.
    spark_conf = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sample extracts at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty(tmp_path_factory) -> str:
    """Small extracts with many nulls, ties, hot keys and extreme values."""
    return write_extracts(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Extracts without any rows."""
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def landing(tmp_path) -> str:
    """A landing zone with files for every feed except customers."""
    return write_files(tmp_path / "landing", LANDING_FILES)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """An empty warehouse with unique schema names for test isolation."""
    suffix = uuid4().hex[:8]
    return Warehouse(
        spark,
        str(tmp_path / "warehouse"),
        LayerNames(f"r_{suffix}", f"s_{suffix}", f"g_{suffix}"),
    )
