"""Shared fixtures for a local Spark session and the sample tables."""

import os
from pathlib import Path

import pytest

from jobtide.session import build_session
from jobtide.sources.tables import POSTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "jobtide tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone far from UTC with DST to expose any reliance on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.log.level": "ERROR",
            "spark.driver.memory": "4g",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sample_postings(spark, sample_dir):
    return POSTINGS.read(spark, sample_dir)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
