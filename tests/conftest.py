from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import hypothesis
import pytest
from pyspark.sql import SparkSession

from lakehaul import Lake
from lakehaul.session import build_session
from lakehaul.testing import EmbeddedDatabase
from tests import billing_data
from tests.support import (
    LARGE_TABLE_SETTINGS,
    NON_UTC_SETTINGS,
    FakeClock,
    session_settings,
)

# Disable Hypothesis timing checks, because Spark's background load makes example timings unreliable.
hypothesis.settings.register_profile(
    "busy", deadline=None, suppress_health_check=[hypothesis.HealthCheck.too_slow]
)
hypothesis.settings.load_profile("busy")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        # Allow two attempts per task to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("lakehaul-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force small inputs through the large-table code paths: no broadcast joins and many partitions."""
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture
def far_from_utc(spark) -> Iterator[None]:
    with session_settings(spark, NON_UTC_SETTINGS):
        yield


@pytest.fixture
def clock() -> FakeClock:
    return FakeClock(datetime.now(UTC))


@pytest.fixture
def lake(spark, tmp_path, clock) -> Lake:
    return Lake(
        spark, str(tmp_path / "lake"), namespace=f"lake_{uuid.uuid4().hex}", clock=clock
    )


@pytest.fixture
def source(spark) -> Iterator[EmbeddedDatabase]:
    with EmbeddedDatabase(spark) as database:
        yield database


@pytest.fixture(scope="session")
def usual_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return billing_data.write(
        tmp_path_factory.mktemp("awkward"), billing_data.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return billing_data.write(tmp_path_factory.mktemp("empty"), {})
