from __future__ import annotations

import os
from pathlib import Path

import pytest

from tablekeeper.operators import skew
from tablekeeper.session import build_session, session_settings
from tablekeeper.sources.store import TableStore
from tests.building import generate_skewed_shop, write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
        # Use a zone with daylight saving time to expose expressions that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data() -> Path:
    """Return the folder containing the sample tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    """Write a small dataset with nulls, duplicates, ties, boundary dates and a hot key covering a third of each table."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_skewed_shop(seed=1))


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a factory that writes the given rows to a new folder. Unspecified tables are empty."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def store_of(spark, tables, tmp_path_factory):
    """Return a factory that creates a ``TableStore`` seeded with the given rows."""
    return lambda **rows: TableStore(
        spark, tmp_path_factory.mktemp("store"), tables(**rows)
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths on small tables by disabling auto-broadcast and lowering the hot key threshold."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 6)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
