"""Shared pytest fixtures for the Spark session and sample datasets."""

import os
from pathlib import Path

import pytest

from kerbside import get_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with DST to expose any arithmetic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample datasets sf0.001, sf0.01 and sf0.1."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(data_dir)


@pytest.fixture
def collected_plans(spark, monkeypatch) -> list[str]:
    """Record the physical plan of every DataFrame collected during a test."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_collect = dataframe_cls.collect

    def record_and_collect(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", record_and_collect)
    return plans


@pytest.fixture
def setting(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def set_conf(name, value):
        original_settings.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)
