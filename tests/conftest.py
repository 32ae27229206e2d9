"""Shared Spark session and dataset fixtures for comparing jobs with brute-force and SQL reference implementations."""

import os
from pathlib import Path

import pytest

from cityshade.operators import lookup
from cityshade.schemas import TABLE_SCHEMAS
from cityshade.session import build_session
from tests import sample_city
from tests.support import LazyTables, append_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sample",
        help="comma-separated sets of tables: sample, sample<seed>, empty, or folders in TEST_DATA_DIR such as sf0.01",
    )
    parser.addoption(
        "--no-broadcast",
        action="store_true",
        help="take the join paths meant for large tables",
    )


def pytest_generate_tests(metafunc):
    if "city" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables", "sample").split(",")
        if metafunc.definition.get_closest_marker("with_giants"):
            dataset_names.append("giants")
        metafunc.parametrize("city", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    with pytest.MonkeyPatch.context() as patch:
        if request.config.getoption("--no-broadcast", False):
            settings["spark.sql.autoBroadcastJoinThreshold"] = "-1"
            settings["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
            patch.setattr(lookup, "BROADCAST_BYTES", -1)
            patch.setattr(lookup, "ROWS_PER_SALT", 20)
        session = build_session("local[*]", settings)
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(tmp_path_factory):
    """Provide the synthetic city dataset."""
    return LazyTables(
        append_tables(tmp_path_factory.mktemp("sample"), **sample_city.build_tables())
    )


@pytest.fixture(scope="session")
def city(request, tmp_path_factory):
    """Provide each dataset selected by `--tables`."""
    name = request.param
    if name == "empty":
        return LazyTables(
            append_tables(
                tmp_path_factory.mktemp(name), **{table: [] for table in TABLE_SCHEMAS}
            )
        )
    if name == "giants":
        return LazyTables(
            append_tables(tmp_path_factory.mktemp(name), **sample_city.giants())
        )
    if name.startswith("sample"):
        return LazyTables(
            append_tables(
                tmp_path_factory.mktemp(name),
                **sample_city.build_tables(int(name.removeprefix("sample") or 0))
            )
        )
    return LazyTables(request.getfixturevalue("data_root") / name)


@pytest.fixture
def settings(spark):
    """Override session configs for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_tasks(settings):
    """Disable AQE partition coalescing and automatic broadcast joins."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def large_lookups(monkeypatch, many_tasks):
    """Take the shuffled and salted joins that are meant for large tables."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 10)
