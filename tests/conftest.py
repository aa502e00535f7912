"""Shared pytest fixtures for the Spark session and input tables."""

from __future__ import annotations

from itertools import count

import pytest
from pyspark import cloudpickle

import tests
from tests.awkward import generate_edge_case_tables
from tests.support import get_sample_dir, write_inputs
from zonecast.session import build_session
from zonecast.sources.warehouse import Warehouse

# Fake clients and transports run on executors, which may not be able to import the tests package.
cloudpickle.register_pickle_by_value(tests)

# Use a non-UTC zone with daylight saving time so that code depending on the session time zone fails.
SESSION_TIME_ZONE = "America/New_York"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": SESSION_TIME_ZONE,
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def uncoalesced(setting, nothing_is_small):
    """Disable AQE partition coalescing so that small shuffles span multiple tasks, as large ones do."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def nothing_is_small(setting):
    """Disable automatic broadcast joins so that small DataFrames use the same code paths as large ones."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def actions(spark, monkeypatch):
    """Record the output path (if any) and input files of each Parquet write, `collect` and `toArrow` call."""
    recorded_actions, probe_df = [], spark.range(1)
    write = type(probe_df.write).parquet
    collect = type(probe_df).collect
    to_arrow = type(probe_df).toArrow

    def record_action(df, path=""):
        recorded_actions.append((path, " ".join(df.inputFiles())))
        return df

    def record_and_write(writer, path):
        record_action(writer._df, path)
        write(writer, path)

    monkeypatch.setattr(type(probe_df.write), "parquet", record_and_write)
    monkeypatch.setattr(
        type(probe_df), "collect", lambda df: collect(record_action(df))
    )
    monkeypatch.setattr(
        type(probe_df), "toArrow", lambda df: to_arrow(record_action(df))
    )
    return recorded_actions


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return the input directories, keyed by dataset name."""
    return {
        "sample": get_sample_dir("sf0.01"),
        "awkward": write_inputs(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_inputs(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_dirs):
    """Parametrize a test over all input directories."""
    return data_dirs[request.param]


@pytest.fixture
def warehouse_of(spark, tmp_path):
    """Return a factory that creates a new warehouse seeded with the given input table rows."""
    counter = count()

    def create_warehouse(**rows_by_table):
        base_dir = tmp_path / str(next(counter))
        return Warehouse(
            spark,
            base_dir / "warehouse",
            write_inputs(base_dir / "inputs", rows_by_table),
        )

    return create_warehouse
