"""Shared fixtures for the Spark session and test data directories."""

import os
import re
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from fleetmart.operators.skew import MIN_HOT_ROWS_SETTING
from fleetmart.session import start_session
from fleetmart.sources.scratch import CHECKPOINT_SETTING
from tests.awkward import generate_edge_case_tables
from tests.rows import write_source_tables

# Matches joins without join keys, row-at-a-time Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython"
    r"|Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with DST to expose time-zone-dependent behavior."""
    session = start_session(
        "fleetmart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The test data is too small to justify the overhead of the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_hot_keys(settings: Callable[[dict[str, object]], None]) -> None:
    """Lower the hot key threshold so that skew handling applies even to small tables."""
    settings({MIN_HOT_ROWS_SETTING: 1})


@pytest.fixture
def scalable_plans(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Fail the test if a plan run via `write` or `toArrow` matches `UNSCALABLE_PLAN_PATTERN`."""
    df_class, plans = type(spark.range(0)), []
    original_to_arrow = df_class.toArrow
    original_write = df_class.write.fget

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(
        df_class, "toArrow", lambda df: original_to_arrow(record_plan(df))
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(record_plan(df)))
    )
    yield
    assert plans and not [
        plan for plan in plans if UNSCALABLE_PLAN_PATTERN.search(plan)
    ]


@pytest.fixture
def scans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Callable[[str], int]:
    """Return a function that counts the scans of a source table across all writes so far."""
    df_class = type(spark.range(0))
    scanned_sources = []
    original_write = df_class.write.fget

    def record_scans(df: DataFrame) -> DataFrameWriter:
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName().startswith("Scan parquet"):
                scanned_sources.append(
                    leaf.relation().location().rootPaths().head().getName()
                )
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(record_scans))
    return lambda table_name: scanned_sources.count(f"{table_name}.parquet")


def _get_sample_path(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of realistic source tables with about 15,000 flights."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return a directory of realistic source tables large enough to evaluate model accuracy."""
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small source tables with nulls, ties, duplicates, hot keys and edge-case strings."""
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty source tables."""
    return write_source_tables(tmp_path_factory.mktemp("empty"), {})
