import inspect
import json
import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import duckdb
import pytest
from pyspark.sql import SparkSession

from mapfolio.runtime import CHECKPOINT_SETTING, GROUP_ROWS_SETTING, session_builder
from mapfolio.sources.tables import SCHEMAS
from tests.support.geometry import Jts
from tests.support.tables import Tables

# Tests run very many tiny jobs, so compiling quickly matters more than compiling well.
FAST_STARTUP_CONFIG = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
MAX_CONCURRENT_PLANS = 4
# The names and types of the columns that each plan promises.
PLAN_COLUMNS = json.loads(Path(__file__).with_name("plan_columns.json").read_text())


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder of input tables to check the plans on, below TEST_DATA_DIR or absolute",
    )
    parser.addoption(
        "--group-rows", help="run the plans with groups of more rows counting as hot"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        session_builder("mapfolio-tests")
        .master("local[*]")
        .config(map=FAST_STARTUP_CONFIG)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(CHECKPOINT_SETTING, str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def small_groups(spark) -> Iterator[int]:
    """Make a handful of rows count as a hot group, so that small inputs take the split paths."""
    spark.conf.set(GROUP_ROWS_SETTING, "12")
    yield 12
    spark.conf.unset(GROUP_ROWS_SETTING)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--tables", "sf0.01")
    )


@pytest.fixture(scope="session")
def jts(spark) -> Jts:
    return Jts(spark)


@pytest.fixture(scope="session")
def tables(data_dir, jts) -> Tables:
    return Tables(data_dir, jts)


@pytest.fixture(scope="session")
def duck(data_dir) -> Iterator[duckdb.DuckDBPyConnection]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection


class PlanResult(NamedTuple):
    rows: list[dict]
    columns: list[str]
    target: Path


@pytest.fixture(scope="session")
def plan_runs(request, spark, data_dir, tmp_path_factory) -> Iterator[dict]:
    """Start the plans that the selected tests are marked with, a few at a time."""
    session = spark.newSession()
    folder = tmp_path_factory.mktemp("plans")
    if rows := request.config.getoption("--group-rows", None):
        session.conf.set(GROUP_ROWS_SETTING, rows)

    def run(plan) -> PlanResult:
        target = folder / plan.__name__
        writes = (
            {"target": str(target)}
            if "target" in inspect.signature(plan).parameters
            else {}
        )
        result = plan(session, data_dir, **writes)
        assert ", ".join(map(" ".join, result.dtypes)) == PLAN_COLUMNS[plan.__name__]
        return PlanResult(result.toArrow().to_pylist(), result.columns, target)

    marks = filter(
        None, (item.get_closest_marker("plan") for item in request.session.items)
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_PLANS)
    yield {mark.kwargs["run"]: pool.submit(run, mark.kwargs["run"]) for mark in marks}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, plan_runs) -> PlanResult:
    """What the plan named in the test's ``plan`` mark returned, and where it wrote."""
    return plan_runs[request.node.get_closest_marker("plan").kwargs["run"]].result()
