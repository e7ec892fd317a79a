"""Shared fixtures for the Spark session and input data directories."""

import os
from threading import Event, Thread

import pytest

from ratehouse.operators.ordered import WHOLE_GROUP_ROWS_CONF
from ratehouse.session import build_session
from tests import awkward
from tests.helpers import settings


def pytest_configure():
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session whose time zone has a DST gap on 2024-03-10, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # The remaining settings are tuned for thousands of tiny queries.
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "2m",
            "spark.sql.ui.explainMode": "simple",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write(awkward.tables(seed=1), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables = {name: table.slice(0, 0) for name, table in awkward.tables(seed=1).items()}
    return awkward.write(tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def busy_dir(spark, tmp_path_factory):
    """Generate skewed quotes: a third in one series, rare price changes and a few late arrivals."""
    folder = tmp_path_factory.mktemp("busy")
    spark.range(0, 6000, 1, 1).selectExpr(
        "id AS quote_id",
        "'general' AS feed",
        "if(id % 500 = 1, NULL, if(id % 3 = 0, 'busy', string(id % 50))) AS casa",
        "'USD' AS moneda",
        "double(id) AS compra",
        "double(id div 700 % 3) AS venta",
        "timestampadd(MINUTE, id * 15, TIMESTAMP_NTZ '2024-01-01') AS fecha_actualizacion",
        "timestampadd(HOUR, if(id % 70 = 0, 30, 1), fecha_actualizacion) AS run_at",
    ).write.parquet(str(folder / "bronze_quotes.parquet"))
    return str(folder)


@pytest.fixture
def cut_groups(spark):
    """Lower the group size threshold so that even tiny groups are treated as oversized."""
    with settings(spark, {WHOLE_GROUP_ROWS_CONF: "1"}):
        yield


@pytest.fixture
def losing_shuffles(spark):
    """Simulate shuffle data loss by unregistering all map outputs every 0.5 s, up to 12 times."""
    spark_env = spark._jsc.sc().env()
    stop_event = Event()

    def remove_shuffle_outputs():
        for _ in range(12):
            if stop_event.wait(0.5):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = Thread(target=remove_shuffle_outputs)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()
