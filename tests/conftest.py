"""Shared Spark session and dataset fixtures."""

import pytest

from heatledger.session import build_session
from tests.examples import DEFAULT_TABLES
from tests.odd_fleet import make_edge_case_fleet
from tests.support import assert_same_rows, data_folder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("heatledger tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spread(spark):
    """Return a session that plans small tables like large ones and uses a time zone with daylight saving time.

    Automatic broadcast joins and partition coalescing are disabled so that groups span multiple tasks.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    return session


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_fleet())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def small():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_folder("sf0.01")


@pytest.fixture
def worked_example(spark, tmp_path):
    """Return a helper that runs a job on a minimal fleet and compares its output with hand-computed rows."""

    def assert_job_output(job, expected, **tables):
        assert_same_rows(
            job(
                spark, write_tables(tmp_path / "fleet", **DEFAULT_TABLES | tables)
            ).collect(),
            expected,
        )

    return assert_job_output
