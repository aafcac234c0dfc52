"""Shared fixtures for the Spark session and test data directories."""

import threading

import pytest

from claimloom.session import build_session
from tests.made_tables import write_edge_case_tables, write_perturbed_tables
from tests.support import NO_AUTO_BROADCAST, get_sample_dir, settings, write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose code that treats wall-clock times as instants.
    session = build_session(
        "claimloom tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, NO_AUTO_BROADCAST):
        yield


@pytest.fixture
def vanishing_shuffles(spark):
    """Simulate executor loss by unregistering all shuffle output ten times over the next few seconds."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def remove_shuffle_outputs():
        for _ in range(10):
            if not stop_event.wait(0.4):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=remove_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture(scope="session")
def small_tables():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_tables():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def rough_tables(spark, small_tables, tmp_path_factory):
    return write_perturbed_tables(small_tables, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def edge_case_tables(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("edges"))
