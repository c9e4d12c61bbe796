from __future__ import annotations

import os
import time
from collections import Counter

import pytest

from tests.awkward_data import write_edge_case_tables, write_empty_tables
from tests.support import SPLIT_EVERY_ROW_CONF, settings
from tidewatch.session import create_session_builder


@pytest.fixture(scope="session")
def spark():
    # Collected timestamps are converted to the Python process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = (
        create_session_builder("tidewatch tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        # On small test datasets, the JVM's optimising JIT compiler costs more time than it saves.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        # The UI is disabled, so it does not need detailed query plans.
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample data folder {name}",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sliced(spark):
    """Treat every key as a hot key so that even small inputs cross slice boundaries."""
    with settings(spark, SPLIT_EVERY_ROW_CONF):
        yield


@pytest.fixture
def rows_moved(spark):
    """Return a function that reports input, output and shuffle-write record counts since the test started."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()

    def get_record_counts() -> Counter:
        context.listenerBus().waitUntilEmpty()
        jobs = map(
            tracker.getJobInfo,
            range(first_job_id, context.dagScheduler().numTotalJobs()),
        )
        counts = Counter()
        for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
            stage = context.statusStore().lastStageAttempt(stage_id)
            counts.update(
                read=stage.inputRecords(),
                written=stage.outputRecords(),
                shuffled=stage.shuffleWriteRecords(),
            )
        return counts

    return get_record_counts
