import os
import shutil
from pathlib import Path

import pytest

from rollbook.plans.run import run_warehouse
from rollbook.session import build_session
from rollbook.storage.warehouse import Warehouse
from tests.awkward_data import write_edge_case_data
from tests.support import (
    write_landing_files,
    mark,
    result,
    student,
    write_source_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # Use a time zone with daylight saving to expose results that depend on the time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_overrides(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def school_landing(tmp_path_factory):
    """Write one day's three landing files for a synthetic school with three students."""
    return write_landing_files(
        tmp_path_factory.mktemp("landing"),
        students=[student("S-0001"), student("S-0002"), student("S-0003", "CLASS-02")],
        attendance=[
            mark("ATT-1", "S-0001"),
            mark("ATT-2", "S-0002"),
            mark("ATT-3", "S-0003", status="ABSENT"),
        ],
        assessments=[result("ASM-1", "S-0001", 85), result("ASM-2", "S-0002", 90)],
    )


@pytest.fixture(scope="session")
def built_school(spark, school_landing, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("school")
    run_warehouse(Warehouse(spark, warehouse_dir), school_landing)
    return warehouse_dir


@pytest.fixture
def school(spark, built_school, tmp_path):
    """Return a per-test copy of the warehouse built from `school_landing`."""
    return Warehouse(spark, shutil.copytree(built_school, tmp_path / "school"))
