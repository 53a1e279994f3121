import os
from collections.abc import Iterator
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from coverlens.operators import joins
from coverlens.session import build_session, configured
from coverlens.sources.storage import Folder
from tests.awkward import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Start a Spark session outside the source tree so its workers cannot import the package."""
    work_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(work_dir / "shared"),
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    with chdir(work_dir):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def medium(data_dir: Path) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(small: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dirty_copy(Path(small), tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def as_on_a_cluster(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Force large-input code paths by disabling automatic broadcasts and partition coalescing."""
    monkeypatch.setattr(joins, "ALWAYS_BROADCAST_BYTES", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    with configured(spark, settings):
        yield
