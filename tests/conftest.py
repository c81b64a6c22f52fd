import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pricefeed.session import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with daylight saving time, which must not affect results. Tasks get two attempts."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        # Tests inspect the stages of their jobs. Above this limit, Spark evicts skipped stages regardless of age.
        "spark.ui.retainedStages": "100000",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def tiny_slices(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower `ROWS_PER_SLICE` so that small inputs cross many slice boundaries."""
    monkeypatch.setattr("pricefeed.operators.sequences.ROWS_PER_SLICE", 7)


@pytest.fixture
def tiny_tasks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower `ROWS_PER_TASK` so that small inputs need more tasks than there are cores."""
    monkeypatch.setattr("pricefeed.workspace.ROWS_PER_TASK", 100)


@pytest.fixture(scope="session")
def tables_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(tables_root: Path) -> str:
    return str(tables_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(tables_root: Path) -> str:
    return str(tables_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample dataset and the small edge-case dataset."""
    return request.getfixturevalue(request.param)
