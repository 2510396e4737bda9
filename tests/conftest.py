import os
import uuid
from contextlib import nullcontext
from pathlib import Path

import pytest

from ratehouse.plans.config import Config
from ratehouse.session import build_session
from tests.awkward_data import awkward_tables
from tests.support import large_table_paths, write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Allow two attempts per task so that tests can inject a task failure.
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            # Avoid recompiling generated code every time a streaming query starts.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("awkward"), awkward_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    """Run a test twice: with default settings and with the large-table code paths forced."""
    with large_table_paths(spark) if request.param == "large" else nullcontext():
        yield


@pytest.fixture
def config(tmp_path):
    (tmp_path / "raw").mkdir()
    return Config("spark_catalog", f"test_{uuid.uuid4().hex}", [str(tmp_path / "raw")])


@pytest.fixture
def warehouse(spark, config):
    return config.warehouse(spark)
