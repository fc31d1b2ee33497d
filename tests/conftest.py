import os
import time
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import LakeBuilder
from threatlake.session import build_session

# PySpark converts collected timestamps to the Python process's time zone.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a non-UTC time zone, so code that depends on the session time zone fails its tests."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler (C2): thousands of tiny queries do not benefit from it.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return odd_tables.populate_edge_cases(
        LakeBuilder(spark, tmp_path_factory.mktemp("odd")), seed=1
    ).write()


@pytest.fixture
def lake(spark, tmp_path) -> LakeBuilder:
    """Return a builder for an empty data directory that the test can populate."""
    return LakeBuilder(spark, tmp_path / "data")
