import os
from pathlib import Path

import pytest

from newsvet.operators.text import TextPreparation
from newsvet.session import build_session
from newsvet.sources.tables import SCHEMAS, Tables
from tests import awkward_rows
from tests.support import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Allow extra stage retries: simulated executor losses are far more frequent than real ones.
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("newsvet tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, schema in SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", schema, awkward_rows.TABLES[name])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", schema, [])
    return str(data_dir)


@pytest.fixture(scope="session")
def sample(spark, sample_dir) -> Tables:
    return Tables(spark, sample_dir)


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> Tables:
    return Tables(spark, awkward_dir)


@pytest.fixture(scope="session")
def text(awkward) -> TextPreparation:
    return awkward.text_preparation()
