from __future__ import annotations

import os
from pathlib import Path

import pytest

from starledger.operators.star import Star
from starledger.session import build_session, session_settings
from starledger.sources.warehouse import Warehouse
from tests import datasets
from tests.support import SPARK_CONF_BY_DATASET, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("starledger-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins, since the dimensions are too large to broadcast at full scale."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small datasets still exercise partition boundaries."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("awkward data"), datasets.EDGE_CASE_DATASET
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("shop"), datasets.SHOP_DATASET)


@pytest.fixture
def shop(spark, shop_dir):
    return Star.from_folder(spark, shop_dir)


@pytest.fixture(params=SPARK_CONF_BY_DATASET)
def any_dir(request, spark):
    """Yield each dataset's directory with its Spark configuration applied."""
    with session_settings(spark, SPARK_CONF_BY_DATASET[request.param]):
        yield request.getfixturevalue(f"{request.param}_dir")
