from __future__ import annotations

import shutil

import pytest

from barhouse.operators.sizing import BROADCAST_BYTES_SETTING, TASK_BYTES_SETTING
from barhouse.plans import builds
from barhouse.plans.warehouse import Warehouse
from barhouse.session import get_session
from tests import messy_market
from tests.markets import MARKET
from tests.support import make_df, settings, write_inputs

JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = get_session(
        "barhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone far from UTC and New York to verify that no result depends on it.
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large_inputs():
    """Force large-input query plans on small data by making every size check fail."""
    with settings({TASK_BYTES_SETTING: "-1", BROADCAST_BYTES_SETTING: "-1"}):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("large_inputs")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def built_once(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    warehouse.prices.replace(make_df(MARKET))
    builds.build_models(warehouse)
    return warehouse


@pytest.fixture
def built(built_once, warehouse):
    shutil.copytree(built_once.root, warehouse.root)
    return warehouse


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("messy"), **messy_market.tables())
