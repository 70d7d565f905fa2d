from __future__ import annotations

import pytest

from dunlake.session import build_session
from tests.odd_archive import generate_edge_case_responses, generate_edge_case_tables
from tests.support import write_archive

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def spread_out(configure):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def odd_archive(spark, tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("odd"),
        generate_edge_case_tables(),
        generate_edge_case_responses(),
    )
