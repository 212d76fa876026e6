import os

import pytest

from oddhours import build_session
from tests import made_up_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Use a zone with daylight saving time to check that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up_tables.write(
        made_up_tables.make_edge_case_tables(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def barren_dir(tmp_path_factory):
    return made_up_tables.write(
        made_up_tables.make_degenerate_tables(), tmp_path_factory.mktemp("barren")
    )
