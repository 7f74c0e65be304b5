import os
from pathlib import Path

import pytest

from cabcordon.session import build_session
from tests import builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession in a time zone with DST, to expose unintended conversions of wall-clock timestamps."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(folder)


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Realistic tables with about 40,000 trips."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small edge-case tables with nulls, duplicates, ties and boundary values."""
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), **builders.make_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Empty tables, except for ``landed_files``, which lists the donor files."""
    return builders.write_tables(tmp_path_factory.mktemp("empty"), lookup=[])


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
