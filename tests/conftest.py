import os
from pathlib import Path

import pytest

from tabwright.session import build_session
from tests.support import write_dirty_copy


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("tabwright tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def untidy_tables(tiny_tables, tmp_path_factory) -> str:
    """A shuffled copy of the tiny tables with extra nulls and non-finite values; a third of the rows are duplicates."""
    folder = tmp_path_factory.mktemp("untidy")
    write_dirty_copy(tiny_tables, folder)
    return str(folder)


@pytest.fixture(scope="session", params=["tables", "untidy_tables"])
def source(request) -> str:
    """The input folder, parametrised over the clean and dirty datasets."""
    return request.getfixturevalue(request.param)
