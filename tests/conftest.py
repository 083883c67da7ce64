import os
from pathlib import Path

import pytest

from tests.extracts import SCHEMAS, generate_edge_case_tables, write_extract
from tests.rows import values
from tillhouse.session import local_session_builder
from tillhouse.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": 4,
    }
    session = local_session_builder(8, "6g").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse with an empty landing folder."""
    (tmp_path / "landing").mkdir()
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def answer(spark, tmp_path_factory):
    """A helper that runs a query on the given tables and returns sorted rows with floats rounded to six decimals."""

    def run_query(query, **tables):
        rows_by_table = {
            name if name in SCHEMAS else f"bronze_{name}": rows
            for name, rows in tables.items()
        }
        rows = values(
            query(
                spark,
                write_extract(tmp_path_factory.mktemp("extract"), **rows_by_table),
            )
        )
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query


@pytest.fixture(scope="session")
def small_extract():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large_extract():
    """Path to an extract large enough for meaningful accuracy tests of sketches and models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_extract(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("empty"))
