import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.building import make_arrow_table
from tillbook import Warehouse, build_session
from tillbook.schema import LOOKUP_TABLES


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tillbook-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # 02:30 on 2026-03-08 falls in a DST gap here, exposing any session time zone dependency.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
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
def output(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def sample_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def mixed_folder(sample_data, tmp_path_factory) -> str:
    """Return a directory of the sample tables with edge-case rows appended for a few stores."""
    data_dir = tmp_path_factory.mktemp("mixed")
    for table_name, rows in generate_edge_case_tables().items():
        if table_name not in LOOKUP_TABLES:
            edge_cases = make_arrow_table(table_name, rows)
            sample = pq.read_table(sample_data / "sf0.01" / f"{table_name}.parquet")
            combined = pa.concat_tables(
                [
                    sample.select(edge_cases.column_names).cast(edge_cases.schema),
                    edge_cases,
                ]
            )
            pq.write_table(combined, data_dir / f"{table_name}.parquet")
    return str(data_dir)
