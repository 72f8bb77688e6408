"""Spark session and test data fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from flowlens.session import build_session
from tests.odd_tables import make_edge_case_tables
from tests.support import TABLE_SCHEMAS, make_frame, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def foreign_spark(spark: SparkSession) -> SparkSession:
    """Return a session that overrides the project defaults and plans small tables like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[list[tuple], str], DataFrame]:
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(make_frame, spark)


@pytest.fixture(scope="session")
def spread_frame(
    foreign_spark: SparkSession,
) -> Callable[[list[tuple], str], DataFrame]:
    """Return a DataFrame factory with automatic broadcast joins and shuffle partition coalescing disabled."""
    return partial(make_frame, foreign_spark)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture
def rows_read(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> dict[str, Accumulator]:
    """Count the rows read from each fact table across all Spark actions in a test."""
    counters = {
        table: spark.sparkContext.accumulator(0)
        for table in ("visitor_arrivals", "gdp_quarterly")
    }
    original_read = DataFrameReader.parquet

    def read_and_count(reader: DataFrameReader, *paths: str) -> DataFrame:
        df = original_read(reader, *paths)
        counter = next(
            (
                counters[table]
                for table in counters
                if f"/{table}.parquet" in "".join(paths)
            ),
            None,
        )

        def count_rows(batches: Iterator) -> Iterator:
            for batch in batches:
                counter.add(len(batch))
                yield batch

        return df if counter is None else df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_count)
    return counters


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
