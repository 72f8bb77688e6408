"""Corpus fixtures for comparing each job with its brute-force reference implementation."""

import pytest
from pyspark.sql import SparkSession

from flowlens.llm.tokenizer import read_vocabulary
from tests.llm.samples import (
    EDGE_CASE_BENCHMARK,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_LABELS,
    write_corpus,
)


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return read_vocabulary()


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd corpus"),
        EDGE_CASE_DOCUMENTS,
        EDGE_CASE_BENCHMARK,
        EDGE_CASE_LABELS,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(
    params=[
        ("foreign_spark", "medium_dir"),
        ("spark", "odd_corpus"),
        ("spark", "empty_corpus"),
    ],
    ids=["sample without broadcasts", "odd rows", "empty"],
)
def corpus(request: pytest.FixtureRequest) -> tuple:
    """Return the ``(spark, data_dir)`` arguments for a job."""
    return tuple(map(request.getfixturevalue, request.param))


@pytest.fixture
def without_python_workers(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Fail any task that requires a Python worker."""
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-python-on-the-executors")
