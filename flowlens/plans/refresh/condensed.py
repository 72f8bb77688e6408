"""Shared inputs for the published tables. Each fact table is read and pre-aggregated once."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flowlens.concurrency import run_concurrently
from flowlens.plans.facts import preaggregate_gdp, preaggregate_arrivals
from flowlens.plans.flows.reading import read_origins
from flowlens.sources.filesystem import exists
from flowlens.sources.formats import FORMATS_FILE
from flowlens.sources.inputs import inputs_version, locate_table, read_tables
from flowlens.sources.schemas import (
    ARRIVALS,
    COUNTRIES,
    ENTRY_POINTS,
    GDP,
    REGION_MAP,
    TOURISM_SECTORS,
    TableSpec,
)
from flowlens.sources.workspace import stage

REQUIRED_TABLES = (ARRIVALS, GDP, ENTRY_POINTS, TOURISM_SECTORS)


class RefreshInputs(NamedTuple):
    """The two fact tables, pre-aggregated by quarter, and the dimension tables."""

    arrivals: DataFrame
    gdp: DataFrame
    entry_points: DataFrame
    sectors: DataFrame
    origins: DataFrame | None


def read_condensed(spark: SparkSession, data_dir: str) -> RefreshInputs:
    """Read the inputs and stage the pre-aggregated fact tables. Fail fast if an input is missing."""
    arrivals, gdp, entry_points, sectors = read_tables(
        spark, data_dir, *REQUIRED_TABLES
    )
    *facts, origins = run_concurrently(
        spark,
        lambda: stage(preaggregate_arrivals(arrivals)),
        lambda: stage(preaggregate_gdp(gdp)),
        lambda: read_origins(spark, data_dir),
    )
    return RefreshInputs(*facts, entry_points, sectors, origins)


def compute_input_fingerprint(
    spark: SparkSession, data_dir: str, *extra_tables: TableSpec
) -> str:
    """Return a digest that changes whenever a source file of ``read_condensed`` or ``extra_tables`` changes."""
    table_paths = (
        locate_table(spark, data_dir, table)
        for table in (*REQUIRED_TABLES, COUNTRIES, REGION_MAP, *extra_tables)
    )
    paths = [
        path
        for path in (*table_paths, f"{data_dir}/{FORMATS_FILE}")
        if path and exists(spark, path)
    ]
    return inputs_version(spark, paths)
