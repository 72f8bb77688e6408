"""Read the flow detail and its inputs, including optional ones, for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from flowlens.concurrency import run_concurrently
from flowlens.plans.flows.detail import (
    enrich_routes,
    select_flow_detail,
    sum_route_counts,
)
from flowlens.plans.flows.origins import resolve_origins
from flowlens.sources.csv_files import scan_csv_typed
from flowlens.sources.formats import Formats
from flowlens.sources.inputs import read_optional_table, read_tables
from flowlens.sources.schemas import ARRIVALS, COUNTRIES, ENTRY_POINTS, REGION_MAP


def read_origins(
    spark: SparkSession, data_dir: str, one_region_per_country: bool = False
) -> DataFrame | None:
    """Load origins from the country metadata. The region map is read only if the metadata is missing or unusable."""
    countries = read_optional_table(spark, data_dir, COUNTRIES)
    region_map = (
        read_optional_table(spark, data_dir, REGION_MAP) if countries is None else None
    )
    return resolve_origins(countries, region_map, one_region_per_country)


def read_flow_inputs(
    spark: SparkSession, data_dir: str, formats: Formats | None = None
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Read the arrivals, entry points and origins."""
    (arrivals, entry_points), origins = run_concurrently(
        spark,
        lambda: read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS, formats=formats),
        lambda: read_origins(spark, data_dir),
    )
    return arrivals, entry_points, origins


def read_detail(
    spark: SparkSession,
    data_dir: str,
    by_year: bool = True,
    formats: Formats | None = None,
) -> DataFrame:
    """Compute the flow detail from the input tables."""
    arrivals, entry_points, origins = read_flow_inputs(spark, data_dir, formats)
    return select_flow_detail(
        enrich_routes(sum_route_counts(arrivals, by_year), entry_points, origins)
    )


def read_published_detail(spark: SparkSession, published_dir: str) -> DataFrame:
    """Read the flow detail that the flow job wrote under ``published_dir``."""
    column_types = {"year": "int", "total_arrivals": "bigint"}
    # Detail keys are never null, so any null here is an empty string that was read back from CSV as null.
    return scan_csv_typed(
        spark, f"{published_dir}/flow_detail", column_types, multiline=True
    ).fillna("")
