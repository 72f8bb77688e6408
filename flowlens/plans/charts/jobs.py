"""Job entry points for chart data. Parameters correspond to the dashboard's sliders and menus."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators.cleaning import ALL
from flowlens.plans.charts import entry_points, gender, maps, modes, sample
from flowlens.plans.facts import FIRST_YEAR, LAST_YEAR, join_entry_points
from flowlens.plans.flows.detail import build_detail_with_modes
from flowlens.plans.flows.reading import read_flow_inputs, read_published_detail
from flowlens.sources.inputs import read_optional_table, read_table, read_tables
from flowlens.sources.schemas import ARRIVALS, ENTRY_POINTS, SUPER_REGION_CODES


def entry_point_geo_totals(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Aggregate a year's arrivals by entry point, with coordinates for the map."""
    return maps.entry_point_geo_totals(
        *read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS), year
    )


def entry_point_geo_totals_all_years(
    spark: SparkSession, data_dir: str, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Aggregate arrivals by entry point for every selectable year, with coordinates for the map."""
    tables = read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS)
    return maps.entry_point_geo_totals_all_years(*tables, first, last)


def map_grid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly arrivals at three grid resolutions, for zoom levels that cannot show individual points."""
    return maps.map_grid_totals(*read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS))


def gateway_clusters(
    spark: SparkSession, data_dir: str, radius_km: float = maps.GATEWAY_RADIUS_KM
) -> DataFrame:
    """Cluster nearby entry points into gateways so that their map markers do not overlap."""
    return maps.gateway_clusters(
        *read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS), radius_km
    )


def top_entry_points(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR, k: int = 10
) -> DataFrame:
    """List a year's busiest entry points with their travel mode and state."""
    return entry_points.top_entry_points(
        *read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS), year, k
    )


def top_entry_point_summary(
    spark: SparkSession,
    data_dir: str,
    year: int = LAST_YEAR,
    descriptions: Mapping[str, str] | None = None,
    default_description: str = entry_points.DEFAULT_DESCRIPTION,
) -> DataFrame:
    """Build the caption for a year's busiest entry point."""
    top_df = top_entry_points(spark, data_dir, year, k=1)
    return entry_points.top_entry_point_summary(
        top_df, year, descriptions, default_description
    )


def top_entry_points_all_years(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
) -> DataFrame:
    """List the busiest entry points for every selectable year, with their prior-year rank."""
    tables = read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS)
    return entry_points.top_entry_points_all_years(*tables, first, last, k)


def peak_entry_point_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximum yearly total of any entry point, so that all years can share one axis scale."""
    return entry_points.peak_entry_point_total(read_table(spark, data_dir, ARRIVALS))


def top_countries_by_mode(
    spark: SparkSession,
    data_dir: str,
    super_region: str = ALL,
    n: int = 3,
    group_by_code: bool = False,
    published_dir: str | None = None,
) -> DataFrame:
    """Break down arrivals from a super-region's top origin countries by travel mode.

    The flow detail is recomputed unless ``published_dir`` points to the flow job's output.
    """
    detail = _load_detail_with_modes(spark, data_dir, published_dir)
    return modes.top_countries_by_mode(detail, super_region, n, group_by_code)


def top_country_mode_mix(
    spark: SparkSession,
    data_dir: str,
    super_region: str = ALL,
    published_dir: str | None = None,
) -> DataFrame:
    """Build the travel mode breakdown and caption for the top origin country."""
    top_df = top_countries_by_mode(
        spark, data_dir, super_region, n=1, published_dir=published_dir
    )
    return modes.top_country_mode_mix(top_df, super_region)


def top_countries_all_choices(
    spark: SparkSession, data_dir: str, n: int = 3, published_dir: str | None = None
) -> DataFrame:
    """Break down arrivals from the top origin countries by travel mode for every super-region menu option."""
    return modes.get_top_countries_all_choices(
        _load_detail_with_modes(spark, data_dir, published_dir), n
    )


def country_mode_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stacked bar segments by travel mode for every origin country code."""
    return modes.country_mode_stack(
        *read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS)
    )


def state_mode_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sea, air and land shares of arrivals per state and year."""
    return modes.state_mode_mix(*read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS))


def gender_split(
    spark: SparkSession, data_dir: str, year: int = FIRST_YEAR, super_region: str = ALL
) -> DataFrame:
    """Break down a year's arrivals from a super-region by gender."""
    codes = (
        None
        if super_region == ALL
        else read_optional_table(spark, data_dir, SUPER_REGION_CODES)
    )
    return gender.gender_split(
        read_table(spark, data_dir, ARRIVALS), year, super_region, codes
    )


def gender_split_summary(
    spark: SparkSession, data_dir: str, year: int = FIRST_YEAR, super_region: str = ALL
) -> DataFrame:
    """Build the centre label of the gender donut chart."""
    return gender.summarize_gender_split(
        gender_split(spark, data_dir, year, super_region)
    )


def gender_split_all_choices(
    spark: SparkSession, data_dir: str, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Break down arrivals by gender for every selectable year and super-region."""
    codes = read_optional_table(spark, data_dir, SUPER_REGION_CODES)
    return gender.compute_gender_split_all_choices(
        read_table(spark, data_dir, ARRIVALS), codes, first, last
    )


def gender_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly route totals in long format, so that charts can colour by gender."""
    return gender.gender_long_form(read_table(spark, data_dir, ARRIVALS))


def stratified_arrivals_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = sample.ROWS_PER_STRATUM,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible, weighted sample of arrival records, stratified to cover sparse years and rare modes."""
    return sample.stratified_arrivals_sample(
        *read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS), size, seed
    )


def _load_detail_with_modes(
    spark: SparkSession, data_dir: str, published_dir: str | None
) -> DataFrame:
    if published_dir is None:
        return build_detail_with_modes(*read_flow_inputs(spark, data_dir))
    return join_entry_points(
        read_published_detail(spark, published_dir),
        read_table(spark, data_dir, ENTRY_POINTS),
        "type",
    )
