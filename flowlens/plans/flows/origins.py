"""Map each origin code to its region and display name.

An origins table has the columns ``country``, ``region``, ``country_label`` and ``listings``, the number of
times that arrivals from the code are counted under that region and label.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import fill_missing
from flowlens.functions.regions import OTHER_REGION, map_region
from flowlens.functions.text import clean_code, short_name
from flowlens.operators.joins import left_enrich
from flowlens.sources.schemas import COUNTRIES, REGION_MAP

log = logging.getLogger(__name__)


def resolve_origins(
    countries: DataFrame | None,
    region_map: DataFrame | None = None,
    one_region_per_country: bool = False,
) -> DataFrame | None:
    """Build origins from the country metadata, or warn and fall back if it is missing or lacks a required column.

    The fallback is ``region_map`` if given, otherwise ``None`` to select the built-in list. One source is used for
    the whole run, so a code missing from usable metadata is ``Other`` even if the fallback maps it.
    """
    if countries is not None and set(COUNTRIES.required) <= set(countries.columns):
        return (
            build_deduplicated_origins(countries)
            if one_region_per_country
            else build_origins_from_metadata(countries)
        )
    fallback_source = (
        "the built-in region list" if region_map is None else REGION_MAP.name
    )
    log.warning("No usable country metadata: falling back to %s", fallback_source)
    return None if region_map is None else build_origins_from_region_map(region_map)


def build_origins_from_metadata(countries: DataFrame) -> DataFrame:
    """Build origins from all metadata rows. A code listed on two continents counts fully in both."""
    listings = _with_region_and_label(_select_country_listings(countries))
    return listings.groupBy("country", "region", "country_label").agg(
        F.count("*").alias("listings")
    )


def build_deduplicated_origins(countries: DataFrame) -> DataFrame:
    """Build origins with one row per code, keeping the first by continent, then name (ascending, nulls last)."""
    continent = F.col("continent_name")
    name = F.col("country_name")
    first_listing = F.min(
        F.struct(continent.isNull(), continent, name.isNull(), name)
    ).alias("first")
    deduplicated = (
        _select_country_listings(countries)
        .groupBy("country")
        .agg(first_listing)
        .select("country", "first.*")
    )
    return _with_region_and_label(deduplicated).withColumn("listings", F.lit(1))


def build_origins_from_region_map(region_map: DataFrame) -> DataFrame:
    """Build origins from a code-to-region lookup table, using the code as the label."""
    return region_map.select(
        "country",
        "region",
        F.col("country").alias("country_label"),
        F.lit(1).alias("listings"),
    )


def with_origins(
    df: DataFrame, origins: DataFrame | None, measures: Sequence[str] = ()
) -> DataFrame:
    """Join ``region``, ``country_label`` and ``listings`` on the cleaned code, weighting ``measures`` by ``listings``.

    An unmatched code counts once, in region ``Other``, and has null ``listings``. If ``origins`` is ``None``,
    the built-in region list is used.
    """
    if origins is None:
        region = map_region("country")
        listings = F.when(region != OTHER_REGION, 1)
        return df.withColumns(
            {"region": region, "country_label": F.col("country"), "listings": listings}
        )
    return left_enrich(df, origins, "country", bounded=True).withColumns(
        {
            "region": fill_missing("region", OTHER_REGION),
            "country_label": fill_missing("country_label", F.col("country")),
            **{name: F.col(name) * fill_missing("listings", 1) for name in measures},
        }
    )


def _select_country_listings(countries: DataFrame) -> DataFrame:
    return countries.select(
        clean_code("three_letter_country_code").alias("country"),
        "continent_name",
        "country_name",
    )


def _with_region_and_label(listings: DataFrame) -> DataFrame:
    return listings.select(
        "country",
        fill_missing("continent_name", OTHER_REGION).alias("region"),
        fill_missing(short_name("country_name"), F.col("country")).alias(
            "country_label"
        ),
    )
