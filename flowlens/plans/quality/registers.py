"""Validate arrival records against the entry point and country dimension tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import fill_missing
from flowlens.functions.dates import parse_date
from flowlens.functions.numbers import parse_count
from flowlens.functions.regions import (
    OTHER_REGION,
    OTHER_SUPER_REGION,
    super_region_by_region,
)
from flowlens.functions.text import country_code
from flowlens.operators.aggregates import distinct_rows, group_sum, group_sums
from flowlens.operators.cleaning import derive
from flowlens.operators.joins import enrich_country, left_enrich, unmatched_keys
from flowlens.operators.ordering import number_rows
from flowlens.operators.reshape import fold
from flowlens.operators.spelling import nearest_spelling
from flowlens.plans.facts import (
    ROUTE_KEYS,
    normalize_arrivals,
    aggregate_by_origin,
    aggregate_by_route,
    join_entry_points,
    with_state,
)
from flowlens.plans.flows.origins import (
    build_origins_from_metadata,
    build_deduplicated_origins,
    with_origins,
)
from flowlens.sources.workspace import checkpoint


def find_unmatched_keys(
    arrivals: DataFrame, entry_points: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the unmatched entry points and origins of arrivals with a valid date, numbered in lexicographic order."""
    join_keys = ["dimension", "key_value"]
    fact_keys = fold(normalize_arrivals(arrivals), ["arrivals"], ROUTE_KEYS, *join_keys)
    dimension_keys = entry_points.select(F.lit("poe"), "poe").union(
        build_origins_from_metadata(countries).select(F.lit("country"), "country")
    )
    return number_rows(
        unmatched_keys(
            fact_keys, dimension_keys.toDF(*join_keys), join_keys, ["arrivals"]
        ),
        ["key_value"],
        ["dimension"],
    )


def entry_point_name_suggestions(
    arrivals: DataFrame, entry_points: DataFrame
) -> DataFrame:
    """Return each unmatched entry point name with its row count and a known name within edit distance 1, if any."""
    return nearest_spelling(
        checkpoint(unmatched_keys(arrivals, entry_points, "poe")), entry_points, "poe"
    )


def arrivals_reconciliation(
    arrivals: DataFrame, entry_points: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return row counts and arrival totals at each stage from the raw input to the published flows.

    ``input`` is split into ``bad_date``, ``no_state``, ``no_country`` and ``kept`` by the first matching condition.
    Codes that are listed more than once add ``extra_matches``; ``published`` is ``kept`` plus ``extra_matches``.
    """
    parsed = derive(
        arrivals,
        dated=parse_date("date").isNotNull(),
        country=country_code("country"),
        arrivals=parse_count("arrivals"),
        row_count=F.lit(1),
    )
    routes = join_entry_points(
        group_sums(parsed, ["dated", *ROUTE_KEYS], ["row_count", "arrivals"]),
        entry_points,
        "state",
    )
    outcome = (
        F.when(~F.col("dated"), "bad_date")
        .when(F.col("state").isNull(), "no_state")
        .when(F.col("country").isNull(), "no_country")
        .otherwise("kept")
    )
    listing_counts = group_sum(
        build_origins_from_metadata(countries), ["country"], "listings"
    )
    classified = left_enrich(
        routes, listing_counts, "country", bounded=True
    ).withColumn("fate", outcome)

    # Each weight is the number of times a route is counted at that stage.
    weights = {
        name: (F.col("fate") == name).cast("int")
        for name in ("bad_date", "no_state", "no_country", "kept")
    }
    published_weight = weights["kept"] * fill_missing("listings", 1)
    weights = {
        "input": F.lit(1),
        **weights,
        "extra_matches": published_weight - weights["kept"],
        "published": published_weight,
    }
    stage_metrics = F.array(
        *(_build_stage_metrics(name, weight) for name, weight in weights.items())
    )
    return classified.agg(stage_metrics.alias("stages")).select(F.inline("stages"))


def region_double_counting(
    arrivals: DataFrame, entry_points: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compare each region's published yearly arrivals with corrected totals that count every origin only once."""
    # Encode both counting methods as weights in one origins table, so that a single join yields both totals.
    published_origins = derive(
        build_origins_from_metadata(countries), corrected=F.lit(0)
    )
    corrected_origins = derive(
        build_deduplicated_origins(countries), listings=F.lit(0), corrected=F.lit(1)
    )
    totals = group_sum(
        with_state(aggregate_by_route(arrivals, "year"), entry_points),
        ["year", "country"],
        "arrivals",
    )
    return (
        with_origins(totals, published_origins.unionByName(corrected_origins))
        .groupBy("year", "region")
        .agg(
            F.sum(F.col("arrivals") * fill_missing("listings", 1)).alias(
                "published_arrivals"
            ),
            F.sum(F.col("arrivals") * fill_missing("corrected", 1)).alias(
                "corrected_arrivals"
            ),
        )
        .withColumn("excess", F.col("published_arrivals") - F.col("corrected_arrivals"))
    )


def super_region_comparison(
    arrivals: DataFrame,
    countries: DataFrame,
    region_map: DataFrame,
    super_region_codes: DataFrame,
) -> DataFrame:
    """Compare each origin's super-region from its continent, the fallback map and the gender chart's code lists."""
    origin_regions = enrich_country(
        aggregate_by_origin(arrivals), countries
    ).withColumn("region", fill_missing("continent_name", OTHER_REGION))
    return (
        distinct_rows(origin_regions, ["country", "region", "arrivals"])
        .join(
            region_map.select("country", F.col("region").alias("mapped_region")),
            "country",
            "left",
        )
        .join(super_region_codes.select("country", "super_region"), "country", "left")
        .select(
            "country",
            "region",
            "arrivals",
            super_region_by_region("region").alias("by_region"),
            super_region_by_region("mapped_region").alias("by_fallback"),
            fill_missing("super_region", OTHER_SUPER_REGION).alias("by_code"),
        )
        .withColumn(
            "agree",
            (F.col("by_region") == F.col("by_fallback"))
            & (F.col("by_region") == F.col("by_code")),
        )
    )


def _build_stage_metrics(stage_name: str, weight: Column) -> Column:
    weighted_sums = (
        fill_missing(F.sum(weight * F.col(measure)), 0).alias(measure)
        for measure in ("row_count", "arrivals")
    )
    return F.struct(F.lit(stage_name).alias("stage"), *weighted_sums)
