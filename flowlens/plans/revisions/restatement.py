"""Restate the flow detail with all known data quality issues in the inputs corrected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.dates import extract_year
from flowlens.operators.aggregates import group_sums
from flowlens.operators.joins import unmatched_keys
from flowlens.operators.spelling import nearest_spelling
from flowlens.plans.facts import ROUTE_KEYS, with_state
from flowlens.plans.flows.detail import select_flow_detail
from flowlens.plans.flows.origins import build_deduplicated_origins, with_origins
from flowlens.plans.revisions.corrections import (
    apply_revisions,
    get_current_totals,
    daily_route_totals,
    get_valid_revisions,
)
from flowlens.sources.schemas import COUNT_COLUMNS
from flowlens.sources.workspace import stage


def restated_flow_detail(
    arrivals: DataFrame,
    revisions: DataFrame,
    entry_points: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """Build the flow detail with four corrections.

    Arrival records are deduplicated. Revisions are applied using the original route names. Unmatched names within
    edit distance 1 of a known entry point are then mapped to it. Each origin is assigned a single region.
    """
    daily = daily_route_totals(arrivals, count_repeats=False)
    revised = get_current_totals(apply_revisions(daily, get_valid_revisions(revisions)))
    yearly = stage(
        group_sums(
            revised.withColumn("year", extract_year("date")),
            ["year", *ROUTE_KEYS],
            COUNT_COLUMNS,
        )
    )
    fuzzy_matches = nearest_spelling(
        unmatched_keys(yearly, entry_points, "poe"), entry_points, "poe"
    )
    corrected = yearly.join(fuzzy_matches, "poe", "left").withColumn(
        "poe", F.coalesce("suggestion", "poe")
    )
    enriched = with_state(
        group_sums(corrected, ["year", *ROUTE_KEYS], COUNT_COLUMNS), entry_points
    )
    return select_flow_detail(
        with_origins(enriched, build_deduplicated_origins(countries))
    )
