"""The flow detail table and the summaries derived from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.aggregates import group_sum, group_sums, rollup_grains
from flowlens.operators.cleaning import drop_invalid, project
from flowlens.operators.joins import left_enrich
from flowlens.operators.ordering import sort_rows
from flowlens.plans.facts import ROUTE_KEYS, normalize_arrivals, join_entry_points
from flowlens.plans.flows.origins import (
    resolve_origins,
    build_deduplicated_origins,
    with_origins,
)

DETAIL_KEYS = ("year", "region", "country", "country_label", "poe", "state")
# Maps each source count column to its output column name.
MEASURES = {
    "arrivals": "total_arrivals",
    "arrivals_male": "male_arrivals",
    "arrivals_female": "female_arrivals",
}
GROUPING_SETS = (
    ("year", "region", "state"),
    ("year", "region"),
    ("year", "state"),
    ("region",),
    ("state",),
    (),
)


def flow_detail(
    arrivals: DataFrame,
    entry_points: DataFrame,
    countries: DataFrame | None = None,
    region_map: DataFrame | None = None,
    one_region_per_country: bool = False,
    by_year: bool = True,
) -> DataFrame:
    """Aggregate arrivals by year, region, origin and entry point, including gender totals when available.

    Records without a valid date, an origin or an entry point in a known state are dropped. For summaries across
    all years, set ``by_year=False`` to shuffle far fewer rows.
    """
    origins = resolve_origins(countries, region_map, one_region_per_country)
    return select_flow_detail(
        enrich_routes(sum_route_counts(arrivals, by_year), entry_points, origins)
    )


def sum_route_counts(arrivals: DataFrame, by_year: bool = True) -> DataFrame:
    """Sum the counts of records with a valid date by route, and also by year if ``by_year`` is true."""
    return group_sums(
        normalize_arrivals(arrivals),
        ["year", *ROUTE_KEYS] if by_year else ROUTE_KEYS,
        _get_count_columns(arrivals),
    )


def enrich_routes(
    routes: DataFrame,
    entry_points: DataFrame,
    origins: DataFrame | None,
    *extra_columns: str
) -> DataFrame:
    """Add the origin's region and label and the entry point's state and ``extra_columns`` to aggregated ``routes``."""
    joined = join_entry_points(
        routes,
        entry_points.withColumn("registered", F.lit(True)),
        "registered",
        "state",
        *extra_columns,
    )
    return with_origins(joined, origins, _get_count_columns(routes))


def select_flow_detail(routes: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the flow detail columns and ``extra_columns`` from enriched ``routes`` with an origin and a state."""
    columns = [
        name
        for name in (*DETAIL_KEYS, *MEASURES, *extra_columns)
        if name in routes.columns
    ]
    return project(drop_invalid(routes, ["country", "state"]), columns, MEASURES)


def build_detail_with_modes(
    arrivals: DataFrame, entry_points: DataFrame, origins: DataFrame | None
) -> DataFrame:
    """Build the flow detail across all years, including each entry point's travel mode (``type``)."""
    return select_flow_detail(
        enrich_routes(
            sum_route_counts(arrivals, by_year=False), entry_points, origins, "type"
        ),
        "type",
    )


def sort_for_report(detail: DataFrame, position: str | None = None) -> DataFrame:
    """Sort the detail by year and region, largest flows first. ``position`` names an optional row number column."""
    sort_keys = ["year", "region", "total_arrivals", "country", "country_label", "poe"]
    return sort_rows(
        detail, sort_keys, [key != "total_arrivals" for key in sort_keys], position
    )


def flow_country_totals(detail: DataFrame) -> DataFrame:
    """Sum arrivals by origin and entry point across all years."""
    return group_sum(
        detail, ["country", "country_label", "poe", "state"], "total_arrivals"
    )


def flow_region_summary(detail: DataFrame) -> DataFrame:
    """Sum arrivals by world region across all years."""
    return group_sum(detail, ["region"], "total_arrivals")


def flow_rollup_grains(detail: DataFrame) -> DataFrame:
    """Aggregate the detail over ``GROUPING_SETS``. Every grouping set sums to the same grand total."""
    # Pre-aggregate to the finest grain so that far fewer rows are replicated for the coarser grouping sets.
    return rollup_grains(
        group_sum(detail, GROUPING_SETS[0], "total_arrivals"),
        GROUPING_SETS,
        "total_arrivals",
    )


def enriched_arrivals(
    arrivals: DataFrame, entry_points: DataFrame, countries: DataFrame
) -> DataFrame:
    """Enrich arrivals with entry point and origin attributes and a match flag for each join.

    Each record with a valid date appears exactly once.
    """
    normalized_arrivals = normalize_arrivals(arrivals).select(
        "date", *ROUTE_KEYS, "arrivals"
    )
    joined = left_enrich(
        normalized_arrivals,
        entry_points.select("poe", "state", "type"),
        "poe",
        indicator="poe_matched",
    )
    return with_origins(joined, build_deduplicated_origins(countries)).select(
        *normalized_arrivals.columns,
        "poe_matched",
        "state",
        "type",
        F.col("listings").isNotNull().alias("country_matched"),
        "region",
        "country_label",
    )


def _get_count_columns(df: DataFrame) -> list[str]:
    return [name for name in MEASURES if name in df.columns]
