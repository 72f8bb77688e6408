"""Rankings, top-N queries and sort orders."""

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators.aggregates import group_sum
from flowlens.operators.ordering import first_rows, order_by_list, sort_order, sort_rows
from flowlens.operators.ranking import (
    dense_rank_desc,
    filter_top_ranked,
    order_by_measure,
    rank_desc,
    top_k_with_ties,
    top_n_groups,
)
from flowlens.plans.facts import (
    ROUTE_KEYS,
    TRAVEL_MODES,
    aggregate_by_entry_point,
    aggregate_by_route,
    aggregate_by_state,
    parse_arrivals,
    join_entry_points,
)
from flowlens.sources.inputs import read_table, read_tables
from flowlens.sources.schemas import ARRIVALS, ENTRY_POINTS


def entry_point_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all entry points by arrivals within each year."""
    return rank_desc(
        aggregate_by_entry_point(read_table(spark, data_dir, ARRIVALS), "year"),
        "arrivals",
        ["year"],
    )


def route_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense-rank all routes by total arrivals."""
    return dense_rank_desc(
        aggregate_by_route(read_table(spark, data_dir, ARRIVALS)), "arrivals"
    )


def routes_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort routes by origin, then arrivals descending, and add row numbers for a printed directory."""
    routes = aggregate_by_route(read_table(spark, data_dir, ARRIVALS))
    return sort_rows(
        routes, ["country", "arrivals", "poe"], [True, False, True], position="position"
    )


def largest_tallies(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the top ``n`` records by arrival count to help spot data entry errors."""
    columns = ["arrivals", "date", *ROUTE_KEYS]
    arrivals = parse_arrivals(read_table(spark, data_dir, ARRIVALS)).select(*columns)
    return first_rows(arrivals, sort_order(columns, [False, True, True, True]), n)


def top_routes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` routes by arrivals across all years, including ties at the cutoff."""
    return top_k_with_ties(
        aggregate_by_route(read_table(spark, data_dir, ARRIVALS)), "arrivals", k
    )


def top_states_by_year(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return yearly totals for the top ``n`` states by overall arrivals."""
    return top_n_groups(
        _load_yearly_state_totals(spark, data_dir), "state", "arrivals", n, bounded=True
    )


def leading_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top origin by arrivals for each entry point and year, including ties."""
    routes = aggregate_by_route(read_table(spark, data_dir, ARRIVALS), "year")
    return filter_top_ranked(
        rank_desc(routes, "arrivals", ["poe", "year"], bounded=True)
    ).drop("rank")


def states_in_traffic_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's yearly arrivals with its axis position, ordered by total arrivals descending."""
    return order_by_measure(
        _load_yearly_state_totals(spark, data_dir), "state", "arrivals"
    )


def modes_in_legend_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each travel mode's quarterly arrivals with its position in the chart legend."""
    arrivals, entry_points = read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS)
    quarterly_totals = join_entry_points(
        aggregate_by_entry_point(arrivals, "quarter"), entry_points, "type"
    )
    return order_by_list(
        group_sum(quarterly_totals, ["quarter", "type"], "arrivals"),
        "type",
        TRAVEL_MODES,
    )


def _load_yearly_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    arrivals, entry_points = read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS)
    return aggregate_by_state(parse_arrivals(arrivals), entry_points, ["year"])
