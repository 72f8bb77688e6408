"""A stratified sample of arrival records, small enough to load in a browser."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.sampling import stratified_sample
from flowlens.plans.facts import ROUTE_KEYS, parse_arrivals, join_entry_points
from flowlens.sources.inputs import stable_row_id

ROWS_PER_STRATUM = 500


def stratified_arrivals_sample(
    arrivals: DataFrame,
    entry_points: DataFrame,
    size: int = ROWS_PER_STRATUM,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``size`` records per year and travel mode, each weighted by the number of rows it represents."""
    with_row_id = parse_arrivals(
        arrivals.withColumn("position", stable_row_id(arrivals))
    )
    records = with_row_id.select("year", *ROUTE_KEYS, "date", "arrivals", "position")
    group_counts = join_entry_points(
        parse_arrivals(arrivals).groupBy("year", "poe").count(), entry_points, "type"
    )
    return stratified_sample(
        records, group_counts, ["year", "type"], F.col("position"), size, seed
    ).drop("position")
