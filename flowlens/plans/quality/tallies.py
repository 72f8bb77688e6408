"""Data quality checks on arrival records: duplicates, gender count mismatches, spikes and late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import fill_missing
from flowlens.functions.dates import quarter_end
from flowlens.functions.numbers import parse_count, percent
from flowlens.operators.cleaning import derive, drop_invalid
from flowlens.operators.joins import detect_hot_keys
from flowlens.operators.partitioning import repartition_by_size
from flowlens.plans.facts import (
    aggregate_by_entry_point,
    aggregate_by_state,
    parse_arrivals,
)
from flowlens.sources.schemas import ARRIVAL_COLUMNS


def repeated_arrival_rows(arrivals: DataFrame) -> DataFrame:
    """Return duplicate records, compared on their raw values, and the excess arrivals they contribute."""
    # Nearly all records are unique, so repartition before aggregating. Hot keys are salted by input partition
    # to avoid skew; all other keys get salt 0.
    salt = detect_hot_keys(arrivals, ARRIVAL_COLUMNS).cast("int") * (
        F.spark_partition_id() + 1
    )
    salted = arrivals.select(*ARRIVAL_COLUMNS, "received_at", salt.alias("part"))
    keys = [*ARRIVAL_COLUMNS, "part"]
    grouped = repartition_by_size(salted, keys, arrivals).groupBy(*keys)
    partial_counts = grouped.agg(
        F.count("*").alias("copies"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    candidates = partial_counts.filter((F.col("copies") > 1) | (F.col("part") > 0))
    total_counts = candidates.groupBy(*ARRIVAL_COLUMNS).agg(
        F.sum("copies").alias("copies"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )
    excess = (F.col("copies") - 1) * fill_missing(parse_count("arrivals"), 0)
    return total_counts.filter(F.col("copies") > 1).withColumn(
        "excess_arrivals", excess
    )


def gender_count_mismatches(arrivals: DataFrame) -> DataFrame:
    """Return the entry points and years with missing counts, or gender counts that do not sum to the total."""
    parsed = parse_arrivals(drop_invalid(arrivals, ["poe"]), bad_count=None)
    return (
        parsed.withColumn(
            "gap", F.col("arrivals") - F.col("arrivals_male") - F.col("arrivals_female")
        )
        .groupBy("poe", "year")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("gap").isNull()).alias("incomplete_rows"),
            F.count_if(F.col("gap") != 0).alias("mismatched_rows"),
            fill_missing(F.sum(F.abs("gap")), 0).alias("absolute_gap"),
        )
        .filter((F.col("incomplete_rows") > 0) | (F.col("mismatched_rows") > 0))
    )


def detect_daily_arrival_spikes(
    arrivals: DataFrame, days: int = 28, min_history: int = 7, factor: float = 5
) -> DataFrame:
    """Return the days on which an entry point exceeds ``factor`` times its median over the preceding ``days``.

    The rolling median covers only days with records. It requires ``min_history`` of them and must be positive.
    """
    trailing_window = (
        Window.partitionBy("poe").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    )
    history_days = F.size("history")
    median = (
        F.get("history", F.shiftright(history_days - 1, 1))
        + F.get("history", F.shiftright(history_days, 1))
    ) / 2
    return (
        aggregate_by_entry_point(arrivals, "date")
        .withColumn("history", F.collect_list("arrivals").over(trailing_window))
        # Prefilter on the window minimum, which needs no sort: any spike also exceeds that multiple of it.
        .filter(
            (history_days >= min_history)
            & (F.col("arrivals") > factor * F.array_min("history"))
        )
        .withColumn("history", F.sort_array("history"))
        .select(
            "poe",
            "date",
            "arrivals",
            history_days.alias("history_days"),
            median.alias("baseline"),
        )
        .filter(
            (F.col("baseline") > 0) & (F.col("arrivals") > factor * F.col("baseline"))
        )
    )


def compute_quarterly_completeness(
    arrivals: DataFrame, entry_points: DataFrame, deadlines: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Compute the share of each state's quarterly arrivals received by each deadline, in days after quarter end."""
    parsed = parse_arrivals(arrivals).withColumn(
        "delay", F.datediff(F.to_date("received_at"), quarter_end("date"))
    )
    first_deadline_met = F.coalesce(
        *(F.when(F.col("delay") <= days, days) for days in sorted(deadlines))
    )
    bucketed = derive(parsed, met=first_deadline_met, tallies=F.lit(1))
    totals = aggregate_by_state(
        bucketed, entry_points, ["quarter", "met"], ["arrivals", "tallies"]
    )
    is_on_time = F.col("met") <= F.col("days_after")
    return (
        totals.withColumn("days_after", F.explode(F.lit(list(deadlines))))
        .groupBy("state", "quarter", "days_after")
        .agg(
            F.sum(F.when(is_on_time, F.col("arrivals")).otherwise(0)).alias(
                "known_arrivals"
            ),
            F.sum("arrivals").alias("final_arrivals"),
            F.sum(F.when(is_on_time, 0).otherwise(F.col("tallies"))).alias("late_rows"),
        )
        .withColumn("known_pct", percent("known_arrivals", "final_arrivals"))
    )
