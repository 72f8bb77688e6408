"""Validate, resolve and apply revisions.

A revision upserts or deletes the total for one route and day. The latest issued wins, with ties broken by highest id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.dates import parse_date
from flowlens.functions.text import is_blank
from flowlens.operators.aggregates import group_sums
from flowlens.operators.cleaning import derive, drop_invalid
from flowlens.operators.joins import detect_hot_keys
from flowlens.operators.ordering import accumulate
from flowlens.operators.partitioning import repartition_by_size
from flowlens.plans.facts import ROUTE_KEYS, parse_count_column, get_route_arrivals
from flowlens.sources.running_table import IncrementalTable
from flowlens.sources.schemas import COUNT_COLUMNS, ARRIVAL_COLUMNS

SET, DELETE = "set", "delete"
ROUTE_DAY_KEYS = (*ROUTE_KEYS, "date")
MONTH_PARTITION_EXPR = "trunc(date, 'month')"
# Schema of the stored daily table. Deletes are kept as tombstones so that an older revision cannot restore the row.
DAILY_SCHEMA = (
    "poe string, country string, date date, issued_at timestamp_ntz, revision_id bigint, op string, "
    "arrivals bigint, arrivals_male bigint, arrivals_female bigint"
)


def get_valid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the typed revisions with a known operation, a route and a valid date. Duplicates are kept."""
    typed = get_route_arrivals(revisions.filter(F.col("op").isin(SET, DELETE)))
    return typed.select(
        *ROUTE_DAY_KEYS, "issued_at", "revision_id", "op", *COUNT_COLUMNS
    )


def get_invalid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the invalid revisions unchanged, with a rejection ``reason``."""
    reason = (
        F.when(
            F.col("op").isNull() | ~F.col("op").isin(SET, DELETE), "unknown operation"
        )
        .when(parse_date("date").isNull(), "bad date")
        .when(F.col("poe").isNull() | is_blank("country"), "no route")
    )
    return drop_invalid(revisions.withColumn("reason", reason), ["reason"])


def latest_revisions(usable: DataFrame) -> DataFrame:
    """Return the latest revision for each route and day."""
    latest = F.max(F.struct("issued_at", "revision_id", "op", *COUNT_COLUMNS))
    return (
        usable.groupBy(*ROUTE_DAY_KEYS)
        .agg(latest.alias("winner"))
        .select(*ROUTE_DAY_KEYS, "winner.*")
    )


def get_revision_outcomes(latest: DataFrame) -> DataFrame:
    """Return the outcome of each latest revision: a ``deleted`` flag and, unless deleted, its ``arrivals``."""
    is_deleted = F.col("op") == DELETE
    arrivals = F.when(~is_deleted, F.col("arrivals"))
    return latest.select(
        *ROUTE_DAY_KEYS,
        "revision_id",
        "issued_at",
        is_deleted.alias("deleted"),
        arrivals.alias("arrivals"),
    )


def daily_route_totals(arrivals: DataFrame, count_repeats: bool = True) -> DataFrame:
    """Build the daily table before revisions. If ``count_repeats`` is false, deduplicate on raw values first."""
    route_arrivals = (
        get_route_arrivals(arrivals)
        if count_repeats
        else _deduplicate_route_arrivals(arrivals)
    )
    return derive(
        group_sums(route_arrivals, ROUTE_DAY_KEYS, COUNT_COLUMNS),
        issued_at=F.lit(None).cast("timestamp_ntz"),
        revision_id=F.lit(None).cast("bigint"),
        op=F.lit(None).cast("string"),
    )


def apply_revisions(daily: DataFrame, usable: DataFrame) -> DataFrame:
    """Merge the ``usable`` revisions into the daily table. The merge is idempotent and order-independent.

    New revisions are resolved against those already applied. Unrevised rows, the bulk of the table, are only filtered.
    """
    is_revised = F.col("revision_id").isNotNull()
    latest = latest_revisions(daily.filter(is_revised).unionByName(usable))
    affected_keys = usable.select(*ROUTE_DAY_KEYS).distinct()
    return (
        daily.filter(~is_revised)
        .join(affected_keys, list(ROUTE_DAY_KEYS), "left_anti")
        .unionByName(latest)
    )


def open_daily_table(spark: SparkSession, path: str) -> IncrementalTable:
    """Open the daily table, partitioned by month. Revisions are appended as rows that supersede older versions."""
    return IncrementalTable(
        spark,
        path,
        DAILY_SCHEMA,
        lambda df: apply_revisions(df, _filter_revised_rows(df)),
        period=MONTH_PARTITION_EXPR,
    )


def rebuild_daily_totals(daily: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Recompute the daily table from ``arrivals`` and reapply its existing revisions."""
    return apply_revisions(daily_route_totals(arrivals), _filter_revised_rows(daily))


def new_winners(daily: DataFrame, usable: DataFrame) -> DataFrame:
    """Return the unapplied ``usable`` revisions that supersede all others, including those in the daily table."""
    applied = _filter_revised_rows(daily)
    return latest_revisions(applied.unionByName(usable)).join(
        applied, [*ROUTE_DAY_KEYS, "revision_id"], "left_anti"
    )


def get_current_totals(daily: DataFrame) -> DataFrame:
    """Return the current daily totals, excluding tombstones."""
    return daily.filter(~F.col("op").eqNullSafe(DELETE)).select(
        *ROUTE_DAY_KEYS, *COUNT_COLUMNS, "revision_id"
    )


def revision_history(usable: DataFrame) -> DataFrame:
    """Return every version of each revised route and day with its validity interval (SCD Type 2)."""
    versions = accumulate(
        usable.select(
            *ROUTE_DAY_KEYS, "issued_at", "revision_id", "op", "arrivals"
        ).distinct(),
        order=["issued_at", "revision_id"],
        sums={"version": F.lit(1)},
        by=ROUTE_DAY_KEYS,
        following={"valid_to": F.col("issued_at")},
    )
    is_upsert = F.col("op") == SET
    return versions.select(
        "revision_id",
        *ROUTE_DAY_KEYS,
        "op",
        F.col("version").cast("int"),
        F.when(is_upsert, F.col("arrivals")).alias("arrivals"),
        F.col("issued_at").alias("valid_from"),
        "valid_to",
        (is_upsert & F.col("valid_to").isNull()).alias("is_current"),
    )


def _deduplicate_route_arrivals(arrivals: DataFrame) -> DataFrame:
    """Deduplicate route arrivals, partitioning by route and day so that all daily steps share one shuffle."""
    raw = arrivals.select(*ARRIVAL_COLUMNS)
    is_hot_key = detect_hot_keys(arrivals, ARRIVAL_COLUMNS)
    # Deduplicate hot keys first so that their copies are not all shuffled to one task.
    hot_keys_deduped = raw.filter(~is_hot_key).union(raw.filter(is_hot_key).distinct())
    raw_values = hot_keys_deduped.select(
        *ROUTE_DAY_KEYS,
        *(F.col(name).alias(f"written_{name}") for name in ("country", *COUNT_COLUMNS)),
    )
    # A valid date has only one string representation, so deduplicating on the parsed date is equivalent.
    parsed = get_route_arrivals(raw_values).select(*raw_values.columns)
    compact = derive(parsed, written_country=F.nullif("written_country", "country"))
    deduped = repartition_by_size(compact, ROUTE_DAY_KEYS, arrivals).distinct()
    return deduped.select(
        *ROUTE_DAY_KEYS,
        *(
            parse_count_column(deduped, f"written_{name}").alias(name)
            for name in COUNT_COLUMNS
        ),
    )


def _filter_revised_rows(daily: DataFrame) -> DataFrame:
    return drop_invalid(daily, ["revision_id"])
