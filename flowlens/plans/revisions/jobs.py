"""Revision job entry points. Any output is written under ``output_dir``, or a new shared folder by default."""

from pyspark.sql import DataFrame, SparkSession

from flowlens.concurrency import run_concurrently
from flowlens.plans.revisions import corrections, restatement
from flowlens.sources.inputs import (
    inputs_version,
    locate_table,
    read_table,
    read_tables,
)
from flowlens.sources.parquet_files import parquet_sink
from flowlens.sources.schemas import ARRIVALS, COUNTRIES, ENTRY_POINTS, REVISIONS
from flowlens.sources.workspace import resolve_output_folder


def merge_arrival_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Merge the revisions into the stored daily route totals and quarantine the invalid ones.

    The table is built from the arrivals if it does not exist, if their files have changed, or if ``rebuild`` is set;
    previously applied revisions are preserved. The merge then writes only the revisions that change the table.
    An interrupted run always leaves a complete, readable table.
    """
    arrivals, revisions = read_tables(spark, data_dir, ARRIVALS, REVISIONS)
    folder = resolve_output_folder(spark, output_dir)
    daily = corrections.open_daily_table(spark, f"{folder}/daily_route_totals")
    arrivals_version = inputs_version(spark, [locate_table(spark, data_dir, ARRIVALS)])
    if rebuild or daily.note("tallies") != arrivals_version:
        daily.replace(
            corrections.rebuild_daily_totals(daily.read(), arrivals),
            daily.next_batch_id(),
            tallies=arrivals_version,
        )
    new_revisions = corrections.new_winners(
        daily.read(), corrections.get_valid_revisions(revisions)
    )
    run_concurrently(
        spark,
        lambda: daily.add(
            new_revisions, daily.next_batch_id(), tallies=arrivals_version
        ),
        lambda: parquet_sink(
            corrections.get_invalid_revisions(revisions),
            f"{folder}/revisions_quarantine",
        ),
    )
    return corrections.get_current_totals(daily.read())


def revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each revised total, so that past reports can be audited."""
    history = corrections.revision_history(
        corrections.get_valid_revisions(read_table(spark, data_dir, REVISIONS))
    )
    return parquet_sink(
        history, f"{resolve_output_folder(spark, output_dir)}/revision_history"
    )


def restated_flow_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flow detail with all revisions applied and without duplicates, misspellings or double counting."""
    tables = read_tables(spark, data_dir, ARRIVALS, REVISIONS, ENTRY_POINTS, COUNTRIES)
    return restatement.restated_flow_detail(*tables)
