"""Entry points for the streaming jobs.

Each job processes new input and returns its output table. Rerunning it with the same ``output_dir`` resumes
from its checkpoint. Set ``every`` to a trigger interval, such as ``"5 minutes"``, to keep it running.
"""

from pyspark.sql import DataFrame, SparkSession

from flowlens.concurrency import run_concurrently
from flowlens.functions.dates import parse_date
from flowlens.operators.cleaning import filter_equals, rejected_rows
from flowlens.plans.facts import ROUTE_KEYS
from flowlens.plans.ingest import loading
from flowlens.plans.revisions import corrections
from flowlens.sources.inputs import read_table, read_tables
from flowlens.sources.parquet_files import parquet_sink
from flowlens.sources.running_table import IncrementalTable
from flowlens.sources.schemas import (
    ARRIVALS,
    COUNTRIES,
    ENTRY_POINTS,
    GDP,
    REVISIONS,
    SOURCE_FILES,
    ARRIVAL_COLUMNS,
)
from flowlens.sources.workspace import resolve_output_folder, scratch_folder
from flowlens.streaming import repeats, totals
from flowlens.streaming.feeds import run_stream, read_table_stream


def stream_daily_entry_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily totals per entry point and quarantine records without a valid date."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/daily_entry_totals"
    table = totals.DAILY_ENTRIES.at(spark, f"{job_dir}/totals")
    quarantine = IncrementalTable(
        spark, f"{job_dir}/quarantine", f"{ARRIVALS.ddl}, reason string"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: table.add(totals.aggregate_daily_entries(batch_df), batch_id),
            lambda: quarantine.add(rejected_rows(batch_df), batch_id),
        )

    stream_df = read_table_stream(spark, data_dir, ARRIVALS)
    run_stream(spark, stream_df.writeStream.foreachBatch(process_batch), job_dir, every)
    return table.read()


def stream_region_quarter_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain quarterly arrival totals by world region and travel mode."""
    lookup_tables = read_tables(spark, data_dir, ENTRY_POINTS, COUNTRIES)
    job_dir = f"{resolve_output_folder(spark, output_dir)}/region_quarter_totals"
    table = totals.REGION_QUARTERS.at(spark, f"{job_dir}/totals")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(totals.aggregate_region_quarters(batch_df, *lookup_tables), batch_id)

    stream_df = read_table_stream(spark, data_dir, ARRIVALS).select(
        *ROUTE_KEYS, "date", "arrivals"
    )
    run_stream(spark, stream_df.writeStream.foreachBatch(process_batch), job_dir, every)
    return table.read()


def stream_top_entry_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Maintain a leaderboard of each quarter's top ``k`` entry points by arrivals, including ties."""
    entry_points = read_table(spark, data_dir, ENTRY_POINTS)
    job_dir = f"{resolve_output_folder(spark, output_dir)}/top_entry_points"
    table = totals.ENTRY_QUARTERS.at(spark, f"{job_dir}/totals")
    leaderboard = IncrementalTable(
        spark, f"{job_dir}/leaderboard", totals.LEADERBOARD_SCHEMA, period=table.period
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(totals.aggregate_entry_quarters(batch_df), batch_id)
        quarters = table.note("touched")
        leaderboard.replace(
            totals.build_leaderboard(table.read(quarters), entry_points, k),
            batch_id,
            quarters,
        )

    stream_df = read_table_stream(spark, data_dir, ARRIVALS).select(
        "poe", "date", "arrivals"
    )
    run_stream(spark, stream_df.writeStream.foreachBatch(process_batch), job_dir, every)
    return leaderboard.read()


def stream_gdp_vs_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain quarterly GDP and arrivals per state, returning only rows with data from both streams."""
    entry_points = read_table(spark, data_dir, ENTRY_POINTS)
    job_dir = f"{resolve_output_folder(spark, output_dir)}/gdp_vs_arrivals"
    table = totals.STATE_QUARTERS.at(spark, f"{job_dir}/totals")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(totals.aggregate_state_quarters(batch_df, entry_points), batch_id)

    stream_df = totals.union_arrivals_and_gdp(
        read_table_stream(spark, data_dir, ARRIVALS),
        read_table_stream(spark, data_dir, GDP),
    )
    run_stream(spark, stream_df.writeStream.foreachBatch(process_batch), job_dir, every)
    return totals.filter_matched_quarters(table.read())


def stream_distinct_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append arrival records with a valid date to a table, deduplicating on their raw values across all batches."""
    stream_df = (
        read_table_stream(spark, data_dir, ARRIVALS)
        .select(*ARRIVAL_COLUMNS)
        .filter(parse_date("date").isNotNull())
    )
    job_dir = f"{resolve_output_folder(spark, output_dir)}/distinct_arrivals"
    path = f"{job_dir}/tallies"
    run_stream(
        spark,
        repeats.deduplicate_stream(stream_df)
        .writeStream.format("parquet")
        .option("path", path),
        job_dir,
        every,
    )
    return spark.read.schema(stream_df.schema).parquet(path)


def stream_latest_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest revision per route and day, even when revisions arrive out of order."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/latest_revisions"
    table = IncrementalTable(
        spark,
        f"{job_dir}/winners",
        corrections.DAILY_SCHEMA,
        corrections.latest_revisions,
        period=corrections.MONTH_PARTITION_EXPR,
        keys=corrections.ROUTE_DAY_KEYS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(corrections.latest_revisions(batch_df), batch_id)

    stream_df = corrections.get_valid_revisions(
        read_table_stream(spark, data_dir, REVISIONS)
    )
    run_stream(spark, stream_df.writeStream.foreachBatch(process_batch), job_dir, every)
    return corrections.get_revision_outcomes(table.read())


def stream_arrival_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each arrival file exactly once into monthly totals per entry point, quarantining invalid data."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/arrival_files"
    table = totals.ENTRY_MONTHS.at(spark, f"{job_dir}/totals")
    quarantine = IncrementalTable(
        spark, f"{job_dir}/quarantine", loading.QUARANTINE_SCHEMA
    )
    loaded_files = IncrementalTable(
        spark, f"{job_dir}/loaded_files", repeats.LOADED_FILES_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(spark) as scratch_dir:
            new_files = parquet_sink(
                repeats.find_new_files(batch_df, loaded_files.read()),
                f"{scratch_dir}/unseen",
            )
            records = loading.load_arrival_files(
                batch_df.join(new_files, "file_id", "left_semi")
            )
            accepted_df, rejected_df = loading.store_records(
                records, f"{scratch_dir}/records"
            )
            run_concurrently(
                spark,
                lambda: table.add(totals.aggregate_entry_months(accepted_df), batch_id),
                lambda: quarantine.add(rejected_df, batch_id),
            )
            # Mark the files as loaded last, so that a batch interrupted above picks up the same files on retry.
            loaded_files.add(new_files, batch_id)

    stream_df = filter_equals(
        read_table_stream(spark, data_dir, SOURCE_FILES), dataset="arrivals"
    )
    run_stream(spark, stream_df.writeStream.foreachBatch(process_batch), job_dir, every)
    return table.read()
