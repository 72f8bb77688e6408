"""Tests for streaming jobs across multiple micro-batches, including failures between write and commit."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from flowlens.catalog import get_equivalent_sql
from flowlens.sources import running_table
from flowlens.streaming import jobs, totals
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    append_rows,
    make_arrival_row,
    write_tables,
)

STREAMING_TABLES = (
    "visitor_arrivals",
    "gdp_quarterly",
    "arrival_revisions",
    "source_files",
)


def append_input_batch(folder, split_index):
    """Append one of three seeded random splits of the edge-case rows to each streaming source."""
    tables = make_edge_case_tables()
    for table_name in STREAMING_TABLES:
        random.Random(0).shuffle(tables[table_name])
        append_rows(folder, table_name, tables[table_name][split_index::3])


def inject_failure_after_write(patch):
    """Fail a micro-batch after it writes output but before the stream commits it to the checkpoint."""
    original_commit = running_table.commit_manifest

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    patch.setattr(running_table, "commit_manifest", commit_then_fail)


def test_polling_stream_ingests_new_files(spark, tmp_path):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not table.has(batch_id):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.1)

    data_dir = write_tables(
        tmp_path / "in", {"visitor_arrivals": [make_arrival_row(arrivals="2")]}
    )
    table = totals.DAILY_ENTRIES.at(
        spark, str(tmp_path / "daily_entry_totals" / "totals")
    )
    with ThreadPoolExecutor(max_workers=1) as pool:
        stream_future = pool.submit(
            jobs.stream_daily_entry_totals,
            spark,
            data_dir,
            str(tmp_path),
            every="200 milliseconds",
        )
        try:
            wait_for_batch(0)
            append_rows(
                tmp_path / "in", "visitor_arrivals", [make_arrival_row(arrivals="3")]
            )
            wait_for_batch(1)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(stream_future.result().select("tallies", "arrivals"), [(2, 5)])


def test_arrivals_are_deduplicated_after_batch_replay(spark, tmp_path):
    job = jobs.stream_distinct_arrivals
    data_dir = str(tmp_path / "in")
    append_input_batch(tmp_path / "in", 0)
    job(spark, data_dir, str(tmp_path))
    append_input_batch(tmp_path / "in", 1)
    job(spark, data_dir, str(tmp_path))
    # Simulate a crash after the second batch is written but before its checkpoint commit.
    for commit_file in ("1", ".1.crc"):
        (
            tmp_path / "distinct_arrivals" / "checkpoint" / "commits" / commit_file
        ).unlink()
    for split_index in range(3):
        append_input_batch(tmp_path / "in", split_index)
    assert_matches_sql(
        job(spark, data_dir, str(tmp_path)), get_equivalent_sql(job), data_dir
    )


def test_negative_count_promotes_unchanged_entry_point_into_top_k(spark, tmp_path):
    arrival_rows = [
        make_arrival_row("Gate", arrivals="9"),
        make_arrival_row("Ford", arrivals="5"),
    ]
    data_dir = write_tables(
        tmp_path / "in", {"visitor_arrivals": arrival_rows, "entry_points": []}
    )
    assert_rows_equal(
        jobs.stream_top_entry_points(spark, data_dir, str(tmp_path), k=1).select("poe"),
        [("Gate",)],
    )
    append_rows(
        tmp_path / "in", "visitor_arrivals", [make_arrival_row("Gate", arrivals="-8")]
    )
    assert_rows_equal(
        jobs.stream_top_entry_points(spark, data_dir, str(tmp_path), k=1).select("poe"),
        [("Ford",)],
    )


def test_batch_updates_totals_and_top_k_only_for_affected_quarters(spark, tmp_path):
    arrival_rows = [
        make_arrival_row(day="2020-02-01", arrivals="9"),
        make_arrival_row(day="2023-05-01", arrivals="5"),
    ]
    data_dir = write_tables(
        tmp_path / "in", {"visitor_arrivals": arrival_rows, "entry_points": []}
    )
    jobs.stream_top_entry_points(spark, data_dir, str(tmp_path))
    append_rows(
        tmp_path / "in",
        "visitor_arrivals",
        [make_arrival_row(day="2023-06-30", arrivals="2")],
    )
    assert_rows_equal(
        jobs.stream_top_entry_points(spark, data_dir, str(tmp_path)).select(
            "total_arrivals"
        ),
        [(9,), (7,)],
    )
    assert [
        path.name for path in tmp_path.glob("top_entry_points/*/batch_1_*/period=*")
    ] == ["period=2023-04-01"] * 2


def test_quarter_is_emitted_once_both_sources_have_data(spark, tmp_path):
    tables = {
        "visitor_arrivals": [make_arrival_row(arrivals="0")],
        "gdp_quarterly": [],
        "entry_points": [("Gate", "Fell")],
    }
    data_dir = write_tables(tmp_path / "in", tables)
    assert_rows_equal(jobs.stream_gdp_vs_arrivals(spark, data_dir, str(tmp_path)), [])
    append_rows(
        tmp_path / "in", "gdp_quarterly", [("abs", "2023-03-31", "p0", "junk", "Fell")]
    )
    assert_rows_equal(
        jobs.stream_gdp_vs_arrivals(spark, data_dir, str(tmp_path)).drop("quarter"),
        [("Fell", 0.0, 0)],
    )


def test_streams_quarantine_invalid_input(spark, odd_dir, tmp_path):
    valid_row_count = (
        jobs.stream_daily_entry_totals(spark, odd_dir, str(tmp_path))
        .groupBy()
        .sum("tallies")
        .first()[0]
    )
    invalid_date_df = spark.read.parquet(
        str(tmp_path / "daily_entry_totals" / "quarantine" / "batch_0_*")
    )
    assert valid_row_count + invalid_date_df.count() == len(
        make_edge_case_tables()["visitor_arrivals"]
    )

    jobs.stream_arrival_files(spark, odd_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(
        str(tmp_path / "arrival_files" / "quarantine" / "batch_0_*")
    )
    reasons = {row.reason.partition(":")[0] for row in quarantined_df.collect()}
    assert reasons == {"empty file", "missing columns", "malformed record", "bad date"}


def test_stream_fails_when_output_exists_without_checkpoint(spark, odd_dir, tmp_path):
    (tmp_path / "latest_revisions" / "winners" / "manifests").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="lost its checkpoint"):
        jobs.stream_latest_revisions(spark, odd_dir, str(tmp_path))
