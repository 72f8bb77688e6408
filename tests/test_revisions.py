"""Tests for merging arrival revisions across multiple runs."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from flowlens.plans.revisions import corrections
from flowlens.plans.revisions.jobs import merge_arrival_revisions
from tests.support import (
    assert_rows_equal,
    append_rows,
    get_physical_plan,
    make_arrival_row,
    write_tables,
)


def make_revision_row(revision_id, issued_day, op, day, arrivals=None, country="AAA"):
    return (
        revision_id,
        datetime(2024, 1, issued_day),
        op,
        "Gate",
        country,
        f"2023-01-{day:02d}",
        arrivals,
    )


@pytest.fixture
def data_dir(tmp_path):
    tables = {
        "visitor_arrivals": [
            make_arrival_row(day=f"2023-01-0{day}", arrivals="10")
            for day in (1, 2, 3, 3)
        ],
        "arrival_revisions": [
            make_revision_row(1, 5, "delete", 1),
            make_revision_row(2, 5, "set", 2, "7"),
        ],
    }
    return write_tables(tmp_path / "in", tables)


def merge(spark, data_dir, tmp_path):
    merged_df = merge_arrival_revisions(spark, data_dir, str(tmp_path / "out"))
    return merged_df.select(F.dayofmonth("date"), "arrivals", "revision_id")


def test_late_arriving_stale_revisions_are_ignored(spark, frame, data_dir, tmp_path):
    assert_rows_equal(merge(spark, data_dir, tmp_path), [(2, 7, 2), (3, 20, None)])
    stored_df = corrections.open_daily_table(
        spark, str(tmp_path / "out" / "daily_route_totals")
    ).read()
    stale_revisions = [
        (
            "Gate",
            "AAA",
            date(2023, 1, day),
            datetime(2024, 1, 4),
            10 + day,
            "set",
            99,
            0,
            0,
        )
        for day in (1, 2)
    ]
    assert_rows_equal(
        corrections.apply_revisions(
            stored_df, frame(stale_revisions, corrections.DAILY_SCHEMA)
        ),
        stored_df,
    )


def test_second_merge_applies_new_revisions_and_quarantines_invalid_ones(
    spark, data_dir, tmp_path
):
    merge(spark, data_dir, tmp_path)
    invalid_revisions = [
        make_revision_row(5, 9, "SET", 3, "1"),
        make_revision_row(6, 9, "set", 32, "1"),
        make_revision_row(7, 9, "delete", 3, country=" "),
    ]
    valid_revisions = [
        make_revision_row(3, 5, "set", 1, "4"),
        make_revision_row(4, 1, "set", 9, "x"),
    ]
    append_rows(
        tmp_path / "in", "arrival_revisions", valid_revisions + invalid_revisions
    )
    assert_rows_equal(
        merge(spark, data_dir, tmp_path),
        [(1, 4, 3), (2, 7, 2), (3, 20, None), (9, 0, 4)],
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "out" / "revisions_quarantine"))
    reasons = dict(quarantined_df.select("revision_id", "reason").collect())
    assert reasons == {5: "unknown operation", 6: "bad date", 7: "no route"}


def test_failed_merge_preserves_existing_table(spark, data_dir, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            corrections,
            "new_winners",
            lambda daily_df, _: daily_df.filter(F.raise_error("stopped").isNull()),
        )
        merge(spark, data_dir, tmp_path)
    daily_table = corrections.open_daily_table(
        spark, str(tmp_path / "out" / "daily_route_totals")
    )
    assert_rows_equal(daily_table.read().select("arrivals"), [(10,), (10,), (20,)])
    assert_rows_equal(merge(spark, data_dir, tmp_path), [(2, 7, 2), (3, 20, None)])


def test_rerun_includes_new_arrivals_and_preserves_revisions(spark, data_dir, tmp_path):
    merge(spark, data_dir, tmp_path)
    append_rows(
        tmp_path / "in",
        "visitor_arrivals",
        [
            make_arrival_row(day=f"2023-01-0{day}", arrivals="100")
            for day in (1, 2, 3, 4)
        ],
    )
    assert_rows_equal(
        merge(spark, data_dir, tmp_path), [(2, 7, 2), (3, 120, None), (4, 100, None)]
    )


def test_merge_writes_only_changed_rows(spark, data_dir, tmp_path):
    merge(spark, data_dir, tmp_path)
    table_dir = tmp_path / "out" / "daily_route_totals"
    files_before = set(table_dir.glob("*/*/part-*"))
    append_rows(
        tmp_path / "in",
        "arrival_revisions",
        [
            make_revision_row(8, 1, "set", 2, "50"),
            make_revision_row(9, 1, "set", 3, "60"),
        ],
    )
    assert_rows_equal(merge(spark, data_dir, tmp_path), [(2, 7, 2), (3, 60, 9)])
    written_df = spark.read.parquet(
        *map(str, set(table_dir.glob("*/*/part-*")) - files_before)
    )
    assert_rows_equal(written_df.select("revision_id"), [(9,)])


def test_deduplication_and_daily_aggregation_use_one_shuffle(spark, tmp_path):
    def compute_daily_totals():
        arrivals_df = spark.read.parquet(str(tmp_path / "visitor_arrivals.parquet"))
        return corrections.daily_route_totals(arrivals_df, count_repeats=False).select(
            "country", "arrivals"
        )

    row_variants = [
        make_arrival_row(),
        make_arrival_row(),
        make_arrival_row(country="aaa"),
        make_arrival_row(arrivals="1.0"),
        make_arrival_row(arrivals=None),
    ]
    append_rows(
        tmp_path,
        "visitor_arrivals",
        [
            *row_variants,
            *(make_arrival_row(country="BBB", male=str(n)) for n in range(60)),
        ],
    )
    assert get_physical_plan(compute_daily_totals()).count("Exchange") == 1
    assert_rows_equal(compute_daily_totals(), [("AAA", 3), ("BBB", 60)])
    append_rows(tmp_path, "visitor_arrivals", [make_arrival_row()] * 100)
    assert_rows_equal(compute_daily_totals(), [("AAA", 3), ("BBB", 60)])
