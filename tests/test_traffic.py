"""Tests for thresholds and window boundaries in traffic reports and arrival quality checks, using hand-computed values."""

from datetime import date, datetime, timedelta

import pytest

from flowlens.plans.quality import jobs as quality
from flowlens.plans.traffic import jobs as traffic
from tests.support import (
    assert_rows_equal,
    append_rows,
    get_physical_plan,
    make_arrival_row,
    write_tables,
)


def day(offset):
    return date(2022, 12, 20) + timedelta(offset)


@pytest.fixture
def gate(tmp_path):
    """Return a factory that builds an input directory from one registered entry point's daily arrivals and any extra rows."""

    def build_data_dir(arrivals_by_date, *extra_rows):
        arrival_rows = [
            make_arrival_row(day=str(arrival_date), arrivals=str(count))
            for arrival_date, count in arrivals_by_date.items()
        ]
        return write_tables(
            tmp_path,
            {
                "visitor_arrivals": [*arrival_rows, *extra_rows],
                "entry_points": [("Gate", "Fell")],
            },
        )

    return build_data_dir


def test_rolling_totals_respect_window_boundaries(spark, gate):
    rolling_df = traffic.rolling_daily_arrivals(
        spark, gate({day(0): 1, day(1): 2, day(21): 4, day(22): 8, day(28): 16})
    )
    assert_rows_equal(
        rolling_df.filter("arrivals = 16"), [("Gate", day(28), 16, 24, 30, 28)]
    )


def test_closure_requires_thirty_days_without_arrivals_and_can_extend_to_latest_date(
    spark, gate
):
    data_dir = gate(
        {day(0): 1, day(30): 1, day(45): 0, day(61): 1},
        make_arrival_row(poe=None, day=str(day(100))),
    )
    assert_rows_equal(
        traffic.entry_point_closures(spark, data_dir),
        [("Gate", day(31), day(60), 30, True), ("Gate", day(62), day(100), 39, False)],
    )


def test_route_directory_counts_each_day_of_leap_year_once(spark, gate):
    data_dir = gate(
        {date(2020, 1, 1) + timedelta(offset): 0 for offset in range(366)},
        make_arrival_row(day="2020-02-29"),
    )
    expected = ("Gate", "AAA", date(2020, 1, 1), date(2020, 12, 31), 366, 4, 1)
    assert_rows_equal(traffic.route_directory(spark, data_dir), [expected])


def test_recovery_search_starts_at_first_trough(spark, gate):
    data_dir = gate(
        {
            date(2021, 2, 1): 10,
            date(2021, 5, 1): 12,
            date(2022, 1, 1): 9,
            date(2022, 6, 30): 10,
        }
    )
    milestones_df = traffic.recovery_milestones(spark, data_dir, first=2021, last=2022)
    assert_rows_equal(
        milestones_df, [("Fell", 10, date(2021, 7, 1), 0, date(2022, 4, 1))]
    )


def test_seasonal_indices_match_stable_seasonal_pattern(spark, gate):
    months = [
        date(year, month, 1)
        for year in (2020, 2021)
        for month in range(1, 13)
        if month != 3
    ]
    indices_df = traffic.origin_seasonal_indices(
        spark, gate({month: 20 if month.month == 7 else 10 for month in months})
    )
    assert_rows_equal(
        indices_df,
        [("AAA", month, 1, {3: 0.0, 7: 2.0}.get(month, 1.0)) for month in range(1, 13)],
    )


@pytest.mark.parametrize(
    ("offset", "count", "flagged"),
    [(28, 26, [(8, 5.0)]), (28, 25, []), (29, 31, [(7, 6.0)]), (30, 999, [])],
)
def test_spike_requires_minimum_history_and_count_above_five_times_median(
    spark, gate, offset, count, flagged
):
    history = {
        day(index): arrivals for index, arrivals in enumerate([3, 3, 4, 4, 6, 6, 7, 7])
    }
    spikes_df = quality.daily_arrival_spikes(
        spark, gate({**history, day(offset): count})
    )
    assert_rows_equal(spikes_df.select("history_days", "baseline"), flagged)


def test_reporting_deadline_includes_entire_utc_day(foreign_spark, gate):
    on_time_row = make_arrival_row(
        day="2023-02-01", arrivals="3", received=datetime(2023, 4, 7, 23, 59, 59)
    )
    late_row = make_arrival_row(
        day="2023-03-31", arrivals="1", received=datetime(2023, 4, 8)
    )
    completeness_df = quality.quarterly_totals_as_known(
        foreign_spark, gate({}, on_time_row, late_row)
    ).drop("state", "quarter")
    assert_rows_equal(
        completeness_df,
        [(7, 3, 4, 1, 75.0), (30, 4, 4, 0, 100.0), (90, 4, 4, 0, 100.0)],
    )


def test_duplicate_check_shuffles_before_aggregating_and_sums_hot_keys_across_files(
    spark, tmp_path
):
    for month in (1, 2, 3):
        received_at = datetime(2024, month, 1)
        hot_key_rows = [make_arrival_row(arrivals="2", received=received_at)] * (
            1 if month == 1 else 40
        )
        append_rows(
            tmp_path,
            "visitor_arrivals",
            [
                *hot_key_rows,
                make_arrival_row(None, received=received_at),
                make_arrival_row(f"Gate {month}"),
            ],
        )
    duplicates_df = quality.repeated_arrival_rows(spark, str(tmp_path))
    assert "Aggregate" not in get_physical_plan(duplicates_df).rpartition("Exchange")[2]
    received_range = datetime(2024, 1, 1), datetime(2024, 3, 1)
    assert_rows_equal(
        duplicates_df,
        [
            (*make_arrival_row(arrivals="2")[:6], 81, *received_range, 160),
            (*make_arrival_row(None)[:6], 3, *received_range, 2),
        ],
    )
