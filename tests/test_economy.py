"""Tests for the economy jobs: options, error handling, output files and hand-calculated results."""

import logging
from datetime import date

import pytest

from flowlens.plans.economy import jobs, national
from tests.support import (
    assert_rows_equal,
    read_csv_rows,
    make_arrival_row,
    write_tables,
)


@pytest.fixture
def csv_inputs(tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "visitor_arrivals.csv").write_text(
        "poe,country,date,arrivals\nGate,AAA,2020-09-30,30\nGate,AAA,2020-01-15,20\nGate,AAA,2020-02-30,7\n"
    )
    (input_dir / "gdp_quarterly.csv").write_text(
        "Series,Date,Sector,Value,Method\n"
        "abs,2020-01-01,p1,100,production\n"
        "growth,2020-01-01,p1,5,production\n"
        "abs,2020-01-01,p1,900,income\n"
        "abs,2020-07-01, p1,150,production\n"
        "abs,2020-07-01,p0,1000,production\n"
    )
    (input_dir / "tourism_sectors.csv").write_text(
        "method,sector,desc_en\nproduction,p1,Inns\n"
    )
    return str(input_dir)


def test_growth_job_sums_production_method_across_all_series(
    spark, csv_inputs, tmp_path
):
    jobs.sector_gdp_vs_arrivals(spark, csv_inputs, str(tmp_path))
    output_rows = read_csv_rows(tmp_path / "sector_gdp_vs_arrivals")
    assert [(row["qtr"], row["gdp_tourism_value"]) for row in output_rows] == [
        ("2020Q1", "105.0"),
        ("2020Q3", "150.0"),
    ]
    assert_rows_equal(
        jobs.sector_gdp_vs_arrivals(spark, csv_inputs, series="abs"),
        [
            ("2020Q1", date(2020, 3, 31), 100.0, 20, None, None),
            ("2020Q3", date(2020, 9, 30), 150.0, 30, 50.0, 50.0),
        ],
    )


def test_strict_mode_fails_before_writing(spark, csv_inputs, tmp_path):
    with pytest.raises(ValueError, match="visitor_arrivals: '2020-02-30'"):
        jobs.sector_gdp_vs_arrivals(
            spark, csv_inputs, str(tmp_path / "out"), strict=True
        )
    assert not (tmp_path / "out").exists()


def test_strict_mode_allows_missing_dates(spark, tmp_path):
    tables = {
        "visitor_arrivals": [
            make_arrival_row(arrivals="4"),
            make_arrival_row(day=None),
            make_arrival_row(day=" "),
        ],
        "gdp_quarterly": [("abs", "2023-01-01", "p1", "2")],
        "tourism_sectors": [("p1",)],
    }
    quarters = jobs.sector_gdp_vs_arrivals(
        spark, write_tables(tmp_path, tables), strict=True
    )
    assert_rows_equal(quarters.select("qtr", "tourism_arrivals"), [("2023Q1", 4)])


def test_jobs_log_input_statistics(spark, csv_inputs, caplog):
    caplog.set_level(logging.INFO, "flowlens")
    assert_rows_equal(
        jobs.headline_gdp_vs_arrivals(spark, csv_inputs),
        [(date(2020, 7, 1), 2020, 1000.0, 30)],
    )
    jobs.sector_ranks(spark, csv_inputs)
    for message in (
        "Dropped 1 rows of visitor_arrivals",
        "All dates of gdp_quarterly are valid",
        "Read 5 GDP rows and 1 tourism sectors",
        "Ranked 1 sectors over 1 years",
    ):
        assert message in caplog.text


def test_exact_sector_sums_preserve_rank_ties(spark, tmp_path):
    values = [("a", "0.1"), ("a", "0.2"), ("b", "0.3"), ("c", "0.25"), ("d", "junk")]
    tables = {
        "gdp_quarterly": [("abs", "2020-01-01", *value) for value in values],
        "tourism_sectors": [(code, "production", code.upper()) for code in "abcd"],
    }
    jobs.sector_ranks(spark, write_tables(tmp_path / "in", tables), str(tmp_path))
    output_rows = [
        (row["sector"], row["value"], row["rank"])
        for row in read_csv_rows(tmp_path / "sector_ranks")
    ]
    assert output_rows == [("a", "0.3", "1"), ("b", "0.3", "1"), ("c", "0.25", "2")]


def test_sector_change_round_trips_through_csv(spark, tmp_path):
    tables = {
        "gdp_quarterly": [
            ("abs", "2020-01-01", "a", "4691.7"),
            ("abs", "2023-10-01", "a", "912345678901.182"),
        ],
        "tourism_sectors": [("a", "production", 'Inns, "small"')],
    }
    change = jobs.sector_change(spark, write_tables(tmp_path, tables))
    assert change.collect() == [
        (
            'Inns, "small"',
            4691.7,
            None,
            None,
            912345678901.182,
            912345678901.182 - 4691.7,
        )
    ]


def test_ranks_and_composition_respect_year_series_and_order_options(spark, tmp_path):
    values = [
        ("2020", "a", "43290.0"),
        ("2020", "b", "41989.8"),
        ("2021", "a", "10"),
        ("2021", "b", "30"),
    ]
    gdp_rows = [("abs", f"{year}-01-01", code, value) for year, code, value in values]
    tables = {
        "gdp_quarterly": [*gdp_rows, ("nominal", "2021-01-01", "a", "99")],
        "tourism_sectors": [(code, "production", code.upper()) for code in "ab"],
    }
    data_dir = write_tables(tmp_path, tables)
    ranks = jobs.sector_ranks(spark, data_dir, series="abs").select(
        "year", "sector", "rank"
    )
    assert_rows_equal(
        ranks, [(2020, "a", 1), (2020, "b", 2), (2021, "a", 2), (2021, "b", 1)]
    )
    composition = jobs.sector_composition(
        spark, data_dir, order=["b"], first=2021, last=2021, series="abs"
    )
    assert_rows_equal(
        composition,
        [
            (2021, "b", "B", 30.0, 0.75, 0.0, 0.75),
            (2021, "a", "A", 10.0, 0.25, 0.75, 1.0),
        ],
    )


def test_duplicate_sector_descriptions_raise_error(spark, tmp_path):
    tables = {
        "gdp_quarterly": [("abs", "2020-01-01", code, "1") for code in "ab"],
        "tourism_sectors": [(code, "production", "Inns") for code in "ab"],
    }
    with pytest.raises(Exception, match="Several rows for year 2020 of Inns"):
        jobs.sector_change(spark, write_tables(tmp_path / "in", tables), str(tmp_path))
    assert not (tmp_path / "sector_change").exists()


def test_recovery_index_and_growth_after_sharp_decline(frame):
    levels = [(344690.0, 5985414), (290686.0, 43759), (352137.0, 65216)]
    quarterly = frame(
        [(date(2020, month, 1), *level) for month, level in zip((1, 4, 7), levels)],
        "quarter date, gdp double, tourist_arrivals long",
    )
    index = national.recovery_index(quarterly).orderBy("qtr").collect()
    assert [row.arrivals_idx for row in index] == pytest.approx(
        [100, 0.731094, 1.089582], abs=1e-6
    )
    assert [row.gdp_idx for row in index] == pytest.approx(
        [100, 84.332589, 102.160492], abs=1e-6
    )
    growth = national.compute_growth_comparison(quarterly).orderBy("qtr").collect()
    assert [row.tourism_growth for row in growth] == pytest.approx(
        [None, -99.2689, 49.0345], abs=1e-4
    )


def test_regression_handles_perfect_fit_and_zero_variance(spark, tmp_path):
    points_by_state = {
        "line": [(1, 12), (2, 14), (4, 18)],
        "flat": [(1, 0.1), (2, 0.1), (3, 0.1)],
        "wall": [(5, 1), (5, 2), (5, 3)],
    }
    points = [
        (state, f"202{year}-01-01", *point)
        for state in points_by_state
        for year, point in enumerate(points_by_state[state])
    ]
    tables = {
        "visitor_arrivals": [
            make_arrival_row(state, day=day, arrivals=str(x))
            for state, day, x, _ in points
        ],
        "gdp_quarterly": [
            ("abs", day, "p0", str(y), state) for state, day, _, y in points
        ],
        "entry_points": [(state, state) for state in points_by_state],
    }
    fits = jobs.state_gdp_regression(spark, write_tables(tmp_path, tables))
    assert_rows_equal(fits, [("line", 3, 2.0, 10.0, 1.0), ("flat", 3, 0.0, 0.1, None)])
