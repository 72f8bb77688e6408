"""Tests for ingesting source files and storing arrival records. The malformed files are synthetic."""

from datetime import date, datetime

from flowlens.plans.ingest import jobs, yearly_table
from flowlens.sources.inputs import read_table
from flowlens.sources.schemas import ARRIVALS
from tests.support import assert_rows_equal, make_arrival_row, write_tables


def write_source_files(folder, dataset, *contents):
    rows = [
        (file_id, dataset, f"{file_id}.csv", datetime(2024, 7, 1), text)
        for file_id, text in enumerate(contents)
    ]
    return write_tables(folder / "in", {"source_files": rows})


def test_every_record_is_accepted_or_quarantined_with_a_reason(spark, tmp_path):
    csv_with_valid_header = (
        "date,poe,country,arrivals\n"
        '2020-01-01,"A ""B"", C", na ,2.5\n'
        "\n"
        "2020-02-30,A,X,1\n"
        '2020-01-01,"A,X,1\n'
        "2020-01-02,,,x"
    )
    data_dir = write_source_files(
        tmp_path, "arrivals", csv_with_valid_header, "poe,date\nA,2020-01-01", None
    )
    assert_rows_equal(
        jobs.ingest_arrival_files(spark, data_dir, str(tmp_path)),
        [
            (0, 1, 'A "B", C', "NA", date(2020, 1, 1), 2, None, None),
            (0, 4, None, None, date(2020, 1, 2), 0, None, None),
        ],
    )
    quarantine_df = spark.read.parquet(
        str(tmp_path / "delivered_arrivals" / "outcome=quarantined")
    )
    assert_rows_equal(
        quarantine_df.select("file_id", "record_no", "reason", "raw_text"),
        [
            (0, 2, "bad date", "2020-02-30,A,X,1"),
            (0, 3, "malformed record", '2020-01-01,"A,X,1'),
            (1, 0, "missing columns: country, arrivals", "poe,date"),
            (1, 1, "missing columns: country, arrivals", "A,2020-01-01"),
            (2, None, "empty file", None),
        ],
    )


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    escaped_field = 'a"",' * 60_000
    data_dir = write_source_files(
        tmp_path,
        "arrivals",
        f'poe,country,date,arrivals\n"{escaped_field}",X,2020-01-01,1',
    )
    assert jobs.ingest_arrival_files(spark, data_dir).first().poe == 'a",' * 60_000


def test_country_files_with_missing_columns_are_logged_and_skipped(
    spark, tmp_path, caplog
):
    valid_csv = 'Three_Lett,Country_N,ContinentName\naaa,"A, B",Asia'
    data_dir = write_source_files(tmp_path, "countries", valid_csv, "iso3,name\nB,B")
    assert_rows_equal(
        jobs.ingest_country_files(spark, data_dir), [(0, 1, "Asia", "AAA", "A")]
    )
    assert "such as file 1: missing columns: continent_name" in caplog.text


def test_rebuild_year_overwrites_only_the_target_partition(spark, odd_dir, tmp_path):
    arrivals = read_table(spark, odd_dir, ARRIVALS)
    stored_rows = jobs.clean_arrivals_table(
        spark, odd_dir, str(tmp_path), rebuild=None
    ).collect()
    assert (
        len(stored_rows)
        + spark.read.parquet(str(tmp_path / "clean_arrivals_quarantine")).count()
        == arrivals.count()
    )

    table_dir = tmp_path / "clean_arrivals"
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in table_dir.glob("year=202[03]/*")
    }
    yearly_table.rebuild_year(
        arrivals.filter("poe = 'North Gate'"), str(table_dir), 2022
    )
    yearly_table.rebuild_year(arrivals.filter("false"), str(table_dir), 2021)
    expected = [
        row
        for row in stored_rows
        if row.year != 2021 and (row.year != 2022 or row.poe == "North Gate")
    ]
    assert_rows_equal(yearly_table.read_years(spark, str(table_dir)), expected)
    assert original_mtimes and original_mtimes == {
        path: path.stat().st_mtime_ns for path in table_dir.glob("year=202[03]/*")
    }


def test_ingest_exports_reads_once_and_stores_only_daily_totals_and_undated_rows(
    spark, tmp_path, rows_read
):
    tables = {
        "visitor_arrivals": [
            *(make_arrival_row(f"Gate {index}") for index in range(500)),
            make_arrival_row(day="never"),
        ],
        "gdp_quarterly": [
            ("abs", "2023-01-01", "p0", "2", f"State {index}") for index in range(300)
        ],
    }
    totals_df = jobs.ingest_exports(spark, write_tables(tmp_path, tables))
    day = date(2023, 1, 1)
    assert_rows_equal(
        totals_df.drop("export_name"), [(day, 500, 500), (None, 1, 1), (day, 300, 600)]
    )
    assert {table: counter.value for table, counter in rows_read.items()} == {
        "visitor_arrivals": 501,
        "gdp_quarterly": 300,
    }
    # One aggregate row per fact table, plus the undated record twice: staged and stored alongside the output.
    assert spark.read.parquet(*totals_df.inputFiles()).count() == 4
