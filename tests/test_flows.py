"""Tests for flow job inputs, fallbacks, logging and output files."""

import logging
from datetime import datetime
from unittest.mock import Mock

import pytest

from flowlens.plans.flows import detail, jobs
from flowlens.plans.flows.incremental import IncrementalFlowDetail
from flowlens.sources import running_table
from flowlens.sources.inputs import read_tables
from flowlens.sources.schemas import ARRIVALS, COUNTRIES, ENTRY_POINTS
from tests.support import (
    assert_rows_equal,
    append_rows,
    get_physical_plan,
    read_csv_rows,
    make_arrival_row,
    write_tables,
)


@pytest.fixture
def csv_inputs(tmp_path):
    """Create a directory of CSV inputs with unnormalised headers and no gender counts."""
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "visitor_arrivals.csv").write_text(
        "Date, POE ,Country,Arrivals\n"
        "2020-01-01,Gate, tur,10\n"
        "2020-01-02,Gate,SGP,3\n"
        "2020-01-02,Gate,SGP,x\n"
        "2020-02-30,Gate,SGP,100\n"
        "2020-01-03,Gaet,SGP,1000\n"
    )
    (input_dir / "entry_points.csv").write_text(
        "poe,State,lat,long,type\nGate,Fell,1.5,2,Land\n"
    )
    (input_dir / "countries.csv").write_text(
        'Continent,ISO3,Name\nAsia,TUR,"Turkey, Republic of"\nEurope,TUR,"Turkey, Republic of"\n'
    )
    return input_dir


def select_region_totals(flows):
    return flows.select("region", "country_label", "total_arrivals")


def test_flow_detail_writes_three_tables_and_logs_data_quality_issues(
    spark, csv_inputs, tmp_path, caplog
):
    flows = jobs.flow_detail(spark, str(csv_inputs), str(tmp_path / "out"))
    assert flows.columns[-1] == "total_arrivals"
    assert_rows_equal(
        select_region_totals(flows),
        [("Asia", "Turkey", 10), ("Europe", "Turkey", 10), ("Other", "SGP", 3)],
    )
    for name in ("flow_detail", "flow_country_totals", "flow_region_summary"):
        assert (
            sum(
                int(row["total_arrivals"])
                for row in read_csv_rows(tmp_path / "out" / name)
            )
            == 23
        )
    for message in (
        "Dropped 1 rows of visitor_arrivals",
        "2020-02-30",
        "['Gaet']",
        "['SGP']",
    ):
        assert message in caplog.text


def test_one_region_per_country_avoids_double_counting(spark, csv_inputs):
    flows = jobs.flow_detail(spark, str(csv_inputs), one_region_per_country=True)
    assert_rows_equal(
        select_region_totals(flows), [("Asia", "Turkey", 10), ("Other", "SGP", 3)]
    )


def test_invalid_country_metadata_falls_back_to_region_map(spark, csv_inputs, caplog):
    (csv_inputs / "countries.csv").write_text("iso3,name\nTUR,Turkey\n")
    (csv_inputs / "region_map.csv").write_text("country,region\nSGP,Straits\n")
    assert_rows_equal(
        select_region_totals(jobs.flow_detail(spark, str(csv_inputs))),
        [("Other", "TUR", 10), ("Straits", "SGP", 3)],
    )
    assert (
        "lacks the columns continent_name" in caplog.text
        and "falling back to region_map" in caplog.text
    )


@pytest.mark.parametrize("leftover", ["nothing", "an empty file", "an empty folder"])
def test_missing_region_tables_fall_back_to_builtin_mapping(
    spark, csv_inputs, leftover
):
    (csv_inputs / "countries.csv").unlink()
    if leftover == "an empty file":
        (csv_inputs / "countries.csv").touch()
    if leftover == "an empty folder":
        (csv_inputs / "countries.parquet").mkdir()
    assert_rows_equal(
        select_region_totals(jobs.flow_detail(spark, str(csv_inputs))),
        [("Middle East", "TUR", 10), ("ASEAN", "SGP", 3)],
    )


@pytest.mark.parametrize("table", ["visitor_arrivals", "entry_points"])
def test_missing_input_error_includes_table_name(spark, csv_inputs, table):
    (csv_inputs / f"{table}.csv").unlink()
    with pytest.raises(FileNotFoundError, match=table):
        jobs.flow_detail(spark, str(csv_inputs))


def test_output_files_are_globally_sorted(foreign_spark, small_dir, tmp_path, caplog):
    caplog.set_level(logging.INFO, "flowlens")
    jobs.flow_detail(foreign_spark, small_dir, str(tmp_path))
    jobs.flow_detail_sorted_export(foreign_spark, small_dir, str(tmp_path))
    for name in ("flow_detail", "flow_detail_sorted_export"):
        sort_keys = [
            (row["year"], row["region"], -int(row["total_arrivals"]))
            for row in read_csv_rows(tmp_path / name)
        ]
        assert sort_keys == sorted(sort_keys)
        assert len(list((tmp_path / name).glob("part-*"))) > 1
    positions = [
        int(row["position"])
        for row in read_csv_rows(tmp_path / "flow_detail_sorted_export")
    ]
    assert positions == list(range(1, len(positions) + 1))
    assert "'position': 8," in caplog.text and "'position': 9," not in caplog.text


def test_unclosed_quote_quarantines_only_the_malformed_record(
    spark, csv_inputs, tmp_path
):
    records = ["Gate,SGP,2020-01-01,1"] * 1_000
    records[10] = f'"{records[10]}'
    (csv_inputs / "visitor_arrivals.csv").write_text(
        "\n".join(["poe,country,date,arrivals", *records])
    )
    assert_rows_equal(
        select_region_totals(jobs.flow_detail(spark, str(csv_inputs), str(tmp_path))),
        [("Other", "SGP", 999)],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "malformed_visitor_arrivals")),
        [(records[10], 1)],
    )


def test_timestamps_require_explicit_date_format(spark, csv_inputs):
    (csv_inputs / "visitor_arrivals.csv").write_text(
        "poe,country,date,arrivals\nGate,SGP,2023-01-05 00:00:00,4\n"
    )
    formats = {"visitor_arrivals": {"date_layout": "yyyy-MM-dd HH:mm:ss"}}
    assert_rows_equal(
        jobs.flow_region_summary(spark, str(csv_inputs), formats=formats),
        [("Other", 4)],
    )
    assert_rows_equal(jobs.flow_region_summary(spark, str(csv_inputs)), [])


def test_incremental_load_reads_each_file_once_regardless_of_timestamps(
    spark, tmp_path, rows_read
):
    def run_incremental_load():
        return jobs.incremental_flow_detail(spark, data_dir, str(tmp_path)).select(
            "year", "total_arrivals"
        )

    tables = {
        "visitor_arrivals": [make_arrival_row(arrivals="3")] * 5,
        "entry_points": [("Gate", "Fell")],
        "countries": [],
    }
    data_dir = write_tables(tmp_path / "in", tables)
    assert_rows_equal(run_incremental_load(), [(2023, 15)])
    late_rows = [
        make_arrival_row(arrivals="100"),
        make_arrival_row(
            day="2020-05-01", arrivals="10", received=datetime(2020, 5, 2)
        ),
    ]
    append_rows(tmp_path / "in", "visitor_arrivals", late_rows)
    for _ in range(2):
        assert_rows_equal(run_incremental_load(), [(2020, 10), (2023, 115)])
    assert rows_read["visitor_arrivals"].value == 5 + 2


def test_interrupted_batch_is_loaded_on_next_run(spark, odd_dir, tmp_path, monkeypatch):
    arrivals, *dimensions = read_tables(
        spark, odd_dir, ARRIVALS, ENTRY_POINTS, COUNTRIES
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            running_table, "commit_manifest", Mock(side_effect=InterruptedError)
        )
        jobs.incremental_flow_detail(spark, odd_dir, str(tmp_path))
    incremental_table = IncrementalFlowDetail(
        spark, str(tmp_path / "incremental_flow_detail"), *dimensions
    )
    assert incremental_table.loaded_deliveries() == []
    assert_rows_equal(
        jobs.incremental_flow_detail(spark, odd_dir, str(tmp_path)),
        detail.flow_detail(arrivals, *dimensions),
    )
    assert incremental_table.loaded_deliveries() == [
        ["visitor_arrivals.parquet/part-0.parquet"]
    ]


def test_stored_batches_are_repartitioned_before_aggregation(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", {"entry_points": [("Gate", "Fell")], "countries": []}
    )
    for count in ("3", "4"):
        append_rows(
            tmp_path / "in", "visitor_arrivals", [make_arrival_row(arrivals=count)]
        )
        stored_df = jobs.incremental_flow_detail(spark, data_dir, str(tmp_path))
    assert "Aggregate" not in get_physical_plan(stored_df).rpartition("Exchange")[2]
    assert_rows_equal(stored_df.select("year", "total_arrivals"), [(2023, 7)])
