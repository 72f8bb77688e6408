"""Tests for full refresh failure recovery and for publishing chart data and releases."""

from datetime import date
from unittest.mock import Mock

import pytest

from flowlens.catalog import get_equivalent_sql
from flowlens.plans.economy import sectors
from flowlens.plans.refresh import jobs, releases
from flowlens.plans.refresh.jobs import (
    full_refresh,
    publish_chart_captions,
    publish_chart_data,
    publish_release_changes,
)
from flowlens.sources.csv_files import csv_sink
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    append_rows,
    get_physical_plan,
    read_csv_rows,
    make_arrival_row,
    write_tables,
)

TABLES = {
    "visitor_arrivals": [make_arrival_row(arrivals="5")],
    "entry_points": [("Gate", "Fell", 1.5, 2.5, "Land")],
    "countries": [("Asia", "AAA", "Aland")],
    "gdp_quarterly": [
        ("abs", "2023-01-01", "p0", "9"),
        ("abs", "2023-01-01", "p1", "2"),
    ],
    "tourism_sectors": [("p1", "production", "Inns")],
}


def expected_manifest(arrivals):
    flow_tables = ["flow_detail", "flow_country_totals", "flow_region_summary"]
    rows_with_arrivals = [
        (name, 1, arrivals)
        for name in (*flow_tables, "sector_gdp_vs_arrivals", "headline_gdp_vs_arrivals")
    ]
    return [*rows_with_arrivals, ("sector_ranks", 1, None), ("sector_change", 1, None)]


@pytest.fixture
def stopped(spark, tmp_path, monkeypatch):
    """Return the input and output directories of a refresh that failed in its sector step."""
    data_dir = write_tables(tmp_path / "in", TABLES)
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(sectors, "sector_change", lambda *_: 1 / 0)
        full_refresh(spark, data_dir, str(output_dir))
    return data_dir, output_dir


def test_restart_runs_only_incomplete_steps(spark, stopped):
    data_dir, output_dir = stopped
    assert (output_dir / "_progress" / "sector_change").read_text() == "started\n"
    flow_files = set(output_dir.glob("flow_detail/part-*"))
    assert_rows_equal(
        full_refresh(spark, data_dir, str(output_dir)), expected_manifest(5)
    )
    assert set(output_dir.glob("flow_detail/part-*")) == flow_files
    assert_rows_equal(
        full_refresh(spark, data_dir, str(output_dir)), expected_manifest(5)
    )
    assert set(output_dir.glob("flow_detail/part-*")).isdisjoint(flow_files)


def test_restart_reruns_all_steps_when_inputs_change(spark, stopped, tmp_path):
    data_dir, output_dir = stopped
    append_rows(tmp_path / "in", "visitor_arrivals", [make_arrival_row(arrivals="2")])
    assert_rows_equal(
        full_refresh(spark, data_dir, str(output_dir)), expected_manifest(7)
    )


def test_csv_and_parquet_inputs_produce_same_tables(spark, small_dir, tmp_path):
    for name in TABLES:
        csv_sink(
            spark.read.parquet(f"{small_dir}/{name}.parquet"),
            str(tmp_path / f"{name}.csv"),
        )
    assert_matches_sql(
        full_refresh(spark, str(tmp_path)), get_equivalent_sql(full_refresh), small_dir
    )


def test_missing_input_fails_before_writing_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        {name: rows for name, rows in TABLES.items() if name != "tourism_sectors"},
    )
    with pytest.raises(FileNotFoundError, match="tourism_sectors"):
        full_refresh(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_publishes_one_table_per_chart(spark, tmp_path):
    row_counts = dict(
        publish_chart_data(
            spark, write_tables(tmp_path / "in", TABLES), str(tmp_path)
        ).collect()
    )
    rows_by_chart = {
        chart_dir.name: read_csv_rows(chart_dir)
        for chart_dir in tmp_path.glob("charts/[!.]*")
    }
    assert len(row_counts) == 9 and all(row_counts.values())
    assert row_counts == {chart: len(rows) for chart, rows in rows_by_chart.items()}
    assert [list(row.values()) for row in rows_by_chart["map"]] == [
        ["Gate", "2023", "5", "1.5", "2.5", "Land", "Fell"]
    ]
    assert {row["choice"] for row in rows_by_chart["mode_bars"]} == {"All", "Asia"}


@pytest.mark.parametrize(
    "job", [full_refresh, publish_chart_data, publish_release_changes]
)
def test_job_scans_each_fact_table_once(spark, tmp_path, rows_read, job):
    tables = {
        **TABLES,
        "visitor_arrivals": [
            make_arrival_row(),
            make_arrival_row(),
            make_arrival_row(day="unknown"),
        ],
        "source_files": [],
    }
    job(spark, write_tables(tmp_path, tables)).collect()
    assert {table: accumulator.value for table, accumulator in rows_read.items()} == {
        "visitor_arrivals": 3,
        "gdp_quarterly": 2,
    }


def test_captions_cover_every_choice_with_data_and_keep_ties(spark, tmp_path):
    arrival_rows = [
        make_arrival_row("Gate", "AAA", "2021-01-01", "1500", male="2", female="1"),
        make_arrival_row("Ford", "AAA", "2021-01-01", "1500", male="0"),
        make_arrival_row("Gate", "AAA", "2024-01-01", "500"),
    ]
    data_dir = write_tables(
        tmp_path / "in", {**TABLES, "visitor_arrivals": arrival_rows}
    )
    captions_df = publish_chart_captions(spark, data_dir, str(tmp_path)).drop(
        "desc_line"
    )
    mode_caption = (
        "Aland",
        "2,000 arrivals (all segments)",
        "Sea 0.0% • Air 0.0% • Land 100.0%",
    )
    assert_rows_equal(
        captions_df,
        [
            (
                "entry_points",
                2021,
                None,
                None,
                "Top POE (2021)",
                "Gate",
                "1,500 arrivals • Land",
                None,
            ),
            ("entry_points", 2021, None, None, "Top POE (2021)", "Ford", None, None),
            ("modes", None, "All", "Asia", "Top Country (All Regions)", *mode_caption),
            ("modes", None, "Asia", "Asia", "Top Country (Asia)", *mode_caption),
            *(
                ("gender", 2021, choice, *[None] * 4, "Male 67.0% • Female 33.0%")
                for choice in ("All", "Others")
            ),
        ],
    )
    assert len(read_csv_rows(tmp_path / "charts" / "captions")) == 6


def test_releases_report_source_file_changes_across_failures_and_reruns(
    spark, tmp_path, monkeypatch
):
    def publish_changes():
        changes_df = publish_release_changes(spark, data_dir, str(tmp_path))
        return changes_df.select(
            "quarter", "poe", "sector", "measure", "old_value", "new_value"
        )

    content = "poe,country,date,arrivals\nGate,aaa,2023-02-01,2\nGate,AAA,never,9\n"
    source_files = [
        (file_id, "arrivals", "sent twice.csv", None, content) for file_id in (1, 2)
    ]
    data_dir = write_tables(tmp_path / "in", {**TABLES, "source_files": source_files})
    releases_dir = tmp_path / "releases"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(releases, "csv_sink", Mock(side_effect=InterruptedError))
        publish_changes()
    assert [path.name for path in releases_dir.glob("manifests/*.json")] == ["1.json"]

    quarter = date(2023, 1, 1)
    for _ in range(2):
        assert_rows_equal(
            publish_changes(),
            [
                (None, "Gate", None, "total_arrivals", 5, 7),
                (quarter, None, None, "tourist_arrivals", 5, 7),
            ],
        )
    append_rows(
        tmp_path / "in",
        "source_files",
        [(3, "gdp", "a.csv", None, "series,date,sector,value\nabs,2022-05-05,p1,1.5")],
    )
    assert_rows_equal(
        publish_changes(),
        [(None, None, "p1", "value", None, 1.5), (None, None, "p1", "rank", None, 1.0)],
    )
    totals = [
        read_csv_rows(releases_dir / f"release_{release_number}" / "flow_detail")[0][
            "total_arrivals"
        ]
        for release_number in (1, 2, 3)
    ]
    assert (
        totals == ["5", "7", "7"]
        and len(read_csv_rows(releases_dir / "release_2" / "changes")) == 2
    )
    quarantined_df = spark.read.parquet(
        str(releases_dir / "release_2" / "delivered_arrivals" / "outcome=quarantined")
    )
    assert_rows_equal(
        quarantined_df.select("raw_text", "reason"), [("Gate,AAA,never,9", "bad date")]
    )


def test_release_diff_is_computed_once_at_row_level(spark, tmp_path):
    source_files = [
        (
            1,
            "arrivals",
            "a.csv",
            None,
            "poe,country,date,arrivals\nGate,AAA,2023-02-01,2\n",
        )
    ]
    data_dir = write_tables(tmp_path / "in", {**TABLES, "source_files": source_files})
    changes_df = publish_release_changes(spark, data_dir, str(tmp_path))
    assert "Exchange" not in get_physical_plan(changes_df)
    measures_df = changes_df.select("measure", "old_value", "new_value")
    assert_rows_equal(
        measures_df, [("total_arrivals", 5, 7), ("tourist_arrivals", 5, 7)]
    )
    assert (
        spark.read.parquet(
            str(tmp_path / "releases" / "release_2" / "typed" / "flow_detail")
        ).count()
        == 1
    )


def test_release_diff_supports_release_stored_in_long_format(spark, frame, tmp_path):
    route_key = "flow_detail", 2023, None, "Asia", "AAA", "Aland", "Gate", None
    schema = (
        "output_name string, year int, quarter date, region string, country string, country_label string, "
        "poe string, sector string, measure string, figure double"
    )
    measures_df = frame(
        [(*route_key, "total_arrivals", 4.0), (*route_key, "male_arrivals", 1.0)],
        schema,
    )
    measures_df.write.parquet(str(tmp_path / "releases" / "release_1" / "figures"))
    releases.commit_manifest(spark, str(tmp_path / "releases"), 1, inputs=None)
    data_dir = write_tables(tmp_path / "in", {**TABLES, "source_files": []})
    changes_df = publish_release_changes(spark, data_dir, str(tmp_path)).filter(
        "poe = 'Gate'"
    )
    expected = [("total_arrivals", 4.0, 5.0), ("female_arrivals", None, 0.0)]
    assert_rows_equal(changes_df.select("measure", "old_value", "new_value"), expected)


def test_first_two_releases_share_aggregations_and_joins(
    foreign_spark, tmp_path, monkeypatch
):
    def attach_row_counter(df, accumulator):
        def count_rows(batches):
            for batch in batches:
                accumulator.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    source_files = [
        (
            1,
            "arrivals",
            "a.csv",
            None,
            "poe,country,date,arrivals\nGate,AAA,2023-02-01,2\n",
        )
    ]
    data_dir = write_tables(tmp_path / "in", {**TABLES, "source_files": source_files})
    inputs = jobs.read_condensed(foreign_spark, data_dir)
    row_counters = {
        name: foreign_spark.sparkContext.accumulator(0)
        for name in ("arrivals", "entry_points")
    }
    inputs = inputs._replace(
        **{
            name: attach_row_counter(getattr(inputs, name), accumulator)
            for name, accumulator in row_counters.items()
        }
    )
    monkeypatch.setattr(jobs, "read_condensed", Mock(return_value=inputs))
    measures_df = publish_release_changes(foreign_spark, data_dir).select(
        "measure", "old_value", "new_value"
    )
    assert_rows_equal(
        measures_df, [("total_arrivals", 5, 7), ("tourist_arrivals", 5, 7)]
    )
    # Arrivals are scanned twice: once to aggregate by route and once by date.
    assert {name: accumulator.value for name, accumulator in row_counters.items()} == {
        "arrivals": 2,
        "entry_points": 1,
    }


def test_releases_keep_duplicate_entry_points_drop_null_keys_and_add_missing_count_columns(
    spark, tmp_path
):
    def read_published_rows(release_number, table):
        return [
            ",".join(row.values())
            for row in read_csv_rows(
                tmp_path / "releases" / f"release_{release_number}" / table
            )
        ]

    # The invalid records are synthetic test data.
    records = [
        "Gate, aaa,2023-05-01,2,1",
        "Ford,ZZZ,2023-05-01,x,",
        ",AAA,2023-01-01,4,4",
        "Gate,,2023-01-01,8,8",
    ]
    content = "\n".join(
        ["poe,country,date,arrivals,arrivals_male", *records, "Gate,AAA,,1,1"]
    )
    tables = {
        **{name: TABLES[name] for name in ("gdp_quarterly", "tourism_sectors")},
        "entry_points": [
            ("Gate", "Fell"),
            ("Gate", "Fell"),
            ("Ford", "Dale"),
            (None, "Fell"),
        ],
        "countries": [("Asia", "AAA", "Aland")] * 2,
        "source_files": [
            (1, "arrivals", "a.csv", None, content),
            (2, "arrivals", "b.csv", None, None),
        ],
    }
    data_dir = write_tables(tmp_path / "in", tables)
    existing_records = [
        *["Gate,AAA,2023-01-01,5"] * 2,
        "Ford,AAA,2022-01-01,0",
        ",AAA,2023-01-01,1",
        "Gate,AAA,,9",
    ]
    (tmp_path / "in" / "visitor_arrivals.csv").write_text(
        "\n".join(["poe,country,date,arrivals", *existing_records])
    )
    changes_df = publish_release_changes(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        changes_df.select("poe", "country", "measure", "old_value", "new_value"),
        [
            ("Gate", "AAA", "total_arrivals", 20, 24),
            ("Gate", "AAA", "male_arrivals", None, 2),
            ("Gate", "AAA", "female_arrivals", None, 0),
            *(
                ("Ford", "AAA", f"{prefix}_arrivals", None, 0)
                for prefix in ("male", "female")
            ),
            *(
                ("Ford", "ZZZ", f"{prefix}_arrivals", None, 0)
                for prefix in ("total", "male", "female")
            ),
            (None, None, "tourist_arrivals", 11, 23),
        ],
    )
    ford_prefix = "2022,Asia,AAA,Aland,Ford,Dale"
    gate_prefix = "2023,Asia,AAA,Aland,Gate,Fell"
    assert read_published_rows(1, "flow_detail") == [
        f"{ford_prefix},0",
        f"{gate_prefix},20",
        f"{gate_prefix},20",
    ]
    unmatched_country_row = "2023,Other,ZZZ,ZZZ,Ford,Dale,0,0,0"
    assert read_published_rows(2, "flow_detail") == [
        f"{ford_prefix},0,0,0",
        f"{gate_prefix},24,2,0",
        f"{gate_prefix},24,2,0",
        unmatched_country_row,
    ]
