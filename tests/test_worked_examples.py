"""Test each job's most complex rule on a small dataset with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from flowlens.catalog import all_jobs
from tests.support import (
    assert_rows_equal,
    read_csv_rows,
    make_arrival_row,
    write_tables,
)

NAN = float("nan")
ENTRY_POINT_ROW = ("Gate", "Fell", 1.0, 2.0, "Land")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job by name on the given tables, with one entry point by default."""

    def run_job(name, arrivals=(), gdp=(), options=None, **tables):
        inputs = {
            "visitor_arrivals": arrivals,
            "gdp_quarterly": gdp,
            "entry_points": [ENTRY_POINT_ROW],
            **tables,
        }
        return all_jobs()[name](
            spark,
            write_tables(tmp_path / f"{name}{len(options or ())}", inputs),
            **options or {},
        )

    return run_job


def quarter(index):
    """Return the first day of the quarter at the given index, where 0 is 2020 Q1."""
    return date(2020 + index // 4, 1 + 3 * (index % 4), 1)


def make_visit_row(arrivals, day="2023-01-01", poe="Gate", country="AAA"):
    return make_arrival_row(poe, country, str(day), str(arrivals))


def figure(value, quarter_index=0, sector="p0", state="Fell", series="abs"):
    return series, str(quarter(quarter_index)), sector, str(value), state


def make_revision_row(
    revision_id, issued_day, op, arrivals="1", poe="Gate", day="2023-01-01"
):
    return (
        revision_id,
        datetime(2024, 1, issued_day),
        op,
        poe,
        "AAA",
        day,
        arrivals,
        "0",
        "0",
    )


def delivered(file_id, content, dataset="gdp", file_name="a.csv"):
    return file_id, dataset, file_name, datetime(2024, 1, 1), content


def test_fallback_regions_ignore_country_table(run):
    tables = {
        "countries": [("Asia", "AAA", "A"), ("Asia", "BBB", "B")],
        "region_map": [("AAA", "Straits")],
    }
    flows_df = run(
        "flow_detail_fallback_regions",
        [make_visit_row(2, country=" aaa"), make_visit_row(3, country="BBB")],
        **tables,
    )
    assert_rows_equal(
        flows_df.drop("year", "poe", "state"),
        [("Straits", "AAA", "AAA", 2), ("Other", "BBB", "BBB", 3)],
    )


def test_enrichment_uses_min_lookup_record_and_never_matches_null_keys(run):
    countries = [
        (None, "AAA", "Aa"),
        ("Europe", "aaa", "Bb"),
        ("Europe", "AAA", None),
        ("Asia", None, "Cc"),
    ]
    enriched_df = run(
        "enriched_arrivals",
        [make_visit_row(2), make_visit_row("x", poe=None, country=" ")],
        countries=countries,
    ).drop("date")
    matched_row = "Gate", "AAA", 2, True, "Fell", "Land", True, "Europe", "Bb"
    assert_rows_equal(
        enriched_df,
        [matched_row, (None, None, 0, False, None, None, False, "Other", None)],
    )


def test_yoy_growth_is_computed_before_joining_series(run):
    arrivals = [
        make_visit_row(n, quarter(qtr))
        for qtr, n in ((0, 10), (1, 1), (2, 1), (3, 1), (5, 30))
    ]
    growth_df = run(
        "headline_yoy_growth",
        arrivals,
        [
            figure(n, qtr)
            for qtr, n in ((-4, 50), (-3, 0), (-2, 1), (-1, 1), (0, 60), (5, 9))
        ],
    )
    assert_rows_equal(
        growth_df,
        [
            (quarter(0), 2020, 60.0, 10, 20.0, None),
            (quarter(5), 2021, 9.0, 30, None, 200.0),
        ],
    )


def test_sector_previous_rank_uses_previous_calendar_year(run):
    gdp = [
        figure(5, 0, "a"),
        figure(5, 0, "b"),
        figure(1, 0, "c"),
        figure(7, 4, "c"),
        figure(2, 8, "a"),
    ]
    ranks_df = run(
        "state_sector_ranks", gdp=gdp, tourism_sectors=[("a",), ("b",), ("c",)]
    ).drop("state", "value")
    first_year_rows = [(2020, "a", 1, None), (2020, "b", 1, None), (2020, "c", 2, None)]
    assert_rows_equal(
        ranks_df, [*first_year_rows, (2021, "c", 1, 2), (2022, "a", 1, None)]
    )


def test_tourism_share_trims_codes_without_join_fanout_and_excludes_subsectors(run):
    gdp = [
        figure(200),
        figure(10, sector="a "),
        figure(99, sector="a.1"),
        figure(0, 1),
        figure(5, 2, "a"),
    ]
    shares_df = run(
        "tourism_share_of_gdp", gdp=gdp, tourism_sectors=[("a",), (" a",)]
    ).drop("state")
    assert_rows_equal(
        shares_df, [(quarter(0), 200.0, 10.0, 5.0), (quarter(1), 0.0, 0.0, None)]
    )


def test_state_growth_skips_quarter_missing_from_one_series(run):
    arrivals = [
        make_visit_row(0, quarter(0)),
        make_visit_row(7, quarter(1)),
        make_visit_row(4, quarter(2)),
    ]
    gdp = [figure(10), figure(15, 2)]
    quarterly_df = run("state_gdp_vs_arrivals", arrivals, gdp).drop("state")
    assert_rows_equal(
        quarterly_df,
        [(quarter(0), 10.0, 0, None, None), (quarter(2), 15.0, 4, 50.0, None)],
    )


def test_sector_arrivals_correlation_detects_one_quarter_lag(run):
    arrivals = [make_visit_row(n, quarter(qtr)) for qtr, n in enumerate([1, 3, 2, 4])]
    gdp = [
        figure(n, qtr, sector)
        for sector, values in (("a", [10, 30, 20]), ("b", [5] * 3))
        for qtr, n in enumerate(values, 1)
    ]
    correlations_df = run(
        "sector_arrivals_correlation", arrivals, gdp, tourism_sectors=[("a",), ("b",)]
    ).drop("state")
    assert_rows_equal(
        correlations_df,
        [("a", 0, 3, -0.5), ("a", 1, 3, 1.0), ("b", 0, 3, None), ("b", 1, 3, None)],
    )


def test_like_for_like_growth_ignores_missing_and_duplicate_reports(run):
    gdp = [
        figure(100),
        figure(110, 1),
        figure(110, 1),
        figure(900, state="Moor"),
        figure("n/a", 1, state="Moor"),
    ]
    assert_rows_equal(
        run("like_for_like_gdp_growth", gdp=gdp), [(quarter(1), 1, 110.0, 100.0, 10.0)]
    )


def test_detects_leading_interior_and_trailing_gdp_gaps(run):
    gdp = [
        *(figure(1, qtr, state="Moor") for qtr in range(7)),
        figure(100, 1),
        figure(130, 4),
        figure("n/a", 5),
    ]
    gaps = [
        (0, 100.0, False),
        (2, 110.0, True),
        (3, 120.0, True),
        (5, 130.0, False),
        (6, 130.0, False),
    ]
    assert_rows_equal(
        run("gdp_reporting_gaps", gdp=gdp),
        [("Fell", quarter(qtr), *estimate) for qtr, *estimate in gaps],
    )


def test_price_index_ignores_invalid_and_duplicate_values(run):
    nominal_gdp = [
        figure(value, qtr, series="nominal")
        for value, qtr in ((110, 0), (110, 0), ("n/a", 0), ("n/a", 1))
    ]
    price_levels_df = run(
        "sector_price_levels", gdp=[figure(100), figure(100, 1), *nominal_gdp]
    )
    assert_rows_equal(
        price_levels_df, [("Fell", "p0", quarter(0), 100.0, 110.0, 110.0)]
    )


def test_yearly_pivots_include_all_input_years_by_default(run):
    arrivals = [
        make_visit_row(1, "2019-12-31"),
        make_visit_row(2, "2024-01-01"),
        make_visit_row(4, "9999-12-31"),
    ]
    gdp = [figure(5, -1), figure(6, 16)]
    assert run("national_arrivals_by_year", arrivals).first().asDict() == {
        "measure": "arrivals",
        "y2019": 1,
        "y2024": 2,
        "y9999": 4,
    }
    assert run("state_gdp_by_year", gdp=gdp).first().asDict() == {
        "state": "Fell",
        "y2019": 5,
        "y2024": 6,
    }
    assert run("state_gdp_by_year", gdp=gdp, options={"first": 2020}).columns == [
        "state",
        "y2024",
    ]


def test_region_lookups_can_be_large_or_missing(run):
    arrivals = [make_visit_row(1, country="SGP")]
    region_rows = [(f"C{i}", "Far") for i in range(20_000)]
    assert_rows_equal(
        run(
            "origin_fallback_regions",
            arrivals,
            region_map=[*region_rows, ("SGP", "Near")],
        ),
        [("SGP", 1, "Near")],
    )
    assert_rows_equal(run("origin_gender_chart_groups", arrivals), [("SGP", 1, "Asia")])


def test_geo_totals_drop_nan_coordinates_but_keep_negative_totals_and_null_states(run):
    entry_points = [
        ("Gate", None, 1.0, 2.0),
        ("Ford", "Fell", NAN, 2.0),
        ("Pier", "Fell", 1.0, None),
    ]
    arrivals = [
        make_visit_row(-3),
        make_visit_row(8, "2020-06-01"),
        make_visit_row(9, "2024-01-01"),
        *(make_visit_row(1, poe=poe) for poe in ("Ford", "Pier", "gate")),
    ]
    assert_rows_equal(
        run("entry_point_geo_totals", arrivals, entry_points=entry_points),
        [("Gate", -3, 1.0, 2.0, None, None)],
    )
    all_years_df = run(
        "entry_point_geo_totals_all_years", arrivals, entry_points=entry_points
    )
    assert_rows_equal(
        all_years_df.select("year", "arrivals_total"), [(2020, 8), (2023, -3)]
    )


def test_grid_cells_floor_negative_coordinates(run):
    entry_points = [
        ("Gate", None, -0.5, -4.0),
        ("Ford", None, -4.5, -0.1),
        ("Pier", None, 91.0, 0.0),
    ]
    cells_df = run(
        "map_grid_totals",
        [
            make_visit_row(1),
            make_visit_row(2, poe="Ford"),
            make_visit_row(4, poe="Pier"),
        ],
        entry_points=entry_points,
    )
    single_point_cells = [
        (1, -1, -4, 1, 1),
        (1, -5, -1, 1, 2),
        (4, -4, -4, 1, 1),
        (4, -8, -4, 1, 2),
    ]
    assert_rows_equal(
        cells_df.drop("year"), [*single_point_cells, (16, -16, -16, 2, 3)]
    )


def test_gateways_cluster_transitively_across_antimeridian(run):
    entry_points = [
        (name, None, 0.0, lon)
        for name, lon in (("c", 179.98), ("b", -179.98), ("Z", -179.94), ("a", -179.89))
    ]
    gateways_df = run(
        "gateway_clusters",
        [make_visit_row(2, poe="c"), make_visit_row(3, poe="Z")],
        entry_points=entry_points,
    )
    assert_rows_equal(
        gateways_df, [*((name, "Z", 3, 5) for name in "cbZ"), ("a", "a", 1, 0)]
    )


def test_previous_rank_handles_null_entry_point_outside_top_ten(run):
    arrivals = [
        *(make_visit_row(9, "2022-01-01", f"P{i}") for i in range(11)),
        make_visit_row(1, "2022-01-01", None),
        make_visit_row(1, poe=None),
    ]
    top_df = run("top_entry_points_all_years", arrivals).select(
        "year", "rank", "previous_rank"
    )
    assert_rows_equal(top_df, [*[(2022, 1, None)] * 11, (2023, 1, 12)])


def test_peak_total_groups_unparseable_dates_as_separate_year(run):
    assert_rows_equal(
        run(
            "peak_entry_point_total",
            [
                make_visit_row(6),
                make_visit_row(4, "unknown"),
                make_visit_row(3, "2021-02-29"),
            ],
        ),
        [(7,)],
    )


def test_modes_stack_in_legend_order_then_by_name_with_nulls_last(run):
    modes = {"n": (None, 1), "r": ("River", 2), "l": ("Land", -4), "s": ("Sea", 8)}
    arrivals = [
        *(make_visit_row(n, poe=poe, country="BBB") for poe, (_, n) in modes.items()),
        make_visit_row(7, poe="s"),
    ]
    stack_df = run(
        "country_mode_stack",
        arrivals,
        entry_points=[(poe, *[None] * 3, mode) for poe, (mode, _) in modes.items()],
    )
    second_bar_rows = [
        ("Sea", 2, 0, 8),
        ("Land", 2, 8, 4),
        ("River", 2, 4, 6),
        (None, 2, 6, 7),
    ]
    assert_rows_equal(
        stack_df.select("type", "bar_position", "stack_start", "stack_end"),
        [("Sea", 1, 0, 7), *second_bar_rows],
    )


def test_state_mode_percentages_exclude_other_modes(run):
    arrivals = [
        make_visit_row(2),
        make_visit_row(5, poe="Pier"),
        make_visit_row(1, "2022-01-01", "Pier"),
    ]
    mode_mix_df = run(
        "state_mode_mix",
        arrivals,
        entry_points=[ENTRY_POINT_ROW, ("Pier", "Fell", None, None, "sea")],
    ).drop("state")
    assert_rows_equal(
        mode_mix_df,
        [(2023, 0, 0, 2, 5, 0.0, 0.0, 100.0), (2022, 0, 0, 0, 1, None, None, None)],
    )


def test_gender_counts_are_filtered_after_aggregation(run):
    gender_df = run(
        "gender_long_form",
        [
            make_arrival_row(male="5", female="2"),
            make_arrival_row(male="-1", female="-2"),
        ],
    )
    assert_rows_equal(gender_df, [(2023, "Gate", "AAA", "Male", 4)])


def test_gdp_record_numbers_are_assigned_before_filtering(run):
    lines = [
        "Value, METHOD,series,date,sector",
        "1,income,abs,2020-01-01,p0",
        "",
        "2.0005,production,abs,2020-06-30, p1",
    ]
    gdp_df = run("ingest_gdp_files", source_files=[delivered(7, "\r\n".join(lines))])
    assert_rows_equal(gdp_df, [(7, 2, "abs", quarter(1), "p1", Decimal("2.001"), None)])


def test_ingest_uses_per_export_date_format_without_dropping_rows(spark, tmp_path):
    exports = {
        "north": ["01/02/2023,5", "31/02/2023,7", "2023-02-01,x"],
        "south": ["01/02/2023,2.9"],
    }
    for name, records in exports.items():
        (tmp_path / "visitor_arrivals.csv" / name).mkdir(parents=True)
        lines = [
            "poe,country,date,arrivals",
            *(f"Gate,AAA,{record}" for record in records),
        ]
        (tmp_path / "visitor_arrivals.csv" / name / "rows.csv").write_text(
            "\n".join(lines)
        )
    date_formats = {"north": "dd/MM/yyyy", "south": "MM/dd/yyyy"}
    formats = {
        f"visitor_arrivals/{name}": {"date_layout": date_format}
        for name, date_format in date_formats.items()
    }
    data_dir = write_tables(tmp_path, {"gdp_quarterly": [figure(9, 12)]})
    totals_df = all_jobs()["ingest_exports"](
        spark, data_dir, str(tmp_path / "out"), formats
    )
    accepted_totals = [
        ("north", date(2023, 2, 1), 1, 5),
        ("south", date(2023, 1, 2), 1, 2),
    ]
    assert_rows_equal(
        totals_df,
        [*accepted_totals, ("north", None, 2, 7), ("gdp_quarterly", quarter(12), 1, 9)],
    )
    assert (
        read_csv_rows(tmp_path / "out" / "headline_gdp_vs_arrivals")[0][
            "tourist_arrivals"
        ]
        == "7"
    )
    rejected_df = spark.read.parquet(
        str(tmp_path / "out" / "rejected_visitor_arrivals")
    ).select("date", "reason")
    assert_rows_equal(
        rejected_df,
        [("31/02/2023", "unparseable"), ("2023-02-01 (not dd/MM/yyyy)", "unparseable")],
    )


def test_audit_distinguishes_missing_from_invalid_dates_and_detects_duplicates_by_content(
    run,
):
    valid_csv = " Date,n\n,1"
    invalid_csv = 'date,n\n2020-13-01,1\n"x,1'
    files = [
        delivered(file_id, content)
        for file_id, content in enumerate(
            [valid_csv, valid_csv, invalid_csv, None, None]
        )
    ]
    nonempty_file_rows = [
        (0, "date,n", 1, 0, 0, False, True),
        (1, "date,n", 1, 0, 0, True, True),
        (2, "date,n", 2, 1, 1, False, False),
    ]
    empty_file_rows = [(file_id, None, 0, 0, 0, False, False) for file_id in (3, 4)]
    assert_rows_equal(
        run("source_file_audit", source_files=files).drop("dataset"),
        [*nonempty_file_rows, *empty_file_rows],
    )


def test_schema_inference_ignores_malformed_records(run):
    content = "a,b,c,d,e,\n1,1,2020-01-01,1,,x\n-2,2.0,,2020-01-01,,x\nx,x"
    types_df = run("infer_file_schemas", source_files=[delivered(1, content)]).drop(
        "dataset", "files"
    )
    assert_rows_equal(
        types_df,
        [
            ("a", "integer", 2),
            ("b", "decimal", 2),
            ("c", "date", 1),
            ("d", "string", 2),
            ("e", "empty", 0),
        ],
    )


def test_csv_round_trip_preserves_all_null_rows_and_special_characters(run):
    round_trip_df = run(
        "arrivals_csv_round_trip",
        [(), make_arrival_row(' "A",\nB\t', "", "2023-1-1", " 2.9", "n/a", "-1")],
    )
    assert_rows_equal(
        round_trip_df, [(None,) * 6, (' "A",\nB\t', None, None, 2, None, -1)]
    )


def test_rejects_blank_date_as_missing_and_padded_date_as_unparseable(run):
    rejected_df = run(
        "rejected_date_rows",
        [make_visit_row(1), make_visit_row(2, " \t")],
        [("abs", "2020-01-01 ", "p0", "x", "Fell")],
    )
    rejected_arrival_row = (
        "visitor_arrivals",
        "missing",
        " \t",
        "Gate",
        "AAA",
        "2",
        None,
        None,
        None,
        None,
    )
    assert_rows_equal(
        rejected_df,
        [
            rejected_arrival_row,
            (
                "gdp_quarterly",
                "unparseable",
                "2020-01-01 ",
                *[None] * 3,
                "abs",
                "p0",
                "x",
                "Fell",
            ),
        ],
    )


def test_input_profile_counts_raw_strings_and_includes_empty_tables(run):
    profile_rows = run(
        "input_profile",
        [make_visit_row(1, poe=poe) for poe in ("a", "a", "A", "", None)],
        tourism_sectors=[],
    ).collect()
    assert len(profile_rows) == 14
    assert {
        ("visitor_arrivals", "poe", 5, 1, 3),
        ("gdp_quarterly", "value", 0, 0, 0),
    } <= set(map(tuple, profile_rows))


def test_sector_is_reconciled_against_direct_children_only(run):
    values = {"p0": "0.4", "p1": "0.1", "p2 ": "0.2", "p2.1.1": "7", "e1": "9"}
    catalog = [
        *((code, "production") for code in ("p0", "p1", "p1 ", "p2", "p2.1.1")),
        ("e1", "expenditure"),
    ]
    reconciliation_df = run(
        "sector_tree_check",
        gdp=[figure(n, sector=code) for code, n in values.items()],
        sector_catalog=catalog,
    )
    root_row = "p0", 2, Decimal("0.3"), Decimal("0.4"), Decimal("0.1")
    assert_rows_equal(
        reconciliation_df.drop("state", "quarter"),
        [root_row, ("p2.1", 1, 7, None, None)],
    )


def test_arrival_row_can_be_unmatched_in_both_dimensions(run):
    arrivals = [
        make_visit_row(2, poe="gate", country="zz "),
        make_visit_row(3, poe="Zed", country=""),
        make_visit_row(9, "never", "Lost"),
    ]
    unmatched_df = run("unmatched_keys", arrivals, countries=[("Asia", "AAA", "A")])
    assert_rows_equal(
        unmatched_df,
        [("poe", "Zed", 1, 3, 1), ("poe", "gate", 1, 2, 2), ("country", "ZZ", 1, 2, 1)],
    )


def test_country_on_two_continents_is_compared_twice_with_full_total(run):
    countries = [
        ("Inner Asia", "AAA", "A"),
        ("Inner Asia", "aaa", "A"),
        ("Europe", "AAA", "A"),
    ]
    lookup_tables = {
        "region_map": [("AAA", "ASEAN")],
        "super_region_codes": [("AAA", "Asia")],
    }
    comparison_df = run(
        "super_region_comparison",
        [make_visit_row(4)],
        countries=countries,
        **lookup_tables,
    ).drop("country")
    assert_rows_equal(
        comparison_df,
        [
            ("Inner Asia", 4, "Asia", "Asia", "Asia", True),
            ("Europe", 4, "Europe", "Asia", "Asia", False),
        ],
    )


def test_duplicate_detection_uses_null_safe_equality_on_raw_strings(run):
    timestamps = [datetime(2024, 1, day) for day in (2, 1, 3)]
    duplicates_df = run(
        "repeated_arrival_rows",
        [
            *(
                make_arrival_row(None, day="x", arrivals="4", received=ts)
                for ts in timestamps
            ),
            make_visit_row(4),
            make_visit_row("4.0"),
        ],
    )
    assert_rows_equal(
        duplicates_df,
        [(None, "AAA", "x", "4", "1", "0", 3, timestamps[1], timestamps[2], 8)],
    )


def test_gender_count_mismatches_of_opposite_sign_do_not_cancel(run):
    arrivals = [
        make_arrival_row(arrivals="3"),
        make_arrival_row(arrivals="-1"),
        make_arrival_row(female=None),
        make_arrival_row(),
        make_arrival_row("Ford"),
    ]
    assert_rows_equal(
        run("gender_count_mismatches", arrivals), [("Gate", 2023, 4, 1, 2, 4)]
    )


def test_route_growth_uses_row_based_lag_across_missing_quarters(run):
    arrivals = [
        make_visit_row(n, quarter(qtr))
        for qtr, n in ((0, 10), (1, 0), (2, 5), (3, 10), (9, 30))
    ]
    growth_df = run("route_quarterly_growth", arrivals).select(
        "qtr", "qoq_pct", "yoy_pct"
    )
    first_year_rows = [
        ("2020Q1", None, None),
        ("2020Q2", -100.0, None),
        ("2020Q3", None, None),
        ("2020Q4", 100.0, None),
    ]
    assert_rows_equal(growth_df, [*first_year_rows, ("2022Q2", 200.0, 200.0)])


def test_top_origins_are_ranked_over_all_years_and_keep_ties(run):
    arrivals = [
        make_visit_row(5, "2020-01-01", country="A"),
        *(make_visit_row(n, country=code) for code, n in zip("ABCDE", (4, 9, 7, 6, 5))),
    ]
    top_df = run("top_origins_per_entry_point", arrivals).select(
        "country", "arrivals", "origin_rank"
    )
    assert_rows_equal(
        top_df, [("A", 5, 1), ("A", 4, 1), ("B", 9, 1), ("C", 7, 2), ("D", 6, 3)]
    )


def test_recovery_index_baseline_is_first_quarter_per_entry_point(run):
    arrivals = [
        make_visit_row(4, quarter(2)),
        make_visit_row(1, quarter(5)),
        make_visit_row(0, quarter(0), "Ford"),
        make_visit_row(3, quarter(1), "Ford"),
    ]
    index_df = run("entry_point_recovery_index", arrivals).select(
        "base_quarter", "arrivals_idx"
    )
    assert_rows_equal(
        index_df, [(quarter(2), 100.0), (quarter(2), 25.0), *[(quarter(0), None)] * 2]
    )


def test_year_pivot_fills_zeros_and_omits_entry_points_outside_year_range(run):
    pivot_df = run(
        "entry_point_year_pivot",
        [make_visit_row(4, "2020-12-31"), make_visit_row(9, "2024-01-01", "Ford")],
    )
    assert_rows_equal(pivot_df, [("Gate", 4, 0, 0, 0, -4)])


def test_cumulative_shares_break_ties_by_name_and_exclude_negative_totals(run):
    shares_df = run(
        "entry_point_cumulative_share",
        [
            make_visit_row(n, poe=poe)
            for poe, n in (("a", 1), ("B", 1), ("c", 2), ("d", -3))
        ],
    )
    assert_rows_equal(
        shares_df.drop("year"),
        [("c", 2, 1, 2, 0.5), ("B", 1, 2, 3, 0.75), ("a", 1, 3, 4, 1.0)],
    )


def test_monthly_growth_fills_missing_calendar_months(run):
    monthly_df = (
        run(
            "monthly_calendar_growth",
            [make_visit_row(10, "2022-01-31"), make_visit_row(15)],
        )
        .orderBy("month")
        .drop("poe", "month")
    )
    zero_filled_rows = [(0, True, -100.0, None), *[(0, True, None, None)] * 10]
    assert monthly_df.collect() == [
        (10, False, None, None),
        *zero_filled_rows,
        (15, False, None, 50.0),
    ]


def test_origin_missing_from_current_year_contributes_negative_growth(run):
    arrivals = [
        make_visit_row(10, "2022-01-01"),
        make_visit_row(30, "2022-01-01", country="BBB"),
        make_visit_row(50, country="BBB"),
    ]
    contributions_df = run("origin_growth_contributions", arrivals).drop("state")
    first_year_rows = [(2022, "AAA", 10, 0, None), (2022, "BBB", 30, 0, None)]
    assert_rows_equal(
        contributions_df,
        [*first_year_rows, (2023, "AAA", 0, 10, -25.0), (2023, "BBB", 50, 30, 50.0)],
    )


def test_diversion_to_neighbour_is_measured_against_national_trend(run):
    def date_at(offset):
        return date(2023, 3, 1) + timedelta(offset)

    entry_points = [
        ("Gate", None, 0.0, 179.9),
        ("Ford", None, 0.0, -179.9),
        ("Far", None, 0.0, 179.4),
        ("Idle", None, 0.0, 179.9),
    ]
    ford_rows = [
        make_visit_row(n, date_at(offset), "Ford")
        for offset, n in ((-29, 99), (-28, 10), (0, 12), (27, 8), (28, 99), (40, 1))
    ]
    arrivals = [
        make_visit_row(20, date_at(-1)),
        *ford_rows,
        make_visit_row(10, date_at(-5), None),
        make_visit_row(0, date_at(3), "Far"),
    ]
    diversion_df = run("closure_diversion", arrivals, entry_points=entry_points)
    assert_rows_equal(
        diversion_df, [("Gate", date_at(0), "Ford", 22.238985329, 10, 20, 5.0, 15.0)]
    )


def test_closures_deduplicate_entry_points_and_trend_includes_null_poe_rows(run):
    entry_points = [
        ("Gate", None, 0.0, 0.0),
        ("Gate", None, 0.0, 0.0),
        ("Ford", None, 0.0, 0.0),
        (None, None, 0.0, 0.0),
    ]
    null_poe_rows = [
        make_visit_row(30, "2023-03-02", None),
        make_visit_row(0, "2023-03-30", None),
        make_visit_row(9, None, None),
    ]
    arrivals = [
        *[make_visit_row(5, "2023-02-28")] * 2,
        make_visit_row(10, "2023-02-28", "Ford"),
        make_visit_row(10, "2023-03-09", "Ford"),
    ]
    closures_df = run(
        "entry_point_closures", [*arrivals, *null_poe_rows], entry_points=entry_points
    )
    assert_rows_equal(
        closures_df, [("Gate", date(2023, 3, 1), date(2023, 3, 30), 30, False)]
    )
    diversion_df = run(
        "closure_diversion", [*arrivals, *null_poe_rows], entry_points=entry_points
    )
    assert_rows_equal(
        diversion_df, [("Gate", date(2023, 3, 1), "Ford", 0.0, 10, 10, 20.0, -10.0)] * 2
    )


def test_revision_history_breaks_ties_by_id_and_has_no_current_version_after_delete(
    run,
):
    revisions = [
        make_revision_row(9, 2, "delete"),
        make_revision_row(3, 2, "set", "x"),
        make_revision_row(3, 2, "set", "x"),
        make_revision_row(7, 1, "set"),
    ]
    history_df = run("revision_history", arrival_revisions=revisions)
    valid_to = datetime(2024, 1, 2)
    assert_rows_equal(
        history_df.select(
            "revision_id", "version", "arrivals", "valid_to", "is_current"
        ),
        [
            (7, 1, 1, valid_to, False),
            (3, 2, 0, valid_to, False),
            (9, 3, None, None, False),
        ],
    )


def test_restatement_applies_all_four_corrections(run):
    arrivals = [
        make_visit_row(1),
        make_visit_row(1),
        make_visit_row(20, "2023-01-02", "Gat"),
        make_visit_row(5, "2023-01-03"),
    ]
    countries = [("Europe", "AAA", "Aland"), ("Asia", "AAA", "Aland")]
    revisions = [make_revision_row(1, 1, "set", "300", day="2023-01-03")]
    restated_df = run(
        "restated_flow_detail",
        arrivals,
        countries=countries,
        arrival_revisions=revisions,
    )
    assert_rows_equal(
        restated_df, [(2023, "Asia", "AAA", "Aland", "Gate", "Fell", 321, 2, 0)]
    )


def test_ingest_preserves_duplicate_undated_and_malformed_rows(spark, tmp_path):
    # The invalid records are synthetic test data.
    records = [
        *["Gate,AAA,01/02/2023,5"] * 2,
        ",,01/02/2023,",
        *["Gate,AAA,never, 7.5"] * 2,
        ",,,3",
        "short",
    ]
    (tmp_path / "visitor_arrivals.csv").write_text(
        "\n".join(["poe,country,date,arrivals", *records])
    )
    gdp = [
        figure(9, 12),
        (None, "2023-01-01", None, "x"),
        *[("abs", None, "p0", "1.0005")] * 2,
        (),
    ]
    data_dir = write_tables(tmp_path, {"gdp_quarterly": gdp})
    output_dir = tmp_path / "out"
    formats = {"visitor_arrivals": {"date_layout": "dd/MM/yyyy"}}
    totals_df = all_jobs()["ingest_exports"](spark, data_dir, str(output_dir), formats)
    arrival_totals = [
        ("visitor_arrivals", date(2023, 2, 1), 3, 10),
        ("visitor_arrivals", None, 4, 17),
    ]
    assert_rows_equal(
        totals_df,
        [
            *arrival_totals,
            ("gdp_quarterly", quarter(12), 2, 9),
            ("gdp_quarterly", None, 3, Decimal("2.002")),
        ],
    )
    unparseable_row = "Gate", "AAA", "never", " 7.5", None, "unparseable"
    rejected_rows = [
        unparseable_row,
        unparseable_row,
        (None, None, None, "3", None, "missing"),
        (*[None] * 4, "short", "malformed"),
    ]
    assert_rows_equal(
        spark.read.parquet(str(output_dir / "rejected_visitor_arrivals")), rejected_rows
    )
    rejected_gdp_df = spark.read.parquet(
        str(output_dir / "rejected_gdp_quarterly")
    ).select("value", "reason")
    assert_rows_equal(
        rejected_gdp_df,
        [("1.0005", "missing"), ("1.0005", "missing"), (None, "missing")],
    )
