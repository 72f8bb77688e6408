"""Test estimates against brute-force results, held-out data and synthetic data with known ground truth."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowlens.plans.estimates import forecast, gender_shares, jobs, nowcast, travel_mode
from flowlens.plans.facts import TRAVEL_MODES, normalize_arrivals
from flowlens.sources.inputs import read_table, read_tables
from flowlens.sources.schemas import ARRIVALS, ENTRY_POINTS, GDP, TOURISM_SECTORS
from tests.support import assert_rows_equal, make_arrival_row, write_tables

ROUTE_KEYS = ["poe", "country"]


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def tallies(spark, data_dir):
    """Return normalized arrivals left-joined to entry point attributes, as a pandas DataFrame."""
    arrivals, entry_points = read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS)
    entry_point_lookup = entry_points.select(
        "poe", "state", "type", F.lit(1).alias("registered")
    )
    return (
        normalize_arrivals(arrivals)
        .drop("received_at")
        .join(entry_point_lookup, "poe", "left")
        .toArrow()
        .to_pandas()
    )


def test_distinct_routes_are_within_five_percent(spark, data_dir, tallies):
    rows = tallies.dropna(subset=ROUTE_KEYS)
    quarters = pd.to_datetime(rows.date).dt.to_period("Q").astype(str)
    periods = {
        "all": rows,
        **dict(list(rows.groupby(quarters))),
        **dict(list(rows.groupby(rows.year.astype(str)))),
    }
    result = jobs.approx_distinct_routes(spark, data_dir).collect()
    assert {row.period: row.row_count for row in result} == {
        period: len(group) for period, group in periods.items()
    }
    for row in result:
        assert row.routes == pytest.approx(
            len(periods[row.period].drop_duplicates(ROUTE_KEYS)), rel=0.05, abs=2
        )


def test_load_quantile_rank_error_is_within_half_a_percent(spark, data_dir, tallies):
    daily = (
        tallies.fillna({"type": "none"})
        .groupby(["year", "type", "poe", "date"])
        .arrivals.sum()
    )
    result = jobs.approx_daily_load_quantiles(spark, data_dir).fillna("none").collect()
    assert sum(row.loads for row in result) == len(daily)
    for row in result:
        loads = daily[row.year, row.type].to_numpy()
        assert (row.loads, row.max_load) == (len(loads), loads.max())
        for value, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert value in loads
            assert (
                (loads < value).mean() - 0.005
                <= quantile
                <= (loads <= value).mean() + 0.005
            )


def test_heavy_hitter_routes_have_no_false_negatives(spark, data_dir, tallies):
    exact = tallies[tallies.arrivals > 0].groupby(ROUTE_KEYS).arrivals.sum()
    result = jobs.approx_heavy_routes(spark, data_dir).toPandas().set_index(ROUTE_KEYS)
    assert result.index.is_unique and (result.grand_total == exact.sum()).all()
    required, allowed = (
        set(exact[exact >= share * exact.sum()].index) for share in (0.001, 0.0005)
    )
    assert required <= set(result.index) <= allowed
    assert (
        (exact[result.index] - result.estimated_arrivals)
        .between(0, exact.sum() / 4000)
        .all()
    )


def test_route_balancing_matches_iterative_proportional_fitting(
    spark, data_dir, tallies
):
    rows = tallies.dropna(subset=ROUTE_KEYS)
    targets = {
        key: rows[rows.year == 2023].groupby(key).arrivals.sum() for key in ROUTE_KEYS
    }
    routes = rows[rows.year == 2022].groupby(ROUTE_KEYS, as_index=False).arrivals.sum()
    for key in ROUTE_KEYS:
        routes = routes[(routes.arrivals > 0) & (routes[key].map(targets[key]) > 0)]
    estimate = routes.arrivals.astype(float)
    for key in ROUTE_KEYS * 10:
        estimate = (
            estimate
            * routes[key].map(targets[key])
            / estimate.groupby(routes[key]).transform("sum")
        )
    assert_rows_equal(
        jobs.balance_route_matrix(spark, data_dir),
        routes.assign(estimate=estimate).itertuples(index=False),
    )


def test_forecast_returns_six_months_per_state(spark, data_dir, tallies):
    monthly = tallies.groupby(["state", "month"]).arrivals.sum()
    expected = [
        (
            state,
            date(2024, month, 1),
            *(
                int(monthly.get((state, date(year, month, 1)), 0))
                for year in (2024, 2023)
            ),
        )
        for state in tallies[tallies.year < 2024].state.dropna().unique()
        for month in range(1, 7)
    ]
    result = jobs.arrivals_forecast(spark, data_dir).collect()
    assert_rows_equal([row[:-1] for row in result], expected)
    assert all(0 <= row.forecast < np.inf for row in result)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, medium_dir):
    arrivals, entry_points = read_tables(spark, medium_dir, ARRIVALS, ENTRY_POINTS)
    result = jobs.arrivals_forecast(spark, medium_dir)
    monthly = result.toPandas()
    error, baseline_error = (
        (prediction - monthly.actual).abs().sum()
        for prediction in (monthly.forecast, monthly.year_before)
    )
    assert error <= 0.7 * baseline_error
    history_only_result = forecast.forecast_arrivals(
        arrivals.where("date < '2024'"), entry_points, date(2024, 1, 1), 6
    )
    assert_rows_equal(history_only_result.drop("actual"), result.drop("actual"))


def test_clusters_are_compact_and_centroid_distances_are_correct(
    spark, data_dir, tallies
):
    routes = tallies.dropna(subset="registered").groupby(ROUTE_KEYS).arrivals.sum()
    matrix = routes[routes > 0].unstack(fill_value=0)
    top_countries = matrix.sum().sort_values(ascending=False, kind="stable").index[:10]
    top_shares = matrix[top_countries].div(matrix.sum(axis=1), axis=0)
    profiles = top_shares.assign(rest=1 - top_shares.sum(axis=1))

    result = (
        jobs.entry_point_segments(spark, data_dir)
        .toPandas()
        .set_index("poe")
        .sort_index()
    )
    assert result.arrivals.to_dict() == matrix.sum(axis=1).to_dict()
    assert set(result.segment) == set(range(5))
    centroids = profiles.groupby(result.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert result.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(result)), result.segment]
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_cluster_count_does_not_exceed_distinct_profiles(spark, tmp_path):
    routes = {"Gate": "AAA", "Ford": "AAA", "Quay": "BBB", "Strip": "CCC"}
    tables = {
        "visitor_arrivals": [make_arrival_row(*route) for route in routes.items()],
        "entry_points": list(zip(routes)),
    }
    result = jobs.entry_point_segments(spark, write_tables(tmp_path, tables)).collect()
    assert (
        len({(routes[row.poe], row.segment) for row in result})
        == len({row.segment for row in result})
        == 3
    )
    assert [row.distance for row in result] == [0] * 4


def test_predicts_mode_for_every_entry_point_with_arrivals(spark, data_dir, tallies):
    result = jobs.entry_mode_classifier(spark, data_dir).collect()
    active_entry_points = tallies.dropna(subset="registered").drop_duplicates("poe")
    known_modes = [
        (poe, mode if mode in TRAVEL_MODES else None)
        for poe, mode in zip(active_entry_points.poe, active_entry_points.type)
    ]
    assert_rows_equal([row[:2] for row in result], known_modes)
    assert all(
        row.predicted_type in TRAVEL_MODES and 0 < row.confidence <= 1 for row in result
    )


def test_mode_classifier_beats_majority_baseline_without_label_leakage(
    spark, medium_dir
):
    arrivals, entry_points = read_tables(spark, medium_dir, ARRIVALS, ENTRY_POINTS)
    labelled = (
        travel_mode.predict_travel_modes(arrivals, entry_points).dropna().toPandas()
    )
    accuracy = (labelled.known_type == labelled.predicted_type).mean()
    assert accuracy >= labelled.known_type.value_counts(normalize=True).max() + 0.25
    assert labelled.confidence.mean() == pytest.approx(accuracy, abs=0.1)

    original_row = labelled[labelled.known_type == "Sea"].iloc[0]
    relabelled = entry_points.withColumn(
        "type", F.when(F.col("poe") == original_row.poe, "Air").otherwise(F.col("type"))
    )
    relabelled_row = (
        travel_mode.predict_travel_modes(arrivals, relabelled)
        .where(F.col("poe") == original_row.poe)
        .first()
    )
    assert (relabelled_row.predicted_type, relabelled_row.confidence) == (
        original_row.predicted_type,
        pytest.approx(original_row.confidence),
    )


def test_known_gender_counts_are_summed_per_recent_route(spark, tmp_path):
    counts = [
        ("10", "6", "4"),
        ("5", "0", "2"),
        ("7", "0", "0"),
        ("8", "-1", "9"),
        ("9", "x", "9"),
        ("x", None, None),
    ]
    rows = [make_arrival_row("Gate", "AAA", "2024-01-01", *row) for row in counts] + [
        make_arrival_row("Old", day="2022-12-31", male="0")
    ]
    result = jobs.gender_share_imputation(
        spark, write_tables(tmp_path, {"visitor_arrivals": rows})
    )
    assert_rows_equal(result, [("Gate", "AAA", 6, 12, 24, 0.5)])


def test_gender_shares_beat_constant_baseline_without_leakage(spark, medium_dir):
    arrivals = read_table(spark, medium_dir, ARRIVALS)
    result = gender_shares.impute_gender_shares(arrivals)
    routes = result.where("known_total > 0").toPandas()
    observed = routes.known_male / routes.known_total
    best_constant = np.average(observed, weights=routes.known_total)
    error, baseline_error = (
        np.average((share - observed) ** 2, weights=routes.known_total)
        for share in (routes.male_share, best_constant)
    )
    assert routes.male_share.between(0, 1).all() and error <= 0.3 * baseline_error

    perturbed_male_count = F.when(
        F.col("date") < "2023", F.col("arrivals_male")
    ).otherwise("99")
    perturbed_arrivals = arrivals.withColumn("arrivals_male", perturbed_male_count)
    columns = [*ROUTE_KEYS, "male_share"]
    assert_rows_equal(
        gender_shares.impute_gender_shares(perturbed_arrivals).select(columns),
        result.select(columns),
    )


def test_closure_loss_recovers_a_known_counterfactual(spark, tmp_path):
    def is_closed(day):
        return date(2020, 4, 1) <= day < date(2022, 4, 1)

    def compute_counterfactual(day, yearly_growth):
        return 1000 * yearly_growth ** ((day - date(2020, 1, 1)).days / 365)

    days = [date(2019, 1, 1) + timedelta(offset) for offset in range(1917)]
    daily_arrivals = {
        day: compute_counterfactual(day, 1.1) for day in days if day.year >= 2020
    }
    quarterly_gdp = (
        pd.Series(
            [compute_counterfactual(day, 1.04) for day in days], pd.to_datetime(days)
        )
        .resample("QS")
        .sum()
    )
    quarterly_gdp = {quarter.date(): value for quarter, value in quarterly_gdp.items()}
    # During the closure, arrivals are zero and GDP halves. One GDP quarter is missing and one is duplicated.
    gdp_rows = [
        ("abs", str(day), "p1", f"{value / (1 + is_closed(day)):.3f}", "Fell")
        for day, value in quarterly_gdp.items()
    ]
    tables = {
        "visitor_arrivals": [
            make_arrival_row(day=str(day), arrivals=f"{n:.0f}")
            for day, n in daily_arrivals.items()
            if not is_closed(day)
        ],
        "entry_points": [("Gate", "Fell")],
        "gdp_quarterly": [
            *gdp_rows[:8],
            *gdp_rows[9:],
            gdp_rows[6],
            ("abs", "2021-01-01", "p1", "5", "Moor"),
        ],
        "tourism_sectors": [("p1",)],
    }
    fell, moor = (
        jobs.closure_loss_estimate(spark, write_tables(tmp_path, tables))
        .orderBy("state")
        .collect()
    )
    assert fell.lost_arrivals == pytest.approx(
        sum(n for day, n in daily_arrivals.items() if is_closed(day)), rel=0.002
    )
    assert fell.lost_tourism_gdp == pytest.approx(
        sum(n for day, n in quarterly_gdp.items() if is_closed(day)) / 2, rel=0.002
    )
    assert (fell.lost_arrivals_pct, fell.lost_tourism_gdp_pct) == pytest.approx(
        (100, 50), rel=0.002
    )
    assert 0 < fell.lost_arrivals_no_growth < fell.lost_arrivals
    assert (moor.lost_arrivals, moor.lost_tourism_gdp) == (None, 0)


def test_closure_loss_is_within_margin_of_error_on_placebo_data(spark, tmp_path):
    rng = np.random.default_rng(0)
    states = [f"State {index}" for index in range(200)]
    months = pd.date_range("2019-01", "2024-06", freq="MS")
    tables = {
        "visitor_arrivals": [
            make_arrival_row(
                state,
                day=str(month.date()),
                arrivals=str(rng.poisson(10 * month.days_in_month)),
            )
            for state in states
            for month in months
        ],
        "entry_points": [(state, state) for state in states],
        "gdp_quarterly": [],
        "tourism_sectors": [],
    }
    placebo = jobs.closure_loss_estimate(
        spark, write_tables(tmp_path, tables)
    ).toPandas()
    assert (
        0.9
        <= (placebo.lost_arrivals.abs() <= placebo.lost_arrivals_margin).mean()
        <= 0.99
    )
    assert abs(placebo.lost_arrivals_pct.mean()) < 0.5


@pytest.mark.parametrize(
    "job",
    [
        jobs.approx_distinct_routes,
        jobs.approx_daily_load_quantiles,
        jobs.approx_heavy_routes,
        jobs.balance_route_matrix,
        jobs.arrivals_forecast,
        jobs.entry_point_segments,
        jobs.entry_mode_classifier,
        jobs.gender_share_imputation,
        jobs.closure_loss_estimate,
    ],
)
def test_estimates_handle_empty_input_and_single_route(spark, empty_dir, tmp_path, job):
    tables = {
        "visitor_arrivals": [
            make_arrival_row(day="2022-01-01"),
            make_arrival_row(day="2023-01-01"),
        ],
        "entry_points": [("Gate", "Fell")],
        "gdp_quarterly": [],
        "tourism_sectors": [],
    }
    empty_result = job(spark, empty_dir)
    single_route_result = job(spark, write_tables(tmp_path, tables))
    assert empty_result.collect() == [] and single_route_result.collect() != []
    assert empty_result.dtypes == single_route_result.dtypes


def test_closure_loss_is_equal_whether_or_not_entry_point_reopens(spark, tmp_path):
    before = pd.date_range("2020-01-01", "2020-02-29")
    after = pd.date_range("2023-07-01", "2023-08-31")
    open_days = {
        "Reopens": [*before, *after],
        "Stays shut": before,
        "Gone before": pd.date_range("2019-01", "2019-03"),
    }
    tables = {
        "visitor_arrivals": [
            make_arrival_row(poe, day=str(day.date()))
            for poe, days in open_days.items()
            for day in days
        ],
        "entry_points": [(poe, poe) for poe in open_days],
        "gdp_quarterly": [],
        "tourism_sectors": [],
    }
    losses = jobs.closure_loss_estimate(spark, write_tables(tmp_path, tables)).select(
        "state", "lost_arrivals"
    )
    assert_rows_equal(
        losses, [("Reopens", 730.0), ("Stays shut", 730.0), ("Gone before", 0.0)]
    )

    (tmp_path / "earlier.csv").write_text(
        "poe,country,date,arrivals\nStays shut,AAA,2019-12-01,122\n"
    )
    losses_with_history = jobs.closure_loss_estimate(
        spark, str(tmp_path), history="earlier"
    ).where("state = 'Stays shut'")
    assert_rows_equal(losses_with_history.select("lost_arrivals"), [(2 * 730.0,)])


def test_nowcast_beats_last_value_baseline_without_leakage(spark, medium_dir):
    arrivals, entry_points, gdp, sectors = read_tables(
        spark, medium_dir, ARRIVALS, ENTRY_POINTS, GDP, TOURISM_SECTORS
    )
    result = jobs.tourism_gdp_nowcast(spark, medium_dir).toPandas()
    assert np.isfinite(result.nowcast).all() and result.quarter.min() == date(
        2021, 1, 1
    )
    assert (result.nowcast - result.actual).abs().sum() <= 0.8 * (
        result.last_known - result.actual
    ).abs().sum()

    perturbed_gdp = gdp.withColumn(
        "value",
        F.when(F.col("date") < "2022-04", F.col("value")).otherwise(
            F.translate("value", "12", "98")
        ),
    )
    as_of_result = nowcast.nowcast_tourism_gdp(
        arrivals.where("date < '2022-07'"), entry_points, perturbed_gdp, sectors
    )
    expected = result[result.quarter == date(2022, 4, 1)][
        ["state", "sector", "nowcast"]
    ]
    assert_rows_equal(
        as_of_result.where("quarter = '2022-04-01'").select(*expected.columns),
        expected.itertuples(index=False),
    )


def test_nowcast_requires_prior_gdp_value_but_not_arrivals(spark, tmp_path):
    gdp_values = [
        ("2020-10-01", "0"),
        ("2021-03-31", "4"),
        ("2021-03-31", "4.0"),
        ("2021-01-01", "10"),
        ("2022-07-01", "-1"),
    ]
    tables = {
        "gdp_quarterly": [
            ("abs", day, " p1", value, "Fell") for day, value in gdp_values
        ],
        "tourism_sectors": [("p1 ",)],
        "visitor_arrivals": [],
        "entry_points": [],
    }
    result = jobs.tourism_gdp_nowcast(spark, write_tables(tmp_path, tables)).drop(
        "state"
    )
    assert_rows_equal(
        result,
        [
            ("p1", date(2021, 1, 1), 7.0, 0.0, 0.0),
            ("p1", date(2022, 7, 1), -1.0, 7.0, 7.0),
        ],
    )


def test_kmeans_logs_when_max_iterations_is_reached(spark, small_dir, caplog):
    jobs.entry_point_segments(spark, small_dir, max_iterations=1)
    assert "k-means stopped at max_iterations=1" in caplog.text
