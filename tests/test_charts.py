"""Tests for the chart jobs: non-default options, tie handling and stratified sampling."""

from bisect import bisect_right
from collections import Counter, defaultdict

import pytest

from flowlens.plans.charts import jobs, sample
from flowlens.plans.facts import parse_arrivals
from flowlens.plans.flows.jobs import flow_detail
from flowlens.sources.inputs import read_tables
from flowlens.sources.schemas import ARRIVALS, ENTRY_POINTS
from tests.support import assert_rows_equal, make_arrival_row, write_tables


@pytest.fixture(scope="module")
def tied_dir(tmp_path_factory):
    """Write inputs where two entry points tie in 2021 and two country names match up to the comma."""
    tables = {
        "visitor_arrivals": [
            make_arrival_row("Quay", "KOR", "2021-05-01", "1500", "2", "1"),
            make_arrival_row("Strip", "PRK", "2021-05-01", "1500", "0", "0"),
            make_arrival_row("Ford", "GBR", "2021-05-01", "7", "-1", "4"),
        ],
        "entry_points": [
            ("Quay", "Fell", 0, 0, "Sea"),
            ("Strip", "Fell", 0, 0, "Air"),
            ("Ford", "Fell"),
        ],
        "countries": [
            ("Asia", "KOR", "Korea, South"),
            ("Asia", "PRK", "Korea, North"),
            ("Europe", "GBR", "Britain"),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("tied"), tables)


def test_tied_top_entry_points_each_get_a_caption(spark, tied_dir):
    assert_rows_equal(
        jobs.top_entry_point_summary(
            spark, tied_dir, 2021, {"Quay": "The ferry."}, "Busy."
        ),
        [
            ("Top POE (2021)", "Quay", "1,500 arrivals • Sea", "The ferry."),
            ("Top POE (2021)", "Strip", "1,500 arrivals • Air", "Busy."),
        ],
    )


def test_countries_merge_by_label_unless_grouped_by_code(spark, tied_dir):
    by_label = jobs.top_countries_by_mode(spark, tied_dir, n=1)
    assert_rows_equal(
        by_label.select("type", "total_country"), [("Sea", 3000), ("Air", 3000)]
    )
    by_code = jobs.top_countries_by_mode(spark, tied_dir, n=1, group_by_code=True)
    assert_rows_equal(
        by_code.select("country", "total_country"), [("KOR", 1500), ("PRK", 1500)]
    )


def test_countries_are_ranked_after_super_region_filter(spark, tied_dir):
    mode_mix = jobs.top_country_mode_mix(spark, tied_dir, "Europe")
    caption = mode_mix.select("title_line", "name_line", "total_sum", "pct_line")
    assert_rows_equal(caption, [("Top Country (Europe)", "Britain", 0, None)])


def test_gender_split_by_built_in_super_regions(spark, tied_dir):
    asia = jobs.gender_split(spark, tied_dir, 2021, "Asia")
    assert_rows_equal(
        asia, [("Male", 2, 3, 67.0, "67.0%"), ("Female", 1, 3, 33.0, "33.0%")]
    )
    assert_rows_equal(
        jobs.gender_split_summary(spark, tied_dir, 2021, "Europe"),
        [(None, 100.0, None, "100.0%", None)],
    )
    assert_rows_equal(jobs.gender_split_summary(spark, tied_dir, 2021, "Others"), [])
    assert_rows_equal(jobs.gender_split_summary(spark, tied_dir, 2019), [])


def test_precomputed_choices_match_single_choice_results(spark, odd_dir):
    genders = jobs.gender_split_all_choices(spark, odd_dir).filter(
        "year = 2022 and choice = 'Europe'"
    )
    assert_rows_equal(
        genders.drop("year", "choice"),
        jobs.gender_split(spark, odd_dir, 2022, "Europe"),
    )
    top_countries = jobs.top_countries_all_choices(spark, odd_dir).filter(
        "choice = 'Others'"
    )
    assert_rows_equal(
        top_countries.drop("choice"),
        jobs.top_countries_by_mode(spark, odd_dir, "Others"),
    )


def test_top_countries_from_published_detail_match_raw_inputs(spark, odd_dir, tmp_path):
    flow_detail(spark, odd_dir, str(tmp_path))
    published = jobs.top_countries_by_mode(
        spark, odd_dir, n=99, published_dir=str(tmp_path)
    )
    assert_rows_equal(published, jobs.top_countries_by_mode(spark, odd_dir, n=99))


def group_by_stratum(rows):
    strata = defaultdict(list)
    for row in rows:
        strata[row.year, row.type].append(row)
    return strata


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
def test_sample_is_representative_of_each_stratum(spark, request, folder):
    arrivals, entry_points = read_tables(
        spark, request.getfixturevalue(folder), ARRIVALS, ENTRY_POINTS
    )
    sampled = jobs.stratified_arrivals_sample(spark, request.getfixturevalue(folder))
    population = (
        parse_arrivals(arrivals)
        .join(entry_points, "poe", "left")
        .select(sampled.columns[:-1])
    )
    samples = group_by_stratum(sampled.collect())
    strata = group_by_stratum(population.collect())
    assert samples.keys() == strata.keys()
    for key, stratum_rows in strata.items():
        sampled_rows = samples[key]
        assert len(sampled_rows) == min(len(stratum_rows), 500)
        assert {row.weight for row in sampled_rows} == {
            len(stratum_rows) / len(sampled_rows)
        }
        assert Counter(row[:-1] for row in sampled_rows) <= Counter(
            map(tuple, stratum_rows)
        )
        days = sorted(row.date for row in stratum_rows)
        sampled_days = sorted(row.date for row in sampled_rows)
        for day in set(days):
            assert (
                abs(
                    bisect_right(sampled_days, day) / len(sampled_rows)
                    - bisect_right(days, day) / len(days)
                )
                <= 0.1
            )


def test_sample_depends_on_seed_but_not_row_order(spark, odd_dir):
    arrivals, entry_points = read_tables(spark, odd_dir, ARRIVALS, ENTRY_POINTS)
    sampled_rows = sample.stratified_arrivals_sample(
        arrivals, entry_points, 5
    ).collect()
    assert_rows_equal(
        sample.stratified_arrivals_sample(arrivals.repartition(7), entry_points, 5),
        sampled_rows,
    )
    assert Counter(
        sample.stratified_arrivals_sample(arrivals, entry_points, 5, seed=1).collect()
    ) != Counter(sampled_rows)
