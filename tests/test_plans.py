"""Tests for physical plan properties that affect performance at scale."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from flowlens.catalog import all_jobs
from flowlens.operators import partitioning
from flowlens.operators.ranking import top_k_with_ties
from flowlens.plans.traffic import diversion
from tests.odd_tables import make_edge_case_tables
from tests.support import get_physical_plan

JOBS = all_jobs()


@pytest.fixture
def final_plan(spark, small_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def run_and_explain(job_name):
        result_df = JOBS[job_name](session, small_dir)
        result_df.collect()
        result_df.explain()
        # Strip the initial AQE plans, keeping the executed plans for the query and its subqueries.
        return re.sub(
            r"(?m)^([ :]*)\+- == Initial Plan ==\n(?:\1  .*\n|(?![ :+]).*\n)*",
            "",
            capsys.readouterr().out,
        )

    return run_and_explain


def find_arrival_scans(plan):
    return re.findall(r"visitor_arrivals\.parquet\], PartitionFilters: .*", plan)


def test_year_filter_is_pushed_down_and_columns_are_pruned(final_plan):
    (scan,) = find_arrival_scans(final_plan("top_entry_points"))
    assert "GreaterThanOrEqual(date,2023-01-01), LessThan(date,2024-01-01)" in scan
    assert scan.endswith("struct<poe:string,date:string,arrivals:string>")


def test_headline_gdp_filter_is_pushed_down(final_plan):
    assert "EqualTo(series,abs), EqualTo(sector,p0)" in final_plan("recovery_index")


@pytest.mark.parametrize(
    "name",
    [
        "top_countries_by_mode",
        "top_country_mode_mix",
        "origin_shares_by_entry_point",
        "route_market_shares",
        "top_routes",
        "flow_rollup_grains",
        "arrivals_reconciliation",
        "region_double_counting",
        "entry_points_in_state_totals",
    ],
)
def test_jobs_scan_arrivals_once_without_python_udfs_or_cross_joins(final_plan, name):
    plan = final_plan(name)
    assert len(find_arrival_scans(plan)) == 1
    assert not re.search("Python|InArrow|CartesianProduct|NestedLoop", plan)


def test_name_patterns_are_not_broadcast(final_plan):
    assert "SortMergeJoin [pattern" in final_plan("entry_point_name_suggestions")


@pytest.mark.parametrize("dense", [False, True])
def test_top_k_applies_limit_before_shuffle(spark, capsys, dense):
    totals_df = spark.range(1000).withColumn("quarter", F.col("id") % 4)
    top_k_with_ties(totals_df, "id", 10, ["quarter"], dense=dense).explain()
    assert re.search(
        r"Exchange hashpartitioning\(quarter.*\n.*WindowGroupLimit .* Partial",
        capsys.readouterr().out,
    )
    top_k_with_ties(totals_df, "id", 10, dense=dense).explain()
    plan = capsys.readouterr().out
    assert "TakeOrderedAndProject" in plan and "Window" not in plan


@pytest.mark.parametrize("dense", [False, True])
def test_large_top_k_avoids_sorting_a_group_in_one_partition(
    foreign_spark, capsys, dense
):
    top_k_df = top_k_with_ties(
        foreign_spark.range(12_000).withColumn("quarter", F.col("id") % 2),
        "id",
        5_000,
        ["quarter"],
        dense=dense,
    )
    assert top_k_df.agg(F.count("*"), F.min("id"), F.max("rank")).first() == (
        10_000,
        2_000,
        5_000,
    )
    top_k_df.explain()
    assert not re.search(r"rank\(id", capsys.readouterr().out)


def test_top_countries_by_mode_scans_entry_points_once(final_plan):
    assert final_plan("top_countries_by_mode").count("entry_points.parquet]") == 1


@pytest.mark.parametrize(
    "name, passes",
    [("flow_detail", 1), ("closure_diversion", 1), ("stratified_arrivals_sample", 2)],
)
def test_staged_jobs_avoid_redundant_arrival_scans(
    spark, odd_dir, rows_read, name, passes
):
    JOBS[name](spark, odd_dir).collect()
    assert rows_read["visitor_arrivals"].value == passes * len(
        make_edge_case_tables()["visitor_arrivals"]
    )


def test_closure_neighbour_pairs_are_not_broadcast_or_shuffled(final_plan):
    plan = final_plan("closure_diversion")
    assert re.findall(r"BroadcastHashJoin \[(\w+)", plan) == ["closed_from"]
    assert "hashpartitioning(neighbour" not in plan


def test_closure_diversion_aggregates_days_once_and_repartitions_by_table_size(
    foreign_spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(diversion, "stage", Mock(wraps=diversion.stage))
    JOBS["closure_diversion"](foreign_spark, odd_dir)
    _, closures_df, _, local_days_df = (
        call.args[0] for call in diversion.stage.call_args_list
    )
    assert "sum(" not in get_physical_plan(closures_df)
    assert re.search(
        r"Window .*\n.* Sort .*\n.* Exchange ", get_physical_plan(closures_df)
    )
    assert all(
        "REPARTITION_BY_NUM" in get_physical_plan(df)
        for df in (closures_df, local_days_df)
    )
    assert dict(local_days_df.dtypes)["days"] == "map<date,bigint>"


@pytest.mark.parametrize(
    "megabytes, allowed, tasks",
    [
        (10, 8, 20),
        (10, 8000, 20),
        (1000, 8, 200),
        (1000, 8000, 2000),
        (24_000, 300, 1000),
    ],
)
def test_partition_count_scales_with_table_size_and_shuffle_partitions(
    spark, monkeypatch, megabytes, allowed, tasks
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", allowed)
    monkeypatch.setattr(
        partitioning, "estimated_bytes", Mock(return_value=megabytes * 2**20)
    )
    assert f", {tasks}), REPARTITION_BY_NUM" in get_physical_plan(
        partitioning.repartition_for_parallelism(session.range(10), ["id"])
    )
