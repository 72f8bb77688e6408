"""Tests for the edge-case semantics of the relational operators."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from flowlens.operators import (
    aggregates,
    cleaning,
    joins,
    ordering,
    ranking,
    reshape,
    windows,
)
from tests.support import assert_rows_equal

NAN = float("nan")


def test_normalize_headers_keeps_first_duplicate_column(frame):
    df = cleaning.normalize_headers(
        frame([(1, 2, 3)], "a int, b int, c int").toDF(" POE", "poe\t", "No. Of.Rows")
    )
    assert (df.columns, df.first()) == (["poe", "no. of.rows"], (1, 3))


def test_aliases_resolve_in_order_of_preference(frame):
    df = frame([(1, 2, 3, 4)], "iso3 int, alpha int, name int, label int")
    resolved_df = cleaning.resolve_aliases(
        df, {"code": ["alpha", "iso3"], "label": ["name"]}
    )
    assert resolved_df.columns == ["iso3", "code", "name", "label"]
    with pytest.raises(
        cleaning.MissingColumnsError, match="list.csv lacks the columns continent"
    ):
        cleaning.resolve_aliases(df, {"continent": ["region"]}, "list.csv")


def test_nan_is_neither_valid_nor_positive(frame):
    df = frame([(1.0,), (0.0,), (NAN,), (None,)], "x double")
    assert_rows_equal(cleaning.drop_invalid(df, ["x"]), [(1.0,), (0.0,)])
    assert_rows_equal(cleaning.filter_positive(df, "x"), [(1.0,)])


@pytest.mark.parametrize("kind", ["string", "date", "timestamp_ntz"])
def test_year_range_filter_is_inclusive(frame, kind):
    dates_df = frame(
        [("2019-12-31",), ("2020-01-01",), ("2021-12-31",), ("2022-01-01",)],
        "text string",
    )
    filtered_df = cleaning.filter_year_range(
        dates_df.withColumn("day", F.col("text").cast(kind)), "day", 2020, 2021
    )
    assert_rows_equal(filtered_df.select("text"), [("2020-01-01",), ("2021-12-31",)])


def test_optional_filter_is_skipped_when_value_is_all(frame):
    df = frame([("Asia",), (None,)], "region string")
    assert [
        cleaning.filter_optional(df, "region", value).count()
        for value in ("All", "Asia", "Mars")
    ] == [2, 1, 0]


def test_lookup_deduplicates_dimension_keys(frame):
    fact = frame([("a",), ("b",), (None,)], "key string")
    dimension = frame(
        [("a", "old", 1), ("a", "new", 2), (None, "none", 3)],
        "key string, name string, line int",
    )
    enriched_df = joins.lookup(fact, dimension, "key", ["name"], latest="line")
    assert_rows_equal(enriched_df, [("a", "new"), ("b", None), (None, None)])
    assert_rows_equal(
        joins.lookup(fact, dimension, "key", ["name"]),
        [("a", "old"), ("b", None), (None, None)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spread_frame, how):
    fact = spread_frame(
        [(0 if n % 2 else n % 7 or None, n) for n in range(200)], "key long, n int"
    ).repartition(6)
    dimension = spread_frame(
        [(0, "hot"), (0, "twice"), (3, "cold"), (None, "null")], "key int, name string"
    )
    assert_rows_equal(
        joins.salted_join(fact, dimension, "key", how), fact.join(dimension, "key", how)
    )
    assert_rows_equal(
        joins.salted_join(fact.filter("n < 0"), dimension, "key", how), []
    )


@pytest.mark.parametrize("builder", ["frame", "spread_frame"])
def test_join_keys_match_consistently_with_and_without_broadcast(request, builder):
    make_df = request.getfixturevalue(builder)
    int_key_fact = make_df([(1,)] * 3 + [(2,)], "key int")
    long_key_dimension = make_df(
        [(1, "one"), (2**32 + 2, "far")], "key long, name string"
    )
    assert_rows_equal(
        joins.left_enrich(int_key_fact, long_key_dimension, "key"),
        [(1, "one")] * 3 + [(2, None)],
    )
    assert_rows_equal(
        joins.inner_enrich(
            int_key_fact, long_key_dimension, "key", hot=F.col("key") == 1
        ),
        [(1, "one")] * 3,
    )
    with pytest.raises(
        TypeError, match="string in the fact and bigint in the dimension"
    ):
        joins.left_enrich(make_df([("01",)], "key string"), long_key_dimension, "key")
    with pytest.raises(
        TypeError, match="bigint in the fact and double in the dimension"
    ):
        joins.lookup(
            int_key_fact,
            make_df([(1.5, "half")], "key double, name string"),
            "key",
            ["name"],
        )


def test_hot_join_key_is_split_across_partitions(foreign_spark):
    fact = foreign_spark.range(0, 20_000, numPartitions=20).select(
        F.lit(0).cast("long").alias("key"), "id"
    )
    dimension = foreign_spark.range(100).toDF("key")
    assert not joins.fits_broadcast(dimension)
    rows_per_partition = (
        joins.left_enrich(fact, dimension, "key", "matched")
        .groupBy(F.spark_partition_id(), "matched")
        .count()
    )
    assert max(row["count"] for row in rows_per_partition.collect()) <= 12_000


def test_group_sum_keeps_null_keys_and_group_sum_present_drops_them(frame):
    df = frame([("a", None), (None, 2)], "key string, n long")
    assert_rows_equal(aggregates.group_sum(df, ["key"], "n"), [("a", 0), (None, 2)])
    totals_df = aggregates.group_sum_present(
        df, ["key"], {"n": "total", "absent": "other"}
    )
    assert (totals_df.columns, totals_df.collect()) == (["key", "total"], [("a", 0)])


def test_top_k_keeps_ties(frame):
    totals = {"a": 9, "b": 9, "c": 7, "d": 5, "e": None}
    df = frame(
        [(2020, *total) for total in totals.items()], "year int, name string, n long"
    )
    for group_cols in ([], ["year"]):
        assert_rows_equal(
            ranking.top_k_with_ties(df, "n", 1, group_cols).select("name", "rank"),
            [("a", 1), ("b", 1)],
        )
        assert_rows_equal(
            ranking.top_k_with_ties(df, "n", 9, group_cols).select("rank"),
            [(1,), (1,), (3,), (4,)],
        )
        top_groups_df = ranking.top_n_groups(df, "name", "n", 2, group_cols)
        assert_rows_equal(
            top_groups_df.select("name", "group_rank"), [("a", 1), ("b", 1), ("c", 2)]
        )


def test_nulls_sort_last_in_both_directions(frame):
    df = frame([(None, 1), (1, None), (1, 2), (1, 3), (0, 0)], "a int, b int")
    assert ordering.sort_rows(df, ["a", "b"], [True, False]).collect() == [
        (0, 0),
        (1, 3),
        (1, 2),
        (1, None),
        (None, 1),
    ]


def test_growth_uses_row_offsets_and_is_null_for_zero_baseline(frame):
    df = frame([(1, 100), (3, 150), (4, 0), (5, 5), (6, 25)], "period int, n long")
    growth_df = windows.growth_yoy(
        windows.growth_qoq(df, "period", "n"), "period", "n"
    ).drop("n")
    assert_rows_equal(
        growth_df,
        [
            (1, None, None),
            (3, 50.0, None),
            (4, -100.0, None),
            (5, None, None),
            (6, 400.0, -75.0),
        ],
    )


def test_month_gaps_are_filled_only_inside_a_series(frame):
    monthly_rows = [
        ("a", date(2020, 11, 1), 1),
        ("a", date(2021, 1, 1), 2),
        ("b", date(2020, 1, 1), 0),
    ]
    df = frame(monthly_rows, "k string, m date, n long")
    filled_df = windows.fill_month_gaps(df, "m", "n", ["k"])
    assert (filled_df.count(), filled_df.filter("filled").collect()) == (
        4,
        [("a", date(2020, 12, 1), 0, True)],
    )


def test_normalized_stack_spans_zero_to_one(frame):
    df = frame([("a", 1, 1), ("a", 2, 3), ("b", 1, 0)], "bar string, place int, n long")
    stacked_df = windows.stack_normalized(df, "n", ["bar"], ["place"]).drop("n")
    assert_rows_equal(
        stacked_df,
        [
            ("a", 1, 0.25, 0.0, 0.25),
            ("a", 2, 0.75, 0.25, 1.0),
            ("b", 1, None, None, None),
        ],
    )


def test_pivot_variants_handle_missing_and_duplicate_cells(frame):
    df = frame(
        [("a", 2020, 1), ("a", 2021, 5), ("b", 2021, 2)],
        "name string, year int, n long",
    )
    pivot_args = ["name"], "year", "n", [2020, 2021]
    change_df = reshape.period_change(reshape.pivot_unique(df, *pivot_args), 2020, 2021)
    assert_rows_equal(change_df, [("a", 1, 5, 4), ("b", None, 2, None)])
    assert_rows_equal(
        reshape.pivot_sum(df.union(df), *pivot_args), [("a", 2, 10), ("b", 0, 4)]
    )
    assert_rows_equal(reshape.pivot_global(df, "year", "n", [2019, 2021]), [(None, 7)])
    assert_rows_equal(reshape.pivot_global(df, "year", "n", [2019]), [])
    with pytest.raises(Exception, match="Several rows for year"):
        reshape.pivot_unique(df.union(df), *pivot_args).collect()
