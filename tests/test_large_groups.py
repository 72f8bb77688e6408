"""Tests comparing skew-aware operators with standard window functions and brute-force implementations."""

import math
import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowlens.functions.geo import EARTH_RADIUS_KM
from flowlens.operators import joins, sampling
from flowlens.operators.components import connected_components
from flowlens.operators.ordering import accumulate, number_rows, sort_rows
from flowlens.operators.proximity import proximity_clusters
from flowlens.operators.ranking import dense_rank_desc, rank_desc
from flowlens.operators.sampling import stratified_sample
from flowlens.operators.sketches import estimate_heavy_hitters
from flowlens.operators.spelling import nearest_spelling
from flowlens.operators.windows import attach_total
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def skewed(spread_frame):
    """Build a DataFrame where most rows share one key and about half share one value, with nulls in both columns."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["a", "z", None]
    rows = [
        (n, rng.choice(keys), rng.choice([7, 7, 7, None, -n, n % 40]))
        for n in range(600)
    ]
    return spread_frame(rows, "id long, key string, value long")


@pytest.mark.parametrize("by", [[], ["key"]])
@pytest.mark.parametrize("operator", [rank_desc, dense_rank_desc, attach_total])
def test_skew_aware_operators_match_window_implementations(skewed, operator, by):
    assert_rows_equal(
        operator(skewed, "value", by), operator(skewed, "value", by, bounded=True)
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_row_numbers_and_running_totals_continue_across_partitions(skewed, by):
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy(*by).orderBy(*order_by)
    assert_rows_equal(
        number_rows(skewed, order_by, by),
        skewed.select("*", F.row_number().over(window)),
    )
    value = F.col("value")
    running_total = F.coalesce(F.sum(value).over(window), F.lit(0))
    group_total = F.sum(value).over(Window.partitionBy(*by))
    assert_rows_equal(
        accumulate(
            skewed,
            order_by,
            {"running": value},
            by,
            totals={"total": value},
            following={"next": value},
        ),
        skewed.select("*", running_total, group_total, F.lead(value).over(window)),
    )


def test_sort_rows_assigns_consecutive_positions_across_partitions(skewed):
    sorted_df = sort_rows(skewed, ["key", "id"], position="position")
    numbered_rows = sorted_df.select("position", F.spark_partition_id()).collect()
    assert [position for position, _ in numbered_rows] == list(range(1, 601))
    assert (
        max(Counter(partition_id for _, partition_id in numbered_rows).values()) < 200
    )


def test_attach_total_splits_skewed_group_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    mostly_null_key = F.when(F.col("id") % 3 == 0, F.col("id"))
    df = session.range(0, 60_000, numPartitions=24).withColumn("key", mostly_null_key)
    totals = (
        attach_total(df, "id", ["key"])
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert max(Counter(totals["task"].to_pylist()).values()) < 10_000
    null_key_total = sum(n for n in range(60_000) if n % 3)
    assert totals.sort_by("id")["total"].to_pylist() == [
        null_key_total if n % 3 else n for n in range(60_000)
    ]


def collect_label_groups(labelled_items):
    """Group items by label and return the groups as a set of frozensets."""
    groups = {}
    for item, label in labelled_items:
        groups.setdefault(label, set()).add(item)
    return set(map(frozenset, groups.values()))


def find_connected_components(nodes, edges):
    """Compute connected components by merging node sets one edge at a time."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def test_connected_components_handles_chain_star_and_random_edges(frame):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1200)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(120)]
    actual = connected_components(
        frame([*edges, *edges[:9], (5000, 5000)], "a long, b long")
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(actual) == len(nodes)
    assert collect_label_groups(actual) == find_connected_components(nodes, edges)


def haversine_km(point1, point2):
    (lat1, lon1), (lat2, lon2) = map(math.radians, point1), map(math.radians, point2)
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    haversine = math.sin((lat1 - lat2) / 2) ** 2 + lon_term
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(haversine, 1)))


@pytest.mark.parametrize("max_comparisons", [1, 1024])
def test_proximity_clusters_match_brute_force(frame, max_comparisons):
    rng = random.Random(3)

    def generate_points(lat, lon, spread, count):
        return [
            (
                lat - rng.random() * spread,
                (lon + rng.random() * spread + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    points = generate_points(0, 179.8, 0.5, 150) + [
        (90 - rng.random() / 5, rng.uniform(-180, 180)) for _ in range(40)
    ]
    # A line of dense clusters, with gaps just below and just above the 5 km threshold.
    for index in range(12):
        points += generate_points(30 + 0.0516 * index + 0.0002 * index**2, 30, 0.01, 25)
    points += [(-45.0, 10.0)] * 30

    points_df = frame(
        [(index, *point) for index, point in enumerate(points)],
        "id int, lat double, long double",
    )
    actual = (
        proximity_clusters(points_df, 5, max_comparisons)
        .select("id", "cluster")
        .collect()
    )
    edges = [
        (a, b)
        for a, b in combinations(range(len(points)), 2)
        if haversine_km(points[a], points[b]) <= 5
    ]
    assert len(actual) == len(points)
    assert collect_label_groups(actual) == find_connected_components(
        range(len(points)), edges
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def test_nearest_spelling_matches_brute_force(frame):
    words = [
        "".join(chars)
        for length in range(5)
        for chars in product("aAé\N{ROCKET} ", repeat=length)
    ]
    reference_names = [*random.Random(4).sample(words, 25), "b" * 400 + "end"]
    names = [
        *words,
        "b" * 400 + "and",
        "b" * 400 + "ant",
        "b" * 400 + "ends",
        "b" * 400 + "ended",
    ]

    def find_closest_match(name):
        distance, best_match = min(
            (edit_distance(name.strip().lower(), candidate.strip().lower()), candidate)
            for candidate in reference_names
        )
        return (name, best_match, distance) if distance <= 1 else (name, None, None)

    actual = nearest_spelling(
        frame(list(zip(names)), "name string"),
        frame(list(zip(reference_names)), "name string"),
        "name",
    )
    assert_rows_equal(actual, map(find_closest_match, names))


def test_heavy_hitter_error_bounds_hold_when_sketch_capacity_is_exceeded(frame):
    rng = random.Random(5)
    rows = [
        (f"k{int(rng.paretovariate(0.5))}", rng.randint(1, 9)) for _ in range(45_000)
    ]
    exact_totals = Counter()
    for key, weight in rows:
        exact_totals[key] += weight
    bounds = dict(
        estimate_heavy_hitters(
            frame(rows, "key string, n long").repartition(2), ["key"], "n", 20
        ).collect()
    )
    assert len(bounds) <= 2 * 20 + 1 < len(exact_totals)
    assert sum(bounds.values()) == exact_totals.total()
    assert all(
        0 <= weight - bounds.get(key, 0) <= exact_totals.total() / 20
        for key, weight in exact_totals.items()
    )


def run_stratified_sample(df, size, **options):
    stratum_counts = df.groupBy("stratum").count()
    return stratified_sample(
        df, stratum_counts, ["stratum"], F.col("id"), size, **options
    ).drop("id")


def test_duplicate_rows_have_equal_sampling_probability(spark):
    # In each stratum, half of the rows are duplicates of one row and the other half are unique.
    sample = run_stratified_sample(
        spark.range(200 * 80).selectExpr(
            "id", "id div 80 AS stratum", "greatest(id % 80 - 39, 0) AS row"
        ),
        10,
    )
    sample = sample.collect()
    assert Counter((row.stratum, row.weight) for row in sample) == {
        (stratum, 8.0): 10 for stratum in range(200)
    }
    assert sum(row.row == 0 for row in sample) == pytest.approx(1000, abs=80)
    assert max(Counter(row for row in sample if row.row != 0).values()) == 1


def test_sampling_keeps_small_strata_and_filters_large_strata_before_shuffle(
    foreign_spark, monkeypatch
):
    def count_and_join(candidates_df, *args):
        shuffled_row_counts.append(candidates_df.count())
        return joins.inner_enrich(candidates_df, *args)

    shuffled_row_counts = []
    monkeypatch.setattr(sampling, "inner_enrich", count_and_join)
    df = foreign_spark.range(-3, 10**7).selectExpr(
        "id", "if(id < 0, NULL, 1) AS stratum", "if(id = -1, NULL, 'a') AS row"
    )
    expected = [
        (None, "a", 1.0),
        (None, "a", 1.0),
        (None, None, 1.0),
        *[(1, "a", 2_000.0)] * 5_000,
    ]
    assert_rows_equal(run_stratified_sample(df, 5_000), expected)
    assert sum(shuffled_row_counts) < 6_000


def test_sample_is_independent_of_margin_and_listed_group_limit(spark, monkeypatch):
    df = spark.range(5_000).selectExpr("id", "int(sqrt(id)) AS stratum", "id AS row")
    expected = run_stratified_sample(df, 4).collect()
    monkeypatch.setattr(sampling, "_LISTED_GROUPS", 20)
    assert_rows_equal(run_stratified_sample(df, 4, margin=0), expected)


def test_detect_hot_keys_flags_only_skewed_keys(foreign_spark):
    df = foreign_spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert_rows_equal(df.filter(joins.detect_hot_keys(df, "key")).distinct(), [(-1,)])
