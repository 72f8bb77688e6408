"""Tests for SimHash near-duplicate grouping and the anchor-based Hamming distance join."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from flowlens.llm import anchors, jobs
from flowlens.llm.link_forest import sparsify_edges
from flowlens.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm import brute_force
from tests.llm.samples import DOCUMENT_SCHEMA, prose, read_pairs
from tests.support import assert_rows_equal


def signed(word: int) -> int:
    return word - 2**64 * (word >= 2**63)


def expected_rows(documents: list[tuple]) -> list[tuple]:
    return [
        (doc_id, fingerprint, min((row[0] for row in group), key=brute_force.seniority))
        for group in brute_force.group_by_simhash(documents)
        for doc_id, _, fingerprint in group
    ]


def test_simhash_job_matches_brute_force(corpus):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected_rows(read_pairs(corpus[1]))
    ]
    assert_rows_equal(jobs.simhash_groups(*corpus), expected)


def test_explodes_to_exactly_the_anchors_in_radius_and_home_anchor_is_within_one_bit(
    frame,
):
    word = 0xDEADBEEF12345678
    neighbors = [
        word ^ sum(1 << bit for bit in bits)
        for count in range(4)
        for bits in combinations(range(64), count)
    ]
    hamming_ball_df = frame(
        [(signed(neighbor),) for neighbor in neighbors], "fingerprint long"
    )
    fingerprint_col = F.col("fingerprint")
    anchors_df = anchors.explode_anchors(
        frame([(signed(word),)], "fingerprint long"), 3
    ).select("anchor")
    assert_rows_equal(
        anchors_df, hamming_ball_df.filter(anchors.syndrome(fingerprint_col) == 0)
    )
    home_anchors_df = hamming_ball_df.withColumn("home", anchors.home(fingerprint_col))
    assert home_anchors_df.agg(
        F.max(anchors.syndrome(F.col("home"))),
        F.expr("max(bit_count(home ^ fingerprint))"),
    ).first() == (0, 1)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_each_pair_within_hamming_distance_once(spread_frame, distance):
    rng = random.Random(distance)
    centers = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))]
    flippable_bits = [[0, 63, *rng.sample(range(1, 63), 6)] for _ in centers]
    fingerprints = {
        center ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
        for center, bits in zip(centers, flippable_bits)
        for _ in range(25)
    }
    pairs_df = anchors.find_hamming_pairs(
        spread_frame(
            [(signed(fingerprint),) for fingerprint in fingerprints], "fingerprint long"
        ),
        distance,
    )
    expected = [
        sorted(map(signed, pair))
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]
    assert_rows_equal(map(sorted, pairs_df.collect()), expected)


def test_sliding_window_texts_are_grouped_transitively(spread_frame):
    words = prose(2_400, 1).split()
    documents = [
        (offset, " ".join(words[offset : offset + 2_000])) for offset in range(120)
    ]
    expected = [
        (doc_id, signed(fingerprint), group_id)
        for doc_id, fingerprint, group_id in expected_rows(documents)
    ]
    assert any(
        (a[1] ^ b[1]).bit_count() > 4 and a[2] == b[2]
        for a, b in combinations(expected, 2)
    )
    assert_rows_equal(
        near_duplicate_groups(spread_frame(documents, DOCUMENT_SCHEMA)), expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(frame):
    text_a, text_b = prose(100, 1), prose(100, 2)
    rows = [
        (None, text_a),
        (4, text_a.upper()),
        (3, text_a),
        (3, text_a),
        (None, text_b),
        (None, text_b),
        (6, ""),
        (5, None),
    ]
    documents_df = frame(rows, DOCUMENT_SCHEMA).withColumn(
        "leader", F.create_map(F.lit(1), F.lit(2))
    )
    assert_rows_equal(
        drop_near_duplicates(documents_df),
        [(3, text_a, {1: 2}), (None, text_b, {1: 2}), (5, None, {1: 2})],
    )


def test_drop_near_duplicates_shuffles_texts_once(foreign_spark, odd_corpus):
    deduped_df = drop_near_duplicates(
        foreign_spark.read.parquet(f"{odd_corpus}/documents.parquet"), max_distance=0
    )
    post_join_plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("SortMergeJoin")[0]
    )
    assert "Aggregate" in post_join_plan and "Exchange" not in post_join_plan


@pytest.mark.parametrize("links_per_task", [20, 70, 1_000])
def test_sparsify_edges_preserves_connected_components(frame, links_per_task):
    def find_connected_components(pairs: list[tuple]) -> set[frozenset]:
        components = set()
        for pair in map(frozenset, pairs):
            overlapping = {component for component in components if component & pair}
            components = components - overlapping | {pair.union(*overlapping)}
        return components

    rng = random.Random(0)
    edges = [tuple(rng.sample(range(-250, 250), 2)) for _ in range(300)]
    assert find_connected_components(
        sparsify_edges(frame(edges, "a long, b long"), links_per_task).collect()
    ) == find_connected_components(edges)


def test_sparsify_edges_reduces_dense_clusters_across_multiple_partitions(frame):
    rng = random.Random(0)
    centers = [rng.getrandbits(64) for _ in range(40)]
    clusters = [
        [signed(center ^ 1 << bit) for bit in rng.sample(range(64), 20)]
        for center in centers
    ]
    edges = [pair for cluster in clusters for pair in combinations(cluster, 2)]
    rng.shuffle(edges)
    sparse_edges_df = sparsify_edges(frame(edges, "a long, b long")).filter("a != b")
    edges_per_partition = [
        count
        for _, count in sparse_edges_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert max(edges_per_partition) < sum(edges_per_partition) / 3
    assert sum(edges_per_partition) < len(edges) / 5
