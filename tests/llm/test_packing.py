"""Tests for planning sequence packing from length counts and assigning pieces to sequences."""

import random
from collections import Counter
from functools import cache
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlens.llm import jobs
from flowlens.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from flowlens.llm.packing_plan import (
    Layout,
    best_fit_decreasing,
    fix_dominant_sets,
    plan_sequences,
)
from tests.llm import brute_force
from tests.llm.samples import DOCUMENT_SCHEMA, read_pairs
from tests.support import assert_rows_equal


@cache
def fewest_sequences(lengths: tuple[int, ...], capacity: int) -> int:
    if not lengths:
        return 0
    first, *rest = lengths
    return 1 + min(
        fewest_sequences(remaining, capacity)
        for count in range(len(rest) + 1)
        for remaining in set(combinations(rest, count))
        if first + sum(rest) - sum(remaining) <= capacity
    )


def best_fit_remaining_capacities(lengths: list[int], capacity: int) -> list[int]:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return sorted(remaining_capacities)


def count_packed_lengths(layouts: list[Layout]) -> Counter:
    return sum(
        (
            Counter({length: count * layout.sequences})
            for layout in layouts
            for length, count in layout.contents
        ),
        Counter(),
    )


def count_gapless_sequences(packed_rows: list, capacity: int) -> int:
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values(), default=0) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 30), max_size=9)
    | st.lists(st.integers(6, 17), min_size=5, max_size=9)
)
def test_fix_dominant_sets_preserves_optimal_sequence_count(lengths):
    fixed_layouts, remaining_counts = fix_dominant_sets(Counter(lengths), 30)
    assert count_packed_lengths(fixed_layouts) + Counter(remaining_counts) == Counter(
        lengths
    ) and all(layout.room >= 0 for layout in fixed_layouts)
    remaining_sequences = fewest_sequences(
        tuple(Counter(remaining_counts).elements()), 30
    )
    assert sum(
        layout.sequences for layout in fixed_layouts
    ) + remaining_sequences == fewest_sequences(tuple(sorted(lengths)), 30)


def test_fix_dominant_sets_handles_singles_pairs_and_triples():
    fixed_layouts, remaining_counts = fix_dominant_sets(
        {99: 2, 70: 3, 30: 3, 45: 1, 28: 1, 26: 1, 20: 7}, 100
    )
    assert fixed_layouts == [
        Layout(((99, 1),), 2, 1),
        Layout(((70, 1), (30, 1)), 3, 0),
        Layout(((45, 1), (28, 1), (26, 1)), 1, 1),
    ]
    assert remaining_counts == {20: 7}


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 15)))
def test_best_fit_on_counts_matches_per_piece_best_fit(counts):
    layouts = best_fit_decreasing(counts, 40)
    assert count_packed_lengths(layouts) == Counter(counts)
    remaining_capacities = [
        layout.room for layout in layouts for _ in range(layout.sequences)
    ]
    assert sorted(remaining_capacities) == best_fit_remaining_capacities(
        list(Counter(counts).elements()), 40
    )


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(0)
    counts = {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}
    layouts = plan_sequences(counts, 1024)
    assert count_packed_lengths(layouts) == counts and len(layouts) < 3 * 1024


def test_packing_job_packs_all_pieces_in_no_more_sequences_than_best_fit(corpus):
    packed_rows = jobs.sequence_packing(*corpus).collect()
    pieces = brute_force.pieces(read_pairs(corpus[1]))
    assert_rows_equal([row[:5] for row in packed_rows], pieces)
    assert count_gapless_sequences(packed_rows, 1024) <= len(
        best_fit_remaining_capacities([piece[3] for piece in pieces], 1024)
    )


def test_splits_only_oversized_documents_and_assembles_token_ids(frame, vocabulary):
    documents_df = frame([(1, "a b c"), (2, "a b c d"), (3, "x y")], DOCUMENT_SCHEMA)
    packed_df = pack_pieces(
        split_into_pieces(documents_df, vocabulary, 2, capacity=4), capacity=4
    )
    exact_fit_ids, oversized_ids, short_ids = (
        brute_force.encode_text(text, 2) for text in ("a b c", "a b c d", "x y")
    )
    expected = [
        (exact_fit_ids, [1], [4]),
        (oversized_ids[1:], [2], [4]),
        (short_ids + oversized_ids[:1], [3, 2], [3, 1]),
    ]
    assert_rows_equal(
        assemble_sequences(packed_df).drop("sequence_id"),
        [(brute_force.pack_token_ids(ids), *rest) for ids, *rest in expected],
    )


def test_packs_heavily_duplicated_pieces(spread_frame):
    pieces_df = spread_frame(
        [(1, 0, 3, "x")] * 3_000 + [(2, 0, 7, "x")] * 5,
        "doc_id long, piece int, length int, rank string",
    )
    packed_df = pack_pieces(pieces_df, capacity=10)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert count_gapless_sequences(packed_df.collect(), 10) == 5 + 999


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(frame, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(
            frame([(1, 0, length)], "doc_id long, piece int, length int"), capacity=10
        )
