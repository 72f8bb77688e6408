"""Tests for the positional index and benchmark decontamination."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlens.llm import jobs
from flowlens.llm.decontamination import drop_contaminated, measure_contamination
from flowlens.llm.positional_index import PositionalIndex
from flowlens.llm.postings import Phrases, PostingLists, build_postings, split_words
from tests.llm import brute_force
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_BENCHMARK,
    EDGE_CASE_DOCUMENTS,
    BENCHMARK_PASSAGE,
    prose,
    read_pairs,
)
from tests.support import assert_rows_equal

BENCHMARK_SCHEMA = "item_id long, text string"
SHORT_TEXT_STRATEGY = st.lists(st.sampled_from("abc"), max_size=14).map(" ".join)


def test_contamination_job_matches_brute_force(corpus):
    expected = brute_force.compute_contamination(
        read_pairs(corpus[1]), read_pairs(corpus[1], "benchmark")
    )
    assert_rows_equal(jobs.benchmark_contamination(*corpus), expected)


@settings(deadline=None, database=None)
@given(st.lists(st.text(st.characters(codec="utf-8") | st.sampled_from("aZ_ 0\x7f"))))
def test_split_words_matches_reference_tokenizer(texts):
    words, offsets = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert [
        words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ] == [brute_force.tokenize_for_index(text) for text in texts]


@settings(max_examples=300, deadline=None, database=None)
@given(
    SHORT_TEXT_STRATEGY,
    st.lists(SHORT_TEXT_STRATEGY, max_size=3),
    st.integers(1, 4),
    st.integers(0, 2),
)
def test_postings_intersection_finds_all_phrase_and_proximity_matches(
    text, items, window_size, slop
):
    phrases = Phrases.of(
        pa.array(items, pa.string()), pa.array(items, pa.string()), window_size
    )
    words, _ = split_words(pa.array([text]))
    term_ids = pc.index_in(words.dictionary, phrases.terms)
    postings = PostingLists(
        term_ids.drop_null().to_numpy(),
        build_postings(words).filter(term_ids.is_valid()),
        len(phrases.terms),
    )
    actual = [
        tuple(row)
        for batch in postings.occurrences(phrases.windows, slop)
        for row in np.column_stack(batch).tolist()
    ]

    shortest_match_ends, tokens = {}, text.split()
    for window_id, window in enumerate(phrases.windows):
        terms = phrases.terms.take(window[window >= 0]).to_pylist()
        for positions in combinations(range(len(tokens)), len(terms)):
            if [tokens[pos] for pos in positions] == terms and positions[
                -1
            ] - positions[0] < len(terms) + slop:
                shortest_match_ends.setdefault(
                    (window_id, positions[0]), positions[-1] + 1
                )
    assert sorted(actual) == sorted(
        (*match, end) for match, end in shortest_match_ends.items()
    )


def test_search_finds_exact_and_slop_matches_within_document_boundaries(frame):
    texts = [
        "So: red, GREEN blue black.",
        "red green or blue",
        "blue green red",
        "ends in red green",
        "blue begins",
    ]
    index = PositionalIndex.build(frame(enumerate(texts), DOCUMENT_SCHEMA).coalesce(1))
    benchmark_df = frame([(5, "red green blue black")], BENCHMARK_SCHEMA)
    columns = "doc_id", "item_id", "start", "end"
    assert_rows_equal(
        index.search(benchmark_df, window=3).select(*columns), [(0, "5", 1, 5)]
    )
    assert_rows_equal(
        index.search(benchmark_df, window=3, slop=1).select(*columns),
        [(0, "5", 1, 5), (1, "5", 0, 4)],
    )


def test_matches_are_independent_of_segment_and_block_size(frame):
    documents_df = frame(EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA)
    benchmark_df = frame(EDGE_CASE_BENCHMARK, BENCHMARK_SCHEMA)

    def collect_matched_positions(matches_df):
        return {
            (row.doc_id, row.item_id, pos)
            for row in matches_df.collect()
            for pos in range(row.start, row.end)
        }

    expected = collect_matched_positions(
        PositionalIndex.build(documents_df).search(benchmark_df)
    )
    assert expected == collect_matched_positions(
        PositionalIndex.build(documents_df, segment_bytes=200).search(
            benchmark_df, block_bytes=120
        )
    )
    assert len(expected) > 100


def test_five_percent_contamination_threshold_is_inclusive(frame):
    documents_df = frame(
        [
            (1, f"{BENCHMARK_PASSAGE} {prose(570, 1)}"),
            (2, f"{BENCHMARK_PASSAGE} {prose(571, 1)}"),
            (3, None),
        ],
        DOCUMENT_SCHEMA,
    )
    benchmark_df = frame(
        [(10, BENCHMARK_PASSAGE), (9, BENCHMARK_PASSAGE)], BENCHMARK_SCHEMA
    )
    contamination_df = measure_contamination(
        PositionalIndex.build(documents_df), benchmark_df
    ).drop("text_hash")
    assert_rows_equal(
        contamination_df,
        [
            (1, 600, 30, ["10", "9"], True),
            (2, 601, 30, ["10", "9"], False),
            (3, 0, 0, [], False),
        ],
    )
    assert_rows_equal(
        drop_contaminated(documents_df, benchmark_df), documents_df.filter("doc_id > 1")
    )
    assert_rows_equal(
        drop_contaminated(documents_df, benchmark_df.limit(0)), documents_df
    )
