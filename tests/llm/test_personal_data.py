"""Tests for PII seed detection and pattern bootstrapping. All names, addresses and numbers are fictional."""

import random

from flowlens.llm import jobs
from flowlens.llm.mentions import find_mentions
from flowlens.llm.personal_data import find_personal_data, learn_patterns
from tests.llm import brute_force
from tests.llm.samples import DOCUMENT_SCHEMA, read_pairs, write_corpus
from tests.support import assert_rows_equal


def assert_seeds_match_brute_force(spark, data_dir: str) -> None:
    rows = jobs.personal_data_scan(spark, data_dir).collect()
    expected = [
        (doc_id, *brute_force.summarize_spans(text, brute_force.PERSONAL_DATA_PATTERNS))
        for doc_id, text in read_pairs(data_dir)
    ]
    assert_rows_equal([row[:-1] for row in rows], [row[:-1] for row in expected])
    spans_by_checksum = {
        checksum: set(spans.split(",")) - {""} for *_, checksum, spans in expected
    }
    assert all(
        spans_by_checksum[row.base_sha256] <= set(row.spans.split(",")) for row in rows
    )


def collect_pattern_matches(frame, texts: list[str], **options) -> set[tuple[str, str]]:
    rows = find_personal_data(
        frame(enumerate(texts), DOCUMENT_SCHEMA), **options
    ).collect()
    return {
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in rows
        for span in row.spans
        if span.pattern
    }


def test_personal_data_job_seeds_match_brute_force(corpus, without_python_workers):
    assert_seeds_match_brute_force(*corpus)


def test_guarded_regexes_match_reference_regexes_on_random_text(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"@@..--++  ()a%_é🙂\n07",
        "1.2",
        "255.",
        "256",
        "x@y.z",
        "4111 1111",
        "11111111",
        "+49 30",
        "99999999999.",
    ]
    documents = [
        (doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(3_000)
    ]
    assert_seeds_match_brute_force(spark, write_corpus(tmp_path, documents))


def test_long_repetitions_avoid_stack_overflow_and_quadratic_time(frame):
    repetitions = [
        fragment * 300_000
        for fragment in ("a", "1", "1 ", "1-", "a.", "a..", "(", "f:")
    ]
    text = " ; ".join([*repetitions, "+1" + " " * 300_000, "x@" + "a." * 300_000 + "b"])
    spans = (
        find_personal_data(frame([(1, text)], DOCUMENT_SCHEMA), iterations=1)
        .first()
        .spans
    )
    assert [span[:3] for span in spans] == [("email", text.index("x@"), len(text))]


def test_find_mentions_extracts_context_patterns_and_skips_candidates_inside_seeds(
    frame,
):
    mentions_df = find_mentions(
        frame(
            [(1, "🙂 Tel: +1 (017) 555-0100, evenings\nuser_42x 12345 plain")],
            DOCUMENT_SCHEMA,
        )
    )
    assert_rows_equal(
        mentions_df.select("start", "end", "seed_kind", "patterns"),
        [(7, 24, "phone", ["tel : <>", "<> , evenings"]), (35, 43, None, [])],
    )


# Synthetic test data using number ranges and domains reserved for fictional use.
PHONE_NUMBER_TEXTS = [
    *(f"Call me on +44 20 7946 0{number:03}" for number in range(20)),
    *(f"call me on 020 7946 09{number}" for number in range(10, 16)),
    *(f"Our fax is +44 20 7946 01{number}" for number in range(10, 16)),
    *(f"Our fax is 020 7946 09{number}" for number in range(10, 16)),
    "Our fax is (0113) 496-0001",
    *(f"Write to user{number}@example.org" for number in range(6)),
    "Write to j_doe@localhost",
    "Write to somebody",
    *(f"Order number {number}00417" for number in range(1, 30)),
    *(f"Order number +44 20 7946 02{number}" for number in range(10, 14)),
]


def test_patterns_are_scored_by_fraction_of_known_identifiers(frame):
    patterns = learn_patterns(
        find_mentions(frame(enumerate(PHONE_NUMBER_TEXTS), DOCUMENT_SCHEMA)),
        iterations=1,
    )
    phone_stats = ("phone", 20, round(20 / 27, 6))
    email_stats = ("email", 6, 6 / 8)
    assert_rows_equal(
        patterns,
        [
            ("me on <>", *phone_stats),
            ("on <> ¶", *phone_stats),
            ("write to <>", *email_stats),
            ("to <> ¶", *email_stats),
        ],
    )


def test_discovered_identifiers_bootstrap_patterns_in_next_iteration(spread_frame):
    first_iteration_matches = {
        ("email", "j_doe@localhost"),
        *(("phone", f"020 7946 09{number}") for number in range(10, 16)),
    }
    assert (
        collect_pattern_matches(spread_frame, PHONE_NUMBER_TEXTS, iterations=1)
        == first_iteration_matches
    )
    assert collect_pattern_matches(
        spread_frame, PHONE_NUMBER_TEXTS
    ) == first_iteration_matches | {("phone", "(0113) 496-0001")}


def test_duplicate_documents_do_not_produce_a_pattern(frame):
    assert (
        collect_pattern_matches(
            frame, ["Call me on +44 20 7946 0000"] * 200 + ["Call me on 1234567"]
        )
        == set()
    )
