"""Tests for word statistics and compression bands. All low-quality text is synthetic."""

import base64
import random
from pydoc_data.topics import topics

import pytest

from flowlens.llm import jobs
from flowlens.llm.compression_bands import (
    PROSE_BANDS,
    Band,
    get_band_for_size,
    calibrate_bands,
)
from flowlens.llm.quality_rules import QualityRules, assess_quality, filter_quality
from tests.llm import brute_force
from tests.llm.samples import DOCUMENT_SCHEMA, prose, read_pairs
from tests.support import assert_rows_equal


def collect_rejection_reasons(
    frame, texts: list[str], rules: QualityRules = QualityRules()
) -> list[str | None]:
    rows = (
        assess_quality(frame(enumerate(texts), DOCUMENT_SCHEMA), rules)
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.kept == (row.reason is None) for row in rows)
    return [row.reason for row in rows]


def plain(size: int, seed: int) -> str:
    return prose(size // 4, seed)[:size]


def spam(size: int, seed: int) -> str:
    """Generate synthetic prose with symbol padding light enough to pass the default bands."""
    return plain(size, seed).replace(" ", "#### ")[:size]


def test_word_statistics_match_brute_force(corpus):
    rows = jobs.quality_rules(*corpus).collect()
    expected = [
        (doc_id, *brute_force.compute_word_statistics(text))
        for doc_id, text in read_pairs(corpus[1])
    ]
    assert_rows_equal([row[:7] for row in rows], expected)
    assert not any(row.kept and row.base_failed for row in rows)


def test_word_thresholds_are_inclusive(frame):
    words = prose(400, 1).replace(".", "").lower().split()
    words = list(dict.fromkeys(words))
    word_lists = [
        words[:49],
        words[:50],
        words[:75] + words[:25],
        words[:74] + words[:25],
    ]
    assert collect_rejection_reasons(frame, list(map(" ".join, word_lists))) == [
        "too_short",
        None,
        None,
        "repeated_words",
    ]


def test_bands_reject_low_quality_text_that_passes_word_thresholds(frame):
    template = " ".join(
        f"https://shop.example.org/catalogue/items?page={page}" for page in range(150)
    )
    encoded = base64.encodebytes(random.Random(0).randbytes(6_000)).decode()
    text = prose(2_500, 1)
    texts = [
        template,
        encoded,
        f"{text} {template}",
        f"{text} {encoded}",
        f"{text} {encoded[:1_500]}",
    ]
    assert collect_rejection_reasons(frame, texts) == [
        "repetitive",
        "incompressible",
        "partly_repetitive",
        "partly_incompressible",
        None,
    ]


def test_compression_thresholds_depend_on_text_length(frame):
    rules = QualityRules(bands=[Band(0, 0.0, 2.0), Band(2_000, 0.0, 0.1)])
    assert collect_rejection_reasons(
        frame, [prose(900, 1)[:1_999], prose(900, 1)[:2_000]], rules
    ) == [None, "incompressible"]


def test_prose_of_any_length_passes(frame):
    human_texts = [
        topics[name]
        for name in ("objects", "exceptions", "naming", "truth", "global", "import")
    ]
    synthetic_texts = [
        prose(n_words, n_words) for n_words in (50, 100, 300, 1_000, 5_000, 30_000)
    ]
    assert set(collect_rejection_reasons(frame, [*human_texts, *synthetic_texts])) == {
        None
    }


def test_calibrated_bands_keep_high_quality_and_reject_more_low_quality_documents(
    spark, medium_dir
):
    labels = dict(read_pairs(medium_dir, "labels"))
    rows = [
        row
        for row in jobs.quality_rules(spark, medium_dir).collect()
        if not row.base_failed
    ]
    assert all(row.kept for row in rows if labels.get(row.doc_id) == 1)
    low_quality_kept_flags = [row.kept for row in rows if labels.get(row.doc_id) == 0]
    assert sum(low_quality_kept_flags) < 0.7 * len(low_quality_kept_flags)


def test_calibration_requires_enough_distinct_texts_and_ignores_duplicates_and_noise(
    frame,
):
    texts = [prose(900, seed)[:3_000] for seed in range(30)]
    bands = calibrate_bands(frame(enumerate(texts), DOCUMENT_SCHEMA))
    padded_text = prose(900, 99).replace(" ", "#### ")[:3_000]
    assert collect_rejection_reasons(frame, [padded_text]) == [None]
    assert collect_rejection_reasons(
        frame, [padded_text, *texts], QualityRules(bands=bands)
    ) == ["repetitive", *[None] * 30]

    noise = [
        *[texts[0]] * 100,
        *(f"{number:03} " * 750 for number in range(100)),
        None,
        "",
    ]
    assert calibrate_bands(frame(enumerate(texts + noise), DOCUMENT_SCHEMA)) == bands
    fallback_bands = calibrate_bands(
        frame(enumerate(texts[:29] + noise), DOCUMENT_SCHEMA)
    )
    assert all(
        band[1:] == get_band_for_size(PROSE_BANDS, band.from_bytes)[1:]
        for band in fallback_bands
    )


@pytest.mark.parametrize(
    "sizes",
    [
        [3_000] * 40,
        [700, 1_500, 3_000, 6_000] * 30,
        [round(500 * 1.03**step) for step in range(120)],
    ],
    ids=["one common length", "several common lengths", "no common length"],
)
def test_calibrated_bands_reject_spam_and_keep_prose_at_rare_lengths(frame, sizes):
    rare_sizes = (600, 20_000, 45_000, 150_000)
    clean_texts = [plain(size, seed) for seed, size in enumerate([*sizes, *rare_sizes])]
    texts = [*(spam(size, size) for size in rare_sizes), *clean_texts]
    rules = QualityRules(
        bands=calibrate_bands(frame(enumerate(texts), DOCUMENT_SCHEMA))
    )
    assert collect_rejection_reasons(frame, texts, rules) == ["repetitive"] * len(
        rare_sizes
    ) + [None] * len(clean_texts)


@pytest.mark.parametrize("make_text", [spam, plain])
def test_calibration_counts_near_duplicates_once(frame, make_text):
    clean_texts = [plain(3_000, seed) for seed in range(40)]
    base_text = make_text(3_000, 99)
    near_duplicates = [f"{base_text} {number}" for number in range(1_000)]
    baseline_bands, bands_with_duplicates = (
        calibrate_bands(frame(enumerate(clean_texts + copies), DOCUMENT_SCHEMA))
        for copies in ([base_text], near_duplicates)
    )
    assert [band.lowest for band in bands_with_duplicates] == pytest.approx(
        [band.lowest for band in baseline_bands], abs=0.002
    )
    assert collect_rejection_reasons(
        frame,
        [spam(3_000, 99), *clean_texts],
        QualityRules(bands=bands_with_duplicates),
    ) == ["repetitive", *[None] * 40]
    assert calibrate_bands(
        frame(enumerate(clean_texts[:28] + near_duplicates), DOCUMENT_SCHEMA)
    ) == list(PROSE_BANDS)


def test_spam_dominated_length_bucket_does_not_loosen_thresholds(frame):
    sizes = (1_000, 1_500, 2_200, 3_000, 6_000)
    clean_texts = [plain(size, seed) for seed, size in enumerate(sizes * 30)]
    spam_texts = [
        spam(size, seed) for seed, size in enumerate([*[800] * 300, *sizes], 1_000)
    ]
    rules = QualityRules(
        bands=calibrate_bands(
            frame(enumerate(spam_texts + clean_texts), DOCUMENT_SCHEMA)
        )
    )
    assert collect_rejection_reasons(frame, spam_texts + clean_texts, rules) == [
        "repetitive"
    ] * len(spam_texts) + [None] * len(clean_texts)


def test_calibrated_chunk_check_detects_spam_missed_at_document_level(frame):
    clean_texts = [plain(3_000 + 100 * seed, seed) for seed in range(40)]
    mixed_text = topics["objects"][:1_024] + plain(1_024, 98) + spam(1_024, 99)
    rules = QualityRules.calibrated(
        frame(enumerate([mixed_text, spam(500_000, 97), *clean_texts]), DOCUMENT_SCHEMA)
    )
    assert collect_rejection_reasons(
        frame, [mixed_text], QualityRules(bands=rules.bands)
    ) == [None]
    assert collect_rejection_reasons(frame, [mixed_text, *clean_texts], rules) == [
        "partly_repetitive",
        *[None] * 40,
    ]


def test_filter_quality_returns_passing_rows_unchanged(frame):
    rows = [
        (None, prose(60, 1), False),
        (2, prose(60, 2), None),
        (2, prose(60, 2), None),
        (3, None, True),
    ]
    assert_rows_equal(
        filter_quality(frame(rows, f"{DOCUMENT_SCHEMA}, kept boolean")), rows[:3]
    )
