"""Filter out text whose compression ratio is too high or too low for prose.

Each document is checked against the ``compression_bands`` for its length, both whole and in fixed-size chunks.
Chunk checks catch low-quality sections that the rest of the text would average out. Documents are evaluated in one
pass without a shuffle.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from flowlens.llm.compression_bands import (
    PROSE_BANDS,
    Band,
    Compressor,
    get_band_for_size,
    calibrate,
    split_into_chunks,
)
from flowlens.llm.corpus import doc_id, sanitized_text
from flowlens.llm.tasks import ship_package

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 3
_ASSESSMENT_TYPE = pa.struct(
    {
        **dict.fromkeys(
            ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
            pa.int64(),
        ),
        **dict.fromkeys(("base_failed", "kept"), pa.bool_()),
        "reason": pa.string(),
        **dict.fromkeys(
            ("ratio", "repetitive_share", "incompressible_share"), pa.float64()
        ),
    }
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet. All bounds are inclusive.

    ``max_repeat_percent`` limits the percentage of words in repeated trigrams. ``bands`` apply to the whole text.
    ``max_outlier_share`` limits the fraction of bytes in chunks of ``chunk_bytes`` that fall outside ``chunk_bands``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Sequence[Band] = PROSE_BANDS
    chunk_bands: Sequence[Band] = PROSE_BANDS
    chunk_bytes: int = 1_024
    max_outlier_share: float = 0.3

    @classmethod
    def calibrated(cls, documents: DataFrame) -> "QualityRules":
        """Return the default rules with calibrated document and chunk bands. Requires a full scan of ``documents``."""
        bands, chunk_bands = calibrate(documents, cls.chunk_bytes)
        return cls(bands=bands, chunk_bands=chunk_bands)


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and pass/fail result. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and ``#*$%&|<>`` characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in a trigram that occurs more than once.
    - ``base_failed``: whether there are too few words or too many repeated ones. True for null and empty texts.
    - ``ratio``: compression ratio, or 1 for a null or empty text.
    - ``repetitive_share``, ``incompressible_share``: fraction of bytes in each type of outlier chunk.
    - ``kept``, ``reason``: whether the row passes and, if not, the first rejection reason.
    """
    ship_package(documents.sparkSession)
    return documents.select(doc_id(), _assessment_column(rules).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, unchanged."""
    ship_package(documents.sparkSession)
    return documents.where(_assessment_column(rules)["kept"])


def _assessment_column(rules: QualityRules) -> Column:
    @F.arrow_udf(from_arrow_type(_ASSESSMENT_TYPE))
    def assess(texts: pa.Array) -> pa.Array:
        compressor = Compressor()
        return pa.array(
            [_assess_text(text.as_py(), rules, compressor) for text in texts],
            _ASSESSMENT_TYPE,
        )

    return assess(sanitized_text().cast("binary"))


def _assess_text(text: bytes, rules: QualityRules, compressor: Compressor) -> dict:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_repeat_words = _count_repeat_words(words)
    ratio = compressor.ratio(text)
    outlier_bytes = Counter()
    for chunk in split_into_chunks(text, rules.chunk_bytes):
        if violation := get_band_for_size(rules.chunk_bands, len(chunk)).fault(
            compressor.ratio(chunk)
        ):
            outlier_bytes[violation] += len(chunk)

    word_violation = _check_word_rules(len(words), n_repeat_words, rules)
    reason = word_violation or get_band_for_size(rules.bands, len(text)).fault(ratio)
    if reason is None and outlier_bytes.total() > rules.max_outlier_share * len(text):
        reason = f"partly_{max(outlier_bytes, key=outlier_bytes.get)}"
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": word_violation is not None,
        "kept": reason is None,
        "reason": reason,
        "ratio": ratio,
        "repetitive_share": outlier_bytes["repetitive"] / max(len(text), 1),
        "incompressible_share": outlier_bytes["incompressible"] / max(len(text), 1),
    }


def _check_word_rules(
    n_words: int, n_repeat_words: int, rules: QualityRules
) -> str | None:
    if n_words < rules.min_words:
        return "too_short"
    return (
        "repeated_words"
        if 100 * n_repeat_words > rules.max_repeat_percent * n_words
        else None
    )


def _count_repeat_words(words: list[bytes]) -> int:
    """Count the words covered by repeated trigrams, sorting the trigrams by word id to make duplicates adjacent."""
    if len(words) <= _WINDOW_WORDS:
        return 0
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.int32, len(words))
    windows = np.lib.stride_tricks.sliding_window_view(word_ids, _WINDOW_WORDS).T
    order = np.lexsort(windows)
    duplicate_idx = np.flatnonzero(~np.diff(windows.take(order, axis=1)).any(axis=0))
    covered = np.zeros(len(words), bool)
    for offset in range(_WINDOW_WORDS):
        covered[order[duplicate_idx] + offset] = covered[
            order[duplicate_idx + 1] + offset
        ] = True
    return int(covered.sum())
