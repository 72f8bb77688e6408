"""Expected zstandard compression ratios for prose, by text length.

Repeated words, lines and templates compress far better than natural language, and encoded or random data far worse.
The default bands are wide enough for any language. Calibration raises their lower bounds to flag outliers in a
specific corpus, which also catches text padded with separators or symbols.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from flowlens.llm.corpus import sanitized_text
from flowlens.llm.tasks import Batches, map_batches


class Band(NamedTuple):
    """Accepted range of compression ratios (compressed / original size) for texts of at least ``from_bytes``."""

    from_bytes: int
    lowest: float
    highest: float

    def fault(self, ratio: float) -> str | None:
        """Return the rejection reason if ``ratio`` is outside the band, otherwise ``None``."""
        return (
            "repetitive"
            if ratio < self.lowest
            else "incompressible" if ratio > self.highest else None
        )


# Base64 stays above 0.75 at any length. Ratios are not meaningful below 128 bytes.
PROSE_BANDS = (
    Band(0, 0.0, math.inf),
    Band(128, 0.35, 1.10),
    Band(256, 0.32, 0.95),
    Band(512, 0.28, 0.85),
    Band(1_024, 0.24, 0.75),
    Band(4_096, 0.19, 0.71),
    Band(16_384, 0.15, 0.68),
    Band(65_536, 0.12, 0.66),
)

_LEVEL = 3
# Calibration uses four size buckets per doubling in length, starting at 128 bytes, and bins ratios in steps of 0.001.
_SIZE_BUCKET_STARTS = np.ceil(2 ** np.arange(7, 31, 0.25)).astype(np.int64).tolist()
_BUCKET_MIDPOINT_FACTOR = 2**0.125
_RATIO_STEPS = 1_000
# The compression ratio of prose is roughly proportional to 1 + _PRIOR_SLOPE / sqrt(bytes).
_PRIOR_SLOPE = 12
_NEIGHBOURS = 5
# Uncertainty grows when extrapolating beyond the fitted lengths, especially for short texts, which vary more.
_TOLERANCE_PER_HALVING = 0.04
_TOLERANCE_PER_DOUBLING = 0.01
# Converts median absolute deviation (MAD) to standard deviation, assuming a normal distribution.
_MAD_SCALE = 1.4826
# Each MinHash key combines four hashes to avoid matching texts that only share a line.
_SHINGLE_WORDS = 3
_NUM_MINHASH_KEYS = 4
_HASH_POINTS = np.linspace(0, 2.0**64, 4 * _NUM_MINHASH_KEYS, endpoint=False).astype(
    np.uint64
)
# Histogram weight per document. Integer weights keep sums independent of aggregation order.
_DOCUMENT_WEIGHT = 2**20
_WHOLE, _CHUNK = range(2)
_HISTOGRAM_BIN_TYPE = pa.struct(
    dict.fromkeys(("kind", "from_bytes", "step", "weight"), pa.int64())
)
_MEASUREMENT_SCHEMA = pa.schema(
    {
        "text_hash": pa.int64(),
        "keys": pa.list_(pa.int64()),
        "cells": pa.list_(_HISTOGRAM_BIN_TYPE),
    }
)


class Compressor:
    """Measures compression ratios. Use one instance per thread."""

    def __init__(self) -> None:
        self._compress = zstandard.ZstdCompressor(_LEVEL).compress

    def ratio(self, data: bytes) -> float:
        """Return compressed size divided by original size, or 1 for empty input."""
        return len(self._compress(data)) / len(data) if data else 1.0


def get_band_for_size(bands: Sequence[Band], size: int) -> Band:
    """Return the band for a text of ``size`` bytes. ``bands`` must be sorted by ``from_bytes``, starting at 0."""
    return bands[bisect_right(bands, size, key=attrgetter("from_bytes")) - 1]


def calibrate_bands(
    documents: DataFrame,
    deviations: float = 4.0,
    min_margin: float = 0.07,
    min_texts: int = 30,
) -> list[Band]:
    """Return the document-level bands from ``calibrate``, without measuring chunks."""
    return calibrate(documents, None, deviations, min_margin, min_texts)[0]


def calibrate(
    documents: DataFrame,
    chunk_bytes: int | None,
    deviations: float = 4.0,
    min_margin: float = 0.07,
    min_texts: int = 30,
) -> tuple[list[Band], list[Band]]:
    """Tighten the lower bounds of ``PROSE_BANDS`` to fit ``documents``, returning document and chunk bands.

    The lower bound is ``deviations`` robust standard deviations below the median ratio, with a relative margin of at
    least ``min_margin``. Median and deviation are fitted as curves over length, so sparse lengths also get a bound.
    Only texts within the default bands are used, and exact or near duplicates count once. Fitting requires
    ``min_texts`` such texts in total. A document's chunks share its weight, so a huge one cannot dominate the fit.
    """
    texts_df = documents.select(
        F.xxhash64("text").alias("text_hash"),
        sanitized_text().cast("binary").alias("text"),
    )
    metrics_df = map_batches(
        texts_df,
        partial(_measure_batches, chunk_bytes=chunk_bytes),
        from_arrow_schema(_MEASUREMENT_SCHEMA),
    )
    bins_df = _deduplicate_by_minhash(metrics_df).select(F.inline("cells"))
    # Collects at most one row per kind, size bucket and ratio step.
    histogram = np.array(
        bins_df.groupBy("kind", "from_bytes", "step").sum("weight").collect(), np.int64
    ).reshape(-1, 4)
    fit = partial(
        _fit_bands,
        deviations=deviations,
        min_margin=min_margin,
        min_weight=min_texts * _DOCUMENT_WEIGHT,
    )
    return fit(histogram[histogram[:, 0] == _WHOLE, 1:]), fit(
        histogram[histogram[:, 0] == _CHUNK, 1:]
    )


def split_into_chunks(text: bytes, chunk_bytes: int) -> Iterator[bytes]:
    """Split ``text`` into chunks of ``chunk_bytes``. The last chunk may be shorter."""
    return (
        text[start : start + chunk_bytes] for start in range(0, len(text), chunk_bytes)
    )


def _deduplicate_by_minhash(df: DataFrame) -> DataFrame:
    """Keep the row with the lowest text hash per MinHash key. Each key catches duplicates that the others missed."""
    for i in range(_NUM_MINHASH_KEYS):
        df = (
            df.groupBy(F.col("keys")[i])
            .agg(F.min(F.struct("*")).alias("first"))
            .select("first.*")
        )
    return df


def _fit_bands(
    histogram: np.ndarray, deviations: float, min_margin: float, min_weight: int
) -> list[Band]:
    starts, steps, weights = histogram.T
    if weights.sum() < min_weight:
        return list(PROSE_BANDS)

    sizes = starts * _BUCKET_MIDPOINT_FACTOR
    ratios = steps / _RATIO_STEPS
    masks = _merge_sparse_buckets(starts, weights, min_weight)
    median_sizes = np.array(
        [_weighted_median(sizes[mask], weights[mask]) for mask in masks]
    )
    median_at = _fit_curve(
        median_sizes,
        np.array([_weighted_median(ratios[mask], weights[mask]) for mask in masks]),
    )
    residuals = ratios - median_at(sizes)
    stddev_at = _fit_curve(
        median_sizes,
        np.array([_robust_stddev(residuals[mask], weights[mask]) for mask in masks]),
    )

    bands = [PROSE_BANDS[0]]
    for start in _SIZE_BUCKET_STARTS:
        default_band = get_band_for_size(PROSE_BANDS, start)
        size = start * _BUCKET_MIDPOINT_FACTOR
        lower_bound = median_at(size) - max(
            deviations * stddev_at(size), min_margin * median_at(size)
        )
        lower_bound *= (1 - _TOLERANCE_PER_HALVING) ** max(
            math.log2(median_sizes[0] / size), 0
        )
        lower_bound *= (1 - _TOLERANCE_PER_DOUBLING) ** max(
            math.log2(size / median_sizes[-1]), 0
        )
        bands.append(
            Band(
                start,
                max(default_band.lowest, float(lower_bound)),
                default_band.highest,
            )
        )
    return bands


def _merge_sparse_buckets(
    starts: np.ndarray, weights: np.ndarray, min_weight: int
) -> list[np.ndarray]:
    """Return masks for groups of adjacent buckets with at least ``min_weight`` each. The last takes the remainder."""
    group_starts, group_weight = [], min_weight
    for start in np.unique(starts):
        if group_weight >= min_weight and weights[starts >= start].sum() >= min_weight:
            group_starts.append(start)
            group_weight = 0
        group_weight += weights[starts == start].sum()
    return [
        (starts >= lower) & (starts < upper)
        for lower, upper in pairwise([*group_starts, math.inf])
    ]


def _fit_curve(sizes: np.ndarray, values: np.ndarray) -> Callable:
    """Fit ``intercept + slope / sqrt(size)`` by repeated median regression, which tolerates a minority of outliers.

    The prior slope for prose is added to each point's pairwise slopes, so a single point is enough for a fit.
    A rolling median of the residuals over ``_NEIGHBOURS`` adjacent points corrects local bias.
    """
    x = sizes**-0.5
    prior_slope = np.median(values / (1 + _PRIOR_SLOPE * x)) * _PRIOR_SLOPE
    pairwise_slopes = (
        np.delete(values - values[i], i) / np.delete(x - x[i], i) for i in range(len(x))
    )
    slope = np.median(
        [np.median([*point_slopes, prior_slope]) for point_slopes in pairwise_slopes]
    )
    intercept = np.median(values - slope * x)
    residuals = np.pad(values - intercept - slope * x, _NEIGHBOURS // 2)
    corrections = np.median(
        np.lib.stride_tricks.sliding_window_view(residuals, _NEIGHBOURS), axis=1
    )
    return (
        lambda size: intercept
        + slope * size**-0.5
        + np.interp(size, sizes, corrections)
    )


def _measure_batches(batches: Batches, chunk_bytes: int | None) -> Batches:
    compressor = Compressor()
    for batch in batches:
        rows = []
        for text_hash, value in zip(batch["text_hash"].to_pylist(), batch["text"]):
            text = value.as_py()
            if bin_key := _histogram_bin(text, compressor):
                bins = [
                    (_WHOLE, *bin_key, _DOCUMENT_WEIGHT),
                    *(
                        _chunk_histogram(text, chunk_bytes, compressor)
                        if chunk_bytes
                        else ()
                    ),
                ]
                rows.append(
                    {"text_hash": text_hash, "keys": _minhash_keys(text), "cells": bins}
                )
        yield pa.RecordBatch.from_pylist(rows, _MEASUREMENT_SCHEMA)


def _chunk_histogram(
    text: bytes, chunk_bytes: int, compressor: Compressor
) -> list[tuple]:
    counts = Counter(
        filter(
            None,
            (
                _histogram_bin(chunk, compressor)
                for chunk in split_into_chunks(text, chunk_bytes)
            ),
        )
    )
    total = counts.total()
    return [
        (_CHUNK, *bin_key, math.ceil(_DOCUMENT_WEIGHT * count / total))
        for bin_key, count in counts.items()
    ]


def _histogram_bin(data: bytes, compressor: Compressor) -> tuple[int, int] | None:
    """Return the size bucket and ratio step, or ``None`` if ``data`` is too short or outside the default bands."""
    ratio = compressor.ratio(data)
    if len(data) < _SIZE_BUCKET_STARTS[0] or get_band_for_size(
        PROSE_BANDS, len(data)
    ).fault(ratio):
        return None
    return _SIZE_BUCKET_STARTS[bisect_right(_SIZE_BUCKET_STARTS, len(data)) - 1], round(
        ratio * _RATIO_STEPS
    )


def _minhash_keys(text: bytes) -> list[int]:
    """Compute MinHash keys, each summing the smallest shingle hashes at or after several points in the hash range."""
    words = text.lower().split() or [text]
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(_SHINGLE_WORDS, len(words))))),
    )
    hashes = np.sort(np.fromiter(map(xxh64_intdigest, shingles), np.uint64))
    min_hashes = hashes.take(np.searchsorted(hashes, _HASH_POINTS), mode="wrap")
    return min_hashes.reshape(_NUM_MINHASH_KEYS, -1).sum(axis=1).view(np.int64).tolist()


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    return float(
        values[order][np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]
    )


def _robust_stddev(values: np.ndarray, weights: np.ndarray) -> float:
    return _MAD_SCALE * _weighted_median(
        np.abs(values - _weighted_median(values, weights)), weights
    )
