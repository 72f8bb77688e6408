"""Tokenization, posting lists and posting list intersection for one segment of a positional index."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flowlens.llm.arrays import (
    sizes_to_offsets,
    slice_by_size,
    concat_ranges,
    to_binaries,
    to_bytes,
    to_lists,
)

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII bytes to 0.
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte) in string.ascii_letters + string.digits else 0
    for byte in range(256)
).lower()
# A sort key packs a term or item index into the high bits and a position into the low bits.
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
_NO_POSITION = 2**31 - 1
_NO_TERM = -1
_MAX_BATCH_ROWS = 2**19


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the lowercased words of all ``texts`` in order, and the word offsets of the texts."""
    data, text_offsets = to_bytes(texts)
    normalized = np.frombuffer(data.tobytes().translate(_WORD_BYTES) + b"\0", np.uint8)
    in_word = normalized != 0
    is_start = in_word & ~np.roll(in_word, 1)
    is_start[text_offsets] = in_word[text_offsets]
    words = to_binaries(
        normalized[in_word], np.flatnonzero(np.append(is_start[in_word], True))
    )
    return words.view(pa.string()).dictionary_encode(), np.searchsorted(
        np.flatnonzero(is_start), text_offsets
    )


def build_postings(words: pa.DictionaryArray) -> pa.ListArray:
    """Build a delta-encoded posting list per distinct word: its first position, then the gaps between positions."""
    terms = words.indices.to_numpy().astype(np.int64)
    positions = (
        np.sort(terms << _POSITION_BITS | np.arange(len(terms))) & _POSITION_MASK
    ).astype(np.int32)
    offsets = sizes_to_offsets(np.bincount(terms))
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    return to_lists(gaps, offsets)


@dataclass(frozen=True)
class Phrases:
    """The distinct word windows (n-grams) of a set of query items.

    Each row of ``windows`` holds indices into ``terms``, padded for short items. The items containing window w are
    ``items[item_offsets[w]:item_offsets[w + 1]]``, as indices into ``item_ids``.
    """

    terms: pa.Array
    windows: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array, width: int) -> "Phrases":
        """Extract all ``width``-word windows from ``texts``. A shorter text yields one, or none if it has no words."""
        words, offsets = split_words(texts)
        lengths = np.diff(offsets)
        counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
        item_idx = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
        start = concat_ranges(offsets[:-1], counts)
        terms = words.indices.to_numpy()
        columns = [
            np.where(
                i < lengths[item_idx], terms.take(start + i, mode="clip"), _NO_TERM
            )
            for i in range(width)
        ]
        pairs = np.unique(np.column_stack([*columns, item_idx]), axis=0)
        windows, item_counts = np.unique(pairs[:, :-1], axis=0, return_counts=True)
        return cls(
            words.dictionary,
            windows,
            pairs[:, -1].astype(np.int64),
            sizes_to_offsets(item_counts),
            item_ids,
        )

    def spans(
        self, window: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Convert window occurrences to (item, start, end) batches, merging an item's overlaps within each batch."""
        counts = self.item_offsets[window + 1] - self.item_offsets[window]
        for batch in slice_by_size(counts, _MAX_BATCH_ROWS):
            item_bits = (
                self.items[
                    concat_ranges(self.item_offsets[window[batch]], counts[batch])
                ]
                << _POSITION_BITS
            )
            start_keys = np.sort(item_bits | np.repeat(start[batch], counts[batch]))
            end_keys = np.sort(item_bits | np.repeat(end[batch], counts[batch]))
            disjoint = start_keys[1:] >= end_keys[:-1]
            start_keys = start_keys[np.append(True, disjoint)]
            end_keys = end_keys[np.append(disjoint, True)]
            yield start_keys >> _POSITION_BITS, start_keys & _POSITION_MASK, end_keys & _POSITION_MASK


class PostingLists:
    """One segment's posting lists for term ids below ``term_count``, decoded from the ``gaps`` of those present."""

    def __init__(self, terms: np.ndarray, gaps: pa.ListArray, term_count: int) -> None:
        sizes = gaps.value_lengths().to_numpy()
        prefix_sums = sizes_to_offsets(gaps.flatten().to_numpy())
        bases = (terms.astype(np.int64) << _POSITION_BITS) - prefix_sums[
            sizes_to_offsets(sizes)[:-1]
        ]
        self._postings = np.sort(
            np.append(
                prefix_sums[1:] + np.repeat(bases, sizes), term_count << _POSITION_BITS
            )
        )
        self._offsets = np.searchsorted(
            self._postings, np.arange(term_count + 1) << _POSITION_BITS
        )
        # Append a sentinel size for the padding term so that it sorts last by frequency.
        self._sizes = np.append(np.diff(self._offsets), _NO_POSITION).astype(np.int32)

    def occurrences(
        self, windows: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (window, start, end) arrays for in-order matches with at most ``slop`` intervening words.

        Candidate starts come from the positions of the rarest term, minus its offset in the window. They are then
        filtered against the posting lists of the other terms, in ascending order of frequency.
        """
        min_frequency = self._sizes[windows].min(axis=1).astype(np.int64)
        candidates = np.flatnonzero(min_frequency)
        for batch in slice_by_size(
            min_frequency[candidates] * (slop + 1) + windows.shape[1], _MAX_BATCH_ROWS
        ):
            batch_windows = windows[candidates[batch]]
            by_frequency = np.argsort(
                self._sizes[batch_windows], axis=1, kind="stable"
            ).T
            window, start = self._possible_starts(batch_windows, by_frequency[0], slop)
            for offsets in by_frequency[1:]:
                term = batch_windows[window, offsets[window]]
                position = start + offsets[window]
                present = (term == _NO_TERM) | (
                    self._next_position(term, position) <= position + slop
                )
                window, start = window[present], start[present]
            end, is_match = self._follow(batch_windows[window], start, slop)
            yield candidates[batch][window[is_match]], start[is_match], end[is_match]

    def _possible_starts(
        self, windows: np.ndarray, offsets: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        term = windows[np.arange(len(windows)), offsets]
        window = np.repeat(np.arange(len(windows)), self._sizes[term])
        max_start = (
            self._postings[concat_ranges(self._offsets[term], self._sizes[term])]
            & _POSITION_MASK
        ) - offsets[window]
        starts = max_start[:, None] - np.arange(slop + 1)
        unique_keys = np.unique(
            (window[:, None] << _POSITION_BITS | starts)[starts >= 0]
        )
        return unique_keys >> _POSITION_BITS, unique_keys & _POSITION_MASK

    def _follow(
        self, windows: np.ndarray, start: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Greedily match each term at its earliest position and return each window's end and a match mask."""
        end = start
        for term in windows.T:
            end = np.where(term == _NO_TERM, end, self._next_position(term, end) + 1)
        within_slop = end - start <= (windows != _NO_TERM).sum(axis=1) + slop
        return end, within_slop & (self._next_position(windows[:, 0], start) == start)

    def _next_position(self, term: np.ndarray, min_position: np.ndarray) -> np.ndarray:
        base = term.astype(np.int64) << _POSITION_BITS
        return np.minimum(
            self._postings[np.searchsorted(self._postings, base + min_position)] - base,
            _NO_POSITION,
        )
