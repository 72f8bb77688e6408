"""An inverted index from trigrams to the texts of one shard."""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa

from flowlens.llm.arrays import to_bytes
from flowlens.llm.trigram_query import AnyOf, Query

# Text ids are one byte, so that a trigram and a text id pack into one 32-bit sort key.
MAX_TEXTS = 256

_intersect = partial(np.intersect1d, assume_unique=True)


@dataclass(frozen=True)
class TrigramIndex:
    """Inverted index over ``size`` texts.

    The posting list of ``trigrams[i]`` is ``postings[offsets[i]:offsets[i + 1]]``. The trigrams and each posting
    list are sorted.
    """

    size: int
    trigrams: np.ndarray
    postings: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TrigramIndex":
        """Index every trigram of up to ``MAX_TEXTS`` texts."""
        data, text_offsets = to_bytes(texts)
        lowered = np.frombuffer(data.tobytes().lower(), np.uint8).astype(np.uint32)
        text_ids = np.repeat(
            np.arange(len(texts), dtype=np.uint8), np.diff(text_offsets)
        )
        keys = np.sort(
            (
                lowered[:-2] << 24
                | lowered[1:-1] << 16
                | lowered[2:] << 8
                | text_ids[2:]
            )[text_ids[:-2] == text_ids[2:]]
        )
        unique_keys = np.delete(
            keys, np.append(False, keys[1:] == keys[:-1])[: len(keys)]
        )
        trigrams = (unique_keys >> 8).astype(np.int32)
        starts = np.flatnonzero(np.diff(trigrams, prepend=-1))
        return cls(
            len(texts),
            trigrams[starts],
            unique_keys.astype(np.uint8),
            np.append(starts, len(unique_keys)),
        )

    def candidates(self, query: Query) -> np.ndarray:
        """Return the indices of the texts that match ``query``."""
        if isinstance(query, bytes):
            trigram = np.int32(int.from_bytes(query, "big"))
            start, end = self.offsets[
                self.trigrams.searchsorted([trigram, trigram + 1])
            ]
            return self.postings[start:end]
        if isinstance(query, AnyOf):
            return reduce(
                np.union1d,
                filter(len, map(self.candidates, query.parts)),
                self.postings[:0],
            )
        candidate_ids = np.arange(self.size, dtype=np.uint8)
        for subquery in sorted(
            query.parts, key=lambda subquery: not isinstance(subquery, bytes)
        ):
            candidate_ids = _intersect(candidate_ids, self.candidates(subquery))
            if not len(candidate_ids):
                break
        return candidate_ids
