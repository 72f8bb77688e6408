"""Extract language-independent shape features for each line of a text and its neighbours."""

import math
import string
from collections.abc import Iterable, Iterator
from operator import eq
from typing import NamedTuple

import numpy as np

from flowlens.llm.arrays import concat_ranges

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": string.whitespace,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&@^~=+_\\",
    "separators": "|<>{}[]/",
}
# Maps each byte to its 1-based class id. Lowercase letters, other punctuation and non-ASCII bytes map to 0.
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
SHAPE_FEATURES = (
    "log_length",
    *_CHARACTER_CLASSES,
    "log_word_length",
    "repeated_words",
    "doubled_words",
    "words_of_previous_line",
    "repeats_earlier_line",
    "starts_with_capital",
    "ends_sentence",
)
FEATURES = (
    *SHAPE_FEATURES,
    *(f"{side}_{name}" for side in ("previous", "next") for name in SHAPE_FEATURES),
    "first_line",
    "last_line",
)


class Lines(NamedTuple):
    """Lines from a batch of documents: one row of ``SHAPE_FEATURES`` per line, and each document's line count."""

    shapes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[bytes]) -> "Lines":
        """Split UTF-8 texts on line feeds and extract shape features. An empty text has one empty line."""
        shapes = [
            np.fromiter(
                _extract_shape_features(text), (np.float32, len(SHAPE_FEATURES))
            )
            for text in texts
        ]
        return cls.joined(shapes)

    @classmethod
    def joined(cls, shapes: list[np.ndarray]) -> "Lines":
        """Concatenate per-document shape feature arrays."""
        return cls(np.concatenate(shapes), np.fromiter(map(len, shapes), np.int64))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each line in bytes, including its line feed."""
        return np.exp(
            self.shapes[:, SHAPE_FEATURES.index("log_length")], dtype=np.float64
        )

    @property
    def before(self) -> np.ndarray:
        """The number of lines preceding each line in its document."""
        return concat_ranges(0, self.counts)

    @property
    def after(self) -> np.ndarray:
        """The number of lines following each line in its document."""
        return np.repeat(self.counts, self.counts) - 1 - self.before

    def features(self) -> np.ndarray:
        """Return each line's ``FEATURES``. First and last lines use their own features for the missing neighbour."""
        index = np.arange(len(self.shapes))
        is_first = self.before == 0
        is_last = self.after == 0
        return np.column_stack(
            [
                self.shapes,
                self.shapes[index - ~is_first],
                self.shapes[index + ~is_last],
                is_first,
                is_last,
            ]
        )


def _extract_shape_features(text: bytes) -> Iterator[tuple[float, ...]]:
    seen_lines, previous_words = set(), set()
    for line in text.split(b"\n"):
        words, class_ids = line.split(), line.translate(_CLASS_OF_BYTE)
        distinct_words, length, word_count = set(words), len(line) + 1, len(words) or 1
        yield (
            math.log(length),
            *[
                class_ids.count(class_id) / length
                for class_id in range(1, len(_CHARACTER_CLASSES) + 1)
            ],
            math.log(length / word_count),
            (len(words) - len(distinct_words)) / word_count,
            sum(map(eq, words, words[1:])) / word_count,
            len(distinct_words & previous_words) / (len(distinct_words) or 1),
            bool(words) and line in seen_lines,
            line[:4].decode(errors="ignore")[:1].isupper(),
            line.rstrip().endswith((b".", b"?", b'"')),
        )
        seen_lines.add(line)
        previous_words = distinct_words
