"""Text tokenization with a vocabulary file from the ``tokenizers`` library.

Operators exchange each sequence of token ids as one binary value of little-endian unsigned 32-bit integers.
"""

import json
import os
import string
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from flowlens.llm.arrays import sizes_to_offsets, to_binaries, to_bytes

ID_TYPE = np.dtype("<u4")
# Bytes of text to pass to an encoder per batch.
MAX_BATCH_BYTES = 4 * 2**20

_DEFAULT_VOCABULARY = "byte_bpe_50k.json"
_WORDS_PER_CALL = 512
_MAX_CACHED_WORD_BYTES = 40
_PUNCTUATION = '.,;:!?)*#$%&"'
_DELIMITERS = frozenset(string.whitespace + _PUNCTUATION)
_KIND_OF_BYTE = bytes(
    (chr(byte) in _DELIMITERS) + (chr(byte) in _PUNCTUATION) for byte in range(256)
)
# Up to the end of Cyrillic, letters are identified by their last two bytes and are letters in every Unicode version.
_LAST_LISTED_LETTER = "\u04ff"
# Options that make an added token depend on the surrounding text.
_ADDED_TOKEN_FLAGS = ("lstrip", "rstrip", "single_word")


def read_vocabulary(path: str | None = None) -> str:
    """Read a local tokenizer file, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder of {_DEFAULT_VOCABULARY}"
        )
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY)
    ).read_text("utf-8")


class Encoder:
    """Tokenizer wrapper with a per-word cache. Returns the same ids as the tokenizer without special tokens.

    A byte-level BPE never merges whitespace with a preceding non-whitespace character, or punctuation with a
    preceding letter. Texts can therefore be split into words at those boundaries, and the ids of up to
    ``memory_words`` words are cached. Other tokenizer types receive the texts unsplit.
    """

    def __init__(self, vocabulary: str, memory_words: int = 690_000) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        token_to_id = self._tokenizer.get_vocab()
        self.largest_id = max(token_to_id.values())
        self._by_word = _is_byte_level_bpe(json.loads(vocabulary))
        self._token_bytes = np.zeros(self.largest_id + 1, np.int32)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        self._memory_words = memory_words
        self._word_ids: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts``, with ``end_id`` after each text, and the text offsets."""
        ids, offsets = (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode_batch_fast([text.as_py()], add_special_tokens=False)
            for text in texts
        )
        ids = [
            np.array(encoding.ids, ID_TYPE)
            for encoding in chain.from_iterable(encodings)
        ]
        return np.concatenate([np.zeros(0, ID_TYPE), *ids]), sizes_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_bytes(texts)
        is_boundary = _word_starts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binaries(data, word_offsets).dictionary_encode()
        ids, offsets = to_bytes(self._look_up(words.dictionary).take(words.indices))
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.BinaryArray:
        """Return the token ids of distinct ``words``. A full cache keeps its older half, the more frequent words."""
        cache_keys = words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._word_ids.get, cache_keys)), pa.binary())
        is_miss = cached_ids.is_null()
        new_words = words.filter(is_miss)
        new_ids = self._encode_words(new_words)
        if len(self._word_ids) + len(new_words) > self._memory_words:
            self._word_ids = dict(
                islice(self._word_ids.items(), self._memory_words // 2)
            )
        is_cacheable = pc.less_equal(
            pc.binary_length(new_words), _MAX_CACHED_WORD_BYTES
        )
        entries = zip(
            *(
                column.filter(is_cacheable).to_numpy(zero_copy_only=False)
                for column in (new_words, new_ids)
            )
        )
        self._word_ids.update(islice(entries, self._memory_words - len(self._word_ids)))
        return pc.replace_with_mask(cached_ids, is_miss, new_ids)

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        """Encode words in batches, then split the ids by word using each token's byte length."""
        data, offsets = to_bytes(words)
        is_batch_start = ~_word_starts(data)[offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(
            to_binaries(data, offsets[is_batch_start]).cast(pa.string())
        )
        return to_binaries(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str) -> Encoder:
    """Return this Python worker's encoder, whose word cache is reused across tasks."""
    return Encoder(vocabulary)


def _is_byte_level_bpe(config: dict) -> bool:
    """Return whether a tokenizer is a plain byte-level BPE, where each token character represents one byte."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in pre_tokenizers.ByteLevel.alphabet())
        and all(
            token["content"].isascii()
            and _DELIMITERS.isdisjoint(token["content"])
            and not any(map(token.get, _ADDED_TOKEN_FLAGS))
            for token in config.get("added_tokens", ())
        )
    )


@lru_cache(maxsize=1)
def _build_boundary_table() -> np.ndarray:
    """Build a word boundary lookup, indexed by byte kind (other, whitespace, punctuation) and the two prior bytes."""
    table = np.zeros((3, 256, 256), bool)
    table[1] = True
    for character in map(chr, range(0xD800)):
        *leading_bytes, last_byte = character.encode()
        suffix = leading_bytes[-1] if leading_bytes else slice(None), last_byte
        if character.isspace():
            table[1][suffix] = False
        elif character.isalpha() and character <= _LAST_LISTED_LETTER:
            table[2][suffix] = True
    return table


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split positions, with one entry before each byte and one for the end of ``data``."""
    kinds = np.frombuffer(data.tobytes().translate(_KIND_OF_BYTE), np.uint8)
    delimiter_idx = np.flatnonzero(kinds[2:] != 0) + 2
    starts = np.zeros(len(data) + 1, bool)
    starts[delimiter_idx] = _build_boundary_table()[
        kinds[delimiter_idx], data[delimiter_idx - 2], data[delimiter_idx - 1]
    ]
    return starts
