"""Brute-force reference implementations of the operators, over lists of (doc_id, text)."""

import hashlib
import re
import struct
import zlib
from collections import Counter
from functools import cache

from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from flowlens.llm.tokenizer import read_vocabulary


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def seniority(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_for_index(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def windows(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def dedup_lines(documents: list[tuple]) -> list[tuple]:
    """Return (doc_id, deduplicated text, line count, dropped line count) for each document."""
    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in documents]
    dedup_keys = {
        line: lower(line.strip(" \t\n\x0b\x0c\r"))
        for _, lines in doc_lines
        for line in lines
    }
    first_doc_ids = {}
    for doc_id, lines in sorted(doc_lines, key=lambda row: seniority(row[0])):
        for line in lines:
            first_doc_ids.setdefault(dedup_keys[line], doc_id)
    result = []
    for doc_id, lines in doc_lines:
        retained = [
            line
            for line in lines
            if len(dedup_keys[line]) < 10 or first_doc_ids[dedup_keys[line]] == doc_id
        ]
        result.append(
            (doc_id, "\n".join(retained), len(lines), len(lines) - len(retained))
        )
    return result


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_vocabulary())


def encode_text(text: str | None, end_id: int) -> list[int]:
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, end_id]


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def pieces(documents: list[tuple], capacity: int = 1024) -> list[tuple]:
    """Chunk each document's tokens from the end, returning (doc_id, chunk index, start, length, checksum) rows."""
    result = []
    for doc_id, text in documents:
        token_ids = encode_text(text, 2)
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            result.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(pack_token_ids(token_ids[start:end])),
                )
            )
    return result


def compute_contamination(
    documents: list[tuple], benchmark: list[tuple]
) -> list[tuple]:
    """Return (doc_id, word count, matched word count, matched item count, item id checksum, contaminated) rows."""
    ngram_index = {}
    for item_id, text in benchmark:
        if words := tokenize_for_index(text):
            for ngram in windows(words, min(13, len(words))):
                ngram_index.setdefault(ngram, set()).update(
                    [] if item_id is None else [str(item_id)]
                )
    ngram_sizes = {len(ngram) for ngram in ngram_index}
    result = []
    for doc_id, text in documents:
        words = tokenize_for_index(text)
        matched_positions = set()
        item_ids = set()
        for n in ngram_sizes:
            for start, ngram in enumerate(windows(words, n)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + n))
                    item_ids |= ngram_index[ngram]
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(item_ids),
                sha256(",".join(sorted(item_ids))),
                contaminated,
            )
        )
    return result


def fingerprint(text: str | None) -> int:
    words = split_on_whitespace(lower(text))
    shingles = windows(words, min(3, len(words))) if words else []
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def group_by_simhash(documents: list[tuple]) -> list[list[tuple]]:
    """Group near-duplicate documents by SimHash. Each group is a list of (doc_id, text, fingerprint)."""
    groups = []
    for doc_id, text in documents:
        simhash = fingerprint(text)
        matches = [
            any((simhash ^ other).bit_count() <= 2 for *_, other in group)
            for group in groups
        ]
        merged = [
            row for group, is_match in zip(groups, matches) if is_match for row in group
        ]
        groups = [
            *(group for group, is_match in zip(groups, matches) if not is_match),
            [*merged, (doc_id, text, simhash)],
        ]
    return groups


def compute_word_statistics(text: str | None) -> tuple:
    """Return counts of words, word characters, symbols, duplicate lines and repeated words, plus a failure flag."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    counts = Counter(windows(words, 3))
    repeated = {
        i + offset
        for i, ngram in enumerate(windows(words, 3))
        if counts[ngram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def _extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PERSONAL_DATA_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(_extract_digits(match)) <= 19
        and _passes_luhn(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
}


def summarize_spans(text: str | None, patterns: dict) -> tuple:
    """Return the span count for each pattern, followed by the checksum and the serialized spans."""
    spans = sorted(
        (match.start(), priority, match.end(), kind)
        for priority, (kind, (pattern, validator)) in enumerate(patterns.items())
        for match in filter(validator, re.finditer(pattern, text or "", re.ASCII))
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
    return (
        *(sum(span[-1] == kind for span in spans) for kind in patterns),
        sha256(serialized),
        serialized,
    )
