"""Find identifiers and their surrounding context in texts, using built-in expressions only.

A seed is an identifier that can be classified by its format alone. A candidate is any other identifier-like
string, which can only be classified by context. The patterns are Java regexes with possessive quantifiers and
lookbehind guards, so long runs of digits or letters match in linear time without growing the stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.corpus import row_key, sanitized_text

SLOT = "<>"

_BOUNDARY_TOKEN = "¶"
_CONTEXT_CHARACTERS = 80
_MIN_CANDIDATE_LENGTH = 6
_CANDIDATE_PREFILTER = "[0-9_@]"
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\p{N}_])(?<![\p{L}\p{N}_][.@/+-])(?:"
    # Grouped digits, colon-separated hex groups, or a compound word containing a digit, underscore or at sign.
    r"\+?\(?[0-9](?:[ ().-]{0,2}+[0-9]){5,}+(?![\p{L}_@])"
    r"|\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){3,}+"
    r"|(?=[\p{L}./+-]{0,64}+[0-9_@])[\p{L}\p{N}_]++(?:[.@/+-][\p{L}\p{N}_]++)*+)"
)


@dataclass(frozen=True)
class SeedRule:
    """A rule selecting the leftmost non-overlapping matches of ``pattern`` that pass ``check``.

    Rejected matches are not retried. Like every identifier, a match must contain a digit, underscore or at sign.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column] = F.isnotnull


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def add_luhn_digit(acc: Column, position: Column) -> Column:
        digit = F.substring(_extract_digits(value), -position, F.lit(1)).cast("int")
        return acc + F.when(position % 2 == 1, digit).when(
            digit < 5, 2 * digit
        ).otherwise(2 * digit - 9)

    num_digits = F.length(_extract_digits(value))
    luhn_sum = F.aggregate(F.sequence(F.lit(1), num_digits), F.lit(0), add_luhn_digit)
    return F.when(num_digits.between(14, 19), luhn_sum % 10 == 0).otherwise(False)


def _has_phone_length(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


SEED_RULES = (
    SeedRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    SeedRule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _has_valid_octets),
    SeedRule("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    SeedRule("phone", r"\+[0-9][ ().0-9-]+[0-9]", _has_phone_length),
)


def find_mentions(
    documents: DataFrame, rules: Sequence[SeedRule] = SEED_RULES
) -> DataFrame:
    """Return all seeds and all candidates that do not overlap a seed, deduplicated per ``row_key``.

    Each mention has a ``start`` and exclusive ``end`` in code points, a ``seed_kind`` (null for candidates), the
    hash of its text as ``instance``, and its context ``patterns``: the two preceding tokens, one token on either
    side, and the two following tokens, as in ``tel : <>``. The raw identifiers are not retained.
    """
    matches = _find_matches(documents, rules).distinct().repartition("row_key")
    cumulative_window = Window.partitionBy("row_key", "seed_kind").orderBy("number")
    with_end = matches.withColumn(
        "end", F.sum(F.col("skipped") + F.col("length")).over(cumulative_window)
    )
    valid_spans = with_end.filter("passed").withColumn(
        "start", F.col("end") - F.col("length")
    )

    is_seed = F.isnotnull("seed_kind")
    document_window = Window.partitionBy("row_key")
    max_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        document_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        document_window.orderBy(F.desc("start"))
    )
    overlaps_seed = F.coalesce(
        (max_seed_end > F.col("start")) | (next_seed_start < F.col("end")), F.lit(False)
    )
    mentions = valid_spans.withColumn("overlaps", overlaps_seed).filter(
        is_seed | ~F.col("overlaps")
    )
    return mentions.select(
        "row_key", "start", "end", "seed_kind", "instance", "patterns"
    )


def _find_matches(documents: DataFrame, rules: Sequence[SeedRule]) -> DataFrame:
    """Return each pattern's matches with their index, length and code points ``skipped`` since the previous match."""
    text = F.col("text")

    def extract_matches(kind: str | None, pattern: str) -> Column:
        fields = F.regexp_extract_all(text, F.lit(pattern), 0).alias("value"), F.split(
            text, pattern
        ).alias("before")
        return F.when(
            text.rlike(pattern),
            F.struct(F.lit(kind).cast("string").alias("seed_kind"), *fields),
        )

    prefiltered = documents.filter(sanitized_text().rlike(_CANDIDATE_PREFILTER)).select(
        row_key(), sanitized_text().alias("text")
    )
    match_structs = F.array(
        *(extract_matches(rule.kind, rule.pattern) for rule in rules),
        extract_matches(None, _CANDIDATE_PATTERN)
    )
    matches = prefiltered.select("row_key", F.inline(match_structs)).withColumn(
        "after", F.slice("before", 2, F.array_size("value"))
    )
    exploded = matches.select(
        "row_key", "seed_kind", F.posexplode(F.arrays_zip("value", "before", "after"))
    )

    value, before, after = (
        F.col("col")[field] for field in ("value", "before", "after")
    )
    is_valid = F.when(
        F.isnull("seed_kind"),
        (F.length(value) >= _MIN_CANDIDATE_LENGTH) & value.rlike(_CANDIDATE_PREFILTER),
    )
    for rule in rules:
        is_valid = is_valid.when(F.col("seed_kind") == rule.kind, rule.check(value))
    return exploded.filter(F.isnotnull(value)).select(
        "row_key",
        "seed_kind",
        F.col("pos").alias("number"),
        F.length(before).alias("skipped"),
        F.length(value).alias("length"),
        is_valid.alias("passed"),
        F.xxhash64(F.lower(value)).alias("instance"),
        _context_patterns(before, after).alias("patterns"),
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Return the trigrams around ``SLOT`` that contain at least one word."""
    left_tokens = _tokenize_context(F.right(before, F.lit(_CONTEXT_CHARACTERS)))
    right_tokens = _tokenize_context(F.left(after, F.lit(_CONTEXT_CHARACTERS)))
    padding = F.lit([_BOUNDARY_TOKEN, _BOUNDARY_TOKEN])
    context = F.concat(
        F.slice(F.concat(padding, left_tokens), -2, 2),
        F.lit([SLOT]),
        F.slice(F.concat(right_tokens, padding), 1, 2),
    )

    def build_trigrams(tokens: Column) -> Column:
        return F.array(
            *(F.array_join(F.slice(tokens, start, 3), " ") for start in (1, 2, 3))
        )

    # Wrap the context in a single-element array so that it is evaluated once instead of three times.
    return F.filter(
        F.transform(F.array(context), build_trigrams)[0],
        lambda pattern: pattern.rlike(r"\p{L}"),
    )


def _tokenize_context(context: Column) -> Column:
    """Split the context into lowercase words and single symbols. Line breaks and numbers become boundary tokens."""
    normalized = F.regexp_replace(F.lower(context), r"[\n0-9]+", _BOUNDARY_TOKEN * 2)
    return F.regexp_extract_all(normalized, F.lit(r"\p{L}+|\S"), 0)
