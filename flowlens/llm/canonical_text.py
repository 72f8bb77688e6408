"""Licence text normalization, so that copies differing only in formatting compare equal.

Text is lowercased, spelling variants are unified, and whitespace, punctuation, comment markers, list numbers and
copyright lines are removed. Any other difference, such as an added "not", changes the digest.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps spelling variants to their canonical form. Applied after whitespace and punctuation are removed.
SPELLINGS = {
    "licenc": "licens",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "organis": "organiz",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "favour": "favor",
    "judgement": "judgment",
    "offence": "offense",
    "programme": "program",
    "whilst": "while",
    "wilful": "willful",
    "copyrightowner": "copyrightholder",
    "https": "http",
}

# Matches a copyright notice line (not just any line starting with "copyright") or a list item number.
_LINE_NOISE_PATTERN = (
    r"(?md)^[^\p{L}\p{N}\n(©]*+(?:"
    r"(?:©|\(c\) *+[0-9]{4}|copyright:? *+(?:©|\(c\)|[0-9]{4}|[<\[{])).*"
    r"|\(?(?:[0-9]{1,2}|[a-z])[.)](?= ))"
)
# Matches a leading licence title and "all rights reserved", if at least 100 characters follow.
_HEADING_PATTERN = r"^(?:(?:the)?(?:mit|isc|zlib|bsd(?:zero|[0-3])clause)license(?:mit|isc)?)?(?:allrightsreserved)?(?=.{100})"


def canonical_lines(text: Column) -> Column:
    """Normalize ``text`` to lowercase letters, digits and newlines, removing copyright lines and list numbers."""
    stripped_text = F.regexp_replace(F.lower(text), _LINE_NOISE_PATTERN, "")
    return F.regexp_replace(
        F.replace(stripped_text, F.lit("&"), F.lit("and")), r"[^\p{L}\p{N}\n]+", ""
    )


def canonical_digest(lines: Column) -> Column:
    """Return the SHA-256 hex digest of ``canonical_lines`` output, ignoring wrapping, spelling variants and heading."""
    unwrapped = F.replace(lines, F.lit("\n"), F.lit(""))
    for variant, canonical in SPELLINGS.items():
        unwrapped = F.replace(unwrapped, F.lit(variant), F.lit(canonical))
    return F.sha2(F.regexp_replace(unwrapped, _HEADING_PATTERN, ""), 256)
