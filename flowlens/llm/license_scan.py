"""Identify licences by the digest of their canonical text, using built-in expressions only.

Looking up the full text detects licence files. Looking up each paragraph and line detects headers and notices
inside other documents. Matching is exact after ``canonical_text`` normalisation, so modified licences and
sentences that only mention a licence are not reported. Texts are read once and never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.canonical_text import canonical_digest, canonical_lines
from flowlens.llm.corpus import row_key, sanitized_text
from flowlens.llm.license_catalog import TERMS, known_licenses
from flowlens.operators.joins import left_enrich
from flowlens.sources.workspace import stage


def scan_licenses(documents: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Match each row against ``catalog`` (default: ``known_licenses``) and return its ``doc_id`` with:

    - ``digest``: the digest of the full text. Count by digest to find recurring unknown texts.
    - ``full_text_license``: the licence matching the full text, if any. Matches on individual lines, such as
      "All rights reserved", are then ignored.
    - ``licenses`` and ``terms``: the sorted matching licences and their strictest terms (null if none match).

    Null and empty texts match nothing. If catalogue entries share a digest, the strictest is used.
    """
    entries = known_licenses(documents.sparkSession) if catalog is None else catalog
    non_empty_entries = entries.filter(F.col("digest") != canonical_digest(F.lit("")))
    strictest_entry = F.max(F.struct(_strictness(), "license", "terms")).alias("entry")
    lookup = stage(
        non_empty_entries.groupBy("digest")
        .agg(strictest_entry)
        .select("digest", "entry.license", "entry.terms")
    )

    enriched = left_enrich(_hash_passages(documents), lookup, "digest", bounded=True)
    passages = stage(enriched.filter(F.col("entire") | F.isnotnull("license")))
    full_text_match = F.max(
        F.when(F.col("entire"), F.struct(F.array("license").alias("licenses"), "terms"))
    )
    all_licenses = F.sort_array(F.collect_set("license")).alias("licenses")
    passage_matches = F.struct(
        all_licenses, F.max_by("terms", _strictness()).alias("terms")
    )
    matches = (
        passages.filter(F.isnotnull("license"))
        .groupBy("row_key")
        .agg(F.coalesce(full_text_match, passage_matches).alias("found"))
    )
    full_text_rows = passages.filter("entire").select(
        "row_key", "digest", F.col("license").alias("full_text_license")
    )
    licenses = F.coalesce("found.licenses", F.array()).alias("licenses")
    joined = full_text_rows.join(matches, "row_key", "left")
    return joined.select(
        "row_key.doc_id", "digest", "full_text_license", licenses, "found.terms"
    )


def _strictness() -> Column:
    return F.array_position(F.lit(list(TERMS)), F.col("terms"))


def _hash_passages(documents: DataFrame) -> DataFrame:
    """Compute the ``digest`` of each full text (flagged ``entire``) and of its distinct paragraphs and lines."""
    normalized = documents.select(
        row_key(), canonical_lines(sanitized_text()).alias("text")
    )
    passages = F.array_distinct(
        F.concat(F.array("text"), F.split("text", "\n\n"), F.split("text", "\n"))
    )
    exploded = normalized.select(
        "row_key", F.posexplode(passages).alias("number", "passage")
    )
    digest = canonical_digest(F.col("passage"))
    return exploded.select(
        "row_key", (F.col("number") == 0).alias("entire"), digest.alias("digest")
    )
