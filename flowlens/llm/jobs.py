"""Jobs that run each corpus operator over a data directory with production settings.

The results are audit reports: texts, token ids and span lists are summarised as counts and checksums.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, texts
from flowlens.llm.decontamination import measure_contamination
from flowlens.llm.license_scan import scan_licenses
from flowlens.llm.line_dedup import dedup_lines
from flowlens.llm.mentions import SEED_RULES
from flowlens.llm.packing import split_into_pieces, pack_pieces
from flowlens.llm.personal_data import find_personal_data
from flowlens.llm.positional_index import PositionalIndex
from flowlens.llm.quality_classifier import score_quality, train_quality_model
from flowlens.llm.quality_rules import QualityRules, assess_quality
from flowlens.llm.secret_scan import GENERIC_RULES, scan_secrets
from flowlens.llm.simhash import near_duplicate_groups
from flowlens.llm.token_store import read_token_store, write_token_store
from flowlens.llm.tokenizer import read_vocabulary
from flowlens.sources.inputs import read_table, read_tables
from flowlens.sources.workspace import resolve_output_folder

PLACEMENT_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and report each document's line counts and the SHA-256 of its remaining text."""
    deduplicated = dedup_lines(texts(read_table(spark, data_dir, DOCUMENTS)))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Write the corpus as compressed token ids, then read the files back and summarise each document."""
    path = f"{resolve_output_folder(spark, output_dir)}/tokens"
    write_token_store(
        read_table(spark, data_dir, DOCUMENTS), path, read_vocabulary(tokenizer), end_id
    )
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, slop: int = 0
) -> DataFrame:
    """Report each document's benchmark overlap, number of matched items and contamination flag."""
    documents, benchmark = read_tables(spark, data_dir, DOCUMENTS, BENCHMARK)
    return measure_contamination(
        PositionalIndex.build(documents), benchmark, slop=slop
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, DOCUMENTS), max_distance=max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences that each document matches in full or declares, and their strictest terms."""
    findings = scan_licenses(read_table(spark, data_dir, DOCUMENTS))
    return findings.withColumn("licenses", F.array_join("licenses", ","))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, with counts and a checksum of the generic rule matches."""
    kinds = [rule.kind for rule in GENERIC_RULES]
    findings = scan_secrets(read_table(spark, data_dir, DOCUMENTS))
    return _build_span_report(
        findings, F.filter("spans", lambda span: span["kind"].isin(kinds)), kinds
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score document quality with a line-level model, holding out a fifth of the labels for evaluation."""
    documents, labels = read_tables(spark, data_dir, DOCUMENTS, LABELS)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    scored = score_quality(
        documents, train_quality_model(documents, labels.filter(~held_out))
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def sequence_packing(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    end_id: int = 2,
    capacity: int = 1024,
) -> DataFrame:
    """Pack document pieces into training sequences and report each piece's sequence and offset."""
    pieces = split_into_pieces(
        read_table(spark, data_dir, DOCUMENTS),
        read_vocabulary(tokenizer),
        end_id,
        capacity,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    ).select(*PLACEMENT_COLUMNS)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word statistics, compression ratios and whether it passes the quality rules."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    return assess_quality(documents, QualityRules.calibrated(documents))


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's personal data spans, with counts and a checksum of the seed rule matches."""
    findings = find_personal_data(read_table(spark, data_dir, DOCUMENTS))
    seed_spans = F.filter("spans", lambda span: F.isnull(span["pattern"]))
    return _build_span_report(findings, seed_spans, [rule.kind for rule in SEED_RULES])


def _build_span_report(
    findings: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Return per-kind counts and a checksum of ``base_spans``, plus all spans formatted as ``kind:start:end``."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    checksum = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return findings.select(
        "doc_id",
        *map(count_spans, kinds),
        checksum,
        format_spans("spans").alias("spans"),
    )
