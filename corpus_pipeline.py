"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. Every stage except the last
preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.corpus import BENCHMARK, DOCUMENTS
from flowlens.llm.decontamination import drop_contaminated
from flowlens.llm.jobs import PLACEMENT_COLUMNS
from flowlens.llm.line_dedup import dedup_lines
from flowlens.llm.packing import split_into_pieces, pack_pieces
from flowlens.llm.quality_rules import QualityRules, filter_quality
from flowlens.llm.simhash import drop_near_duplicates
from flowlens.llm.tokenizer import read_vocabulary
from flowlens.sources.inputs import read_table
from flowlens.sources.workspace import stage

SEQUENCE_TOKENS = 1024
END_ID = 2


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, repetitive or incompressible."""
    return filter_quality(docs, QualityRules.calibrated(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping each in its first document. Preserves all rows and updates ``n_chars`` if present."""
    deduped_df = dedup_lines(docs, counts=False)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the benchmark in ``sf_dir``. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece's token ``ids`` and sequence placement. Null or empty text yields one end token."""
    pieces_df = split_into_pieces(docs, read_vocabulary(), END_ID, SEQUENCE_TOKENS)
    packed_df = pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    )
    return packed_df.select(*PLACEMENT_COLUMNS, "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
