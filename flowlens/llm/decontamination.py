"""Benchmark decontamination of training documents by n-gram overlap.

A document word is a hit if it is part of an n-gram of ``window`` words from a benchmark item, or of a full match of
a shorter item. A document is contaminated if it has at least one hit and hits make up at least ``min_percent``
of its words. Null documents and items have no words. Items with the same id count as one, and an item with a null
id produces hits but is omitted from ``item_ids``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.corpus import with_row_key
from flowlens.llm.positional_index import PositionalIndex
from flowlens.sources.workspace import scratch_folder, stage

_ENTRY_KEYS = ["segment", "ordinal"]


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per indexed row.

    ``item_ids`` are sorted lexicographically. A positive ``slop`` allows up to that many inserted words per
    window, which also count as hits. The index can be reused across benchmarks.
    """
    preceding_rows = (
        Window.partitionBy(*_ENTRY_KEYS)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_rows)), F.lit(0)
    )
    hits_df = (
        index.search(benchmark, window, slop)
        .withColumn("newly_hit", new_hit_count)
        .groupBy(*_ENTRY_KEYS)
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    result_columns = {
        "n_hit": n_hit,
        "item_ids": F.coalesce("item_ids", F.array()),
        "contaminated": (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words")),
    }
    scored_df = (
        index.entries().join(hits_df, _ENTRY_KEYS, "left").withColumns(result_columns)
    )
    return scored_df.select("doc_id", "text_hash", "n_words", *result_columns)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Return uncontaminated rows unchanged, using a temporary index. An empty benchmark keeps all rows."""
    with scratch_folder(documents.sparkSession) as temp_dir:
        index = PositionalIndex.build(documents, f"{temp_dir}/index")
        scored_df = measure_contamination(index, benchmark, window, min_percent, slop)
        contaminated_df = stage(
            scored_df.filter("contaminated").select(
                F.struct("doc_id", "text_hash").alias("row_key")
            )
        )
    return (
        with_row_key(documents)
        .join(contaminated_df, "row_key", "left_anti")
        .select("row.*")
    )
