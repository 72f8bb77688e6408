"""Deduplicate lines across documents, removing repeated menus, footers, quoted passages and similar text.

Texts are split on line feeds; a null or empty text has one empty line. Lines are compared after trimming ASCII
whitespace and lower-casing A-Z. The first document containing a line keeps all its occurrences, and the line is
dropped from every later document. Lines shorter than ``min_length`` code points are always kept.

Rows that share a ``doc_id`` count as one document, as do all rows with a null id, which are ordered last. The
result has the input's rows and columns, with the cleaned ``text`` (never null) and, if ``counts`` is true,
``n_lines`` and ``n_dropped``.

Only built-in expressions are used. Lines are shuffled as 128-bit hashes, and each text is shuffled once. To avoid
skew, very frequent lines are partially aggregated within each task and are never a join key on their own.
"""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.corpus import lower_ascii, row_key, seniority, sanitized_text
from flowlens.llm.line_runs import LineRuns
from flowlens.sources.workspace import resolve_output_folder, stage

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def dedup_lines(
    documents: DataFrame,
    min_length: int = 10,
    batches: int = 4,
    runs: LineRuns | None = None,
    counts: bool = True,
) -> DataFrame:
    """Deduplicate lines across a whole corpus, giving precedence to the smallest ``doc_id``.

    The corpus is added to the runs in ``batches`` id ranges, which does not affect the result. To continue
    incrementally, pass empty ``runs`` in a persistent directory, then call ``dedup_batch`` from batch id ``batches``.
    """
    runs = runs or LineRuns(
        documents.sparkSession, resolve_output_folder(documents.sparkSession)
    )
    if runs.runs:
        raise ValueError("These runs already hold lines; add to them with dedup_batch")
    lines = stage(_hash_lines(documents, min_length))
    for batch_id, batch in enumerate(_split_by_id_range(lines, batches)):
        runs.add(batch, batch_id)
    return _keep_first_occurrences(documents, lines, runs.claims(), counts)


def dedup_batch(
    documents: DataFrame,
    runs: LineRuns,
    batch_id: int,
    min_length: int = 10,
    counts: bool = True,
) -> DataFrame:
    """Deduplicate a new batch against ``runs`` and within itself, then add its lines to ``runs``.

    Earlier batches take precedence regardless of document ids. Replaying a batch is idempotent.
    """
    lines = stage(_hash_lines(documents, min_length))
    return _keep_first_occurrences(documents, lines, runs.add(lines, batch_id), counts)


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    rows = documents.select(
        row_key(), seniority().alias("owner"), sanitized_text().alias("text")
    )
    lines = rows.select(
        "row_key", "owner", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    trimmed = F.btrim("line", F.lit(_WHITE_SPACE))
    long_lines = lines.withColumn("line", trimmed).filter(
        F.length("line") >= min_length
    )
    digest = F.unhex(F.substring(F.sha2(lower_ascii(F.col("line")), 256), 1, 32))
    return long_lines.select("row_key", "owner", "number", digest.alias("digest"))


def _split_by_id_range(lines: DataFrame, num_ranges: int) -> list[DataFrame]:
    """Split ``lines`` into at most ``num_ranges`` ascending ``owner`` ranges of similar size."""
    owner = F.col("owner")
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = (
        sorted(
            set(lines.agg(F.percentile_approx(owner, quantiles, 100)).first()[0] or ())
        )
        if quantiles
        else []
    )
    if not bounds:
        return [lines]
    inner_predicates = (
        (owner > low) & (owner <= high) for low, high in pairwise(bounds)
    )
    return [
        lines.filter(predicate)
        for predicate in (owner <= bounds[0], *inner_predicates, owner > bounds[-1])
    ]


def _keep_first_occurrences(
    documents: DataFrame, lines: DataFrame, line_owners: DataFrame, counts: bool
) -> DataFrame:
    duplicates = lines.join(line_owners, ["digest", "owner"], "left_anti")
    dropped_by_row = duplicates.groupBy("row_key").agg(
        F.collect_set("number").alias("dropped")
    )
    rows = documents.select(
        row_key(), F.struct("*").withField("text", sanitized_text()).alias("row")
    )
    joined = rows.join(dropped_by_row, "row_key", "left").withColumn(
        "lines", F.split("row.text", "\n")
    )
    kept_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    deduped_text = F.array_join(
        F.transform(kept_indices, lambda index: F.col("lines")[index]), "\n"
    )
    cleaned = F.col("row").withField(
        "text", F.when(F.isnull("dropped"), F.col("row.text")).otherwise(deduped_text)
    )
    if counts:
        cleaned = cleaned.withField("n_lines", F.size("lines").cast("long"))
        cleaned = cleaned.withField(
            "n_dropped", F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long")
        )
    return joined.select(cleaned.alias("row")).select("row.*")
