"""Score document quality with a conditional random field (CRF) over lines.

The model, defined in ``line_crf``, has about fifty parameters and is fitted on a bounded sample of the labelled
documents. Scoring covers every line of every document in one pass without a shuffle, and uses only the text.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.arrays import (
    sizes_to_offsets,
    split_text_batches,
    to_binaries,
    to_lists,
)
from flowlens.llm.corpus import doc_id, texts
from flowlens.llm.line_crf import LineModel, document_quality, fit_line_model
from flowlens.llm.line_features import SHAPE_FEATURES, Lines
from flowlens.llm.tasks import Batches, map_batches
from flowlens.sources.workspace import stage

_MAX_BATCH_BYTES = 2**19


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_lines: int = 100_000,
) -> LineModel:
    """Fit a model to ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    Training uses a hash-based sample of at most ``max_documents`` whole documents and ``max_lines`` total lines.
    Other label values, nulls and labels without a matching document are ignored. Conflicting labels are averaged
    and rows are deduplicated. If the sample is empty, the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.avg("quality").alias("label"))
    )
    sampled = F.broadcast(
        valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    )
    labelled = (
        texts(documents)
        .join(sampled, "doc_id")
        .select(F.xxhash64("doc_id", "text").alias("lot"), "label", "text")
    )
    features = stage(
        map_batches(
            labelled,
            _featurize_batches,
            "lot long, label double, n_lines long, shapes binary",
        )
    )

    row_hashes, remaining_lines = [], max_lines
    for row_hash, n_lines in (
        features.select("lot", "n_lines")
        .distinct()
        .orderBy("lot")
        .limit(max_documents)
        .collect()
    ):
        if n_lines <= remaining_lines:
            row_hashes.append(row_hash)
            remaining_lines -= n_lines
    if not row_hashes:
        return LineModel()
    sample_keys = F.broadcast(
        documents.sparkSession.createDataFrame(pa.table({"lot": row_hashes}))
    )
    sample = sorted(features.join(sample_keys, "lot").dropDuplicates(["lot"]).collect())
    lines = Lines.joined(
        [
            np.frombuffer(row.shapes, np.float32).reshape(-1, len(SHAPE_FEATURES))
            for row in sample
        ]
    )
    return fit_line_model(lines, np.array([row.label for row in sample]))


def score_quality(documents: DataFrame, model: LineModel) -> DataFrame:
    """Return each row's ``doc_id``, quality ``score`` from 0 to 1, and ``line_scores``.

    A line score is the probability that the line is high quality. A null or empty text is scored as one empty line.
    """
    schema = "doc_id long, score double, line_scores array<float>"
    return map_batches(texts(documents), partial(_score_batches, model=model), schema)


def _extract_lines(batch: pa.RecordBatch) -> Lines:
    return Lines.of(batch["text"].cast(pa.large_binary()).to_pylist())


def _featurize_batches(batches: Batches) -> Batches:
    for batch in split_text_batches(batches, _MAX_BATCH_BYTES):
        lines = _extract_lines(batch)
        shapes = to_binaries(
            lines.shapes.ravel(), sizes_to_offsets(lines.counts * len(SHAPE_FEATURES))
        )
        yield pa.record_batch(
            {
                "lot": batch["lot"],
                "label": batch["label"],
                "n_lines": lines.counts,
                "shapes": shapes,
            }
        )


def _score_batches(batches: Batches, model: LineModel) -> Batches:
    for batch in split_text_batches(batches, _MAX_BATCH_BYTES):
        lines = _extract_lines(batch)
        probs = model.line_quality(lines)
        score = document_quality(lines, probs)
        line_scores = to_lists(probs.astype(np.float32), sizes_to_offsets(lines.counts))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": score, "line_scores": line_scores}
        )
