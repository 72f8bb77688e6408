"""Scan texts for credentials, using a trigram index so that most rules can skip most documents.

The corpus is split into shards of a few hundred documents, each with its own inverted index. A rule's trigram
query selects the candidate documents in a shard, and its regular expression runs only on those. A rule with no
required trigrams runs on every document. Postings are co-located with their texts, so neither indexing nor
verification requires a shuffle.

``scan_secrets`` does both in one pass. To try new rules without reindexing, persist the output of
``index_documents`` and run ``scan_index`` on it. Both scans return each row's ``doc_id`` and ``spans`` (``kind``,
``start`` and exclusive ``end`` in code points), sorted by start and then by rule order. Null and empty texts have
no spans.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from flowlens.llm.arrays import split_text_batches, to_binaries, to_bytes, to_lists
from flowlens.llm.corpus import texts
from flowlens.llm.tasks import Batches, map_batches
from flowlens.llm.trigram_index import MAX_TEXTS, TrigramIndex
from flowlens.llm.trigram_query import build_trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags leftmost non-overlapping ``pattern`` matches whose ``group`` length is >= ``min_length``."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Return the (start, end) offsets of each full match in ``text``."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        )


# Provider-agnostic patterns for likely secrets.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Published formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY( BLOCK)?-----([\w\s+/=]*-----END [A-Z ]+-----)?",
    ),
    SecretRule("github_token", r"\b(gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("gitlab_token", r"\bglpat-[\w-]{20,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("npm_token", r"\bnpm_[A-Za-z0-9]{36}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bauthorization: *(bearer|basic) +[\w.~+/-]{16,}=*"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]{3,}@"),
)
RULES = (*GENERIC_RULES, *FORMAT_RULES)

_SHARD_BYTES = 2 * 2**20
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_FINDINGS_SCHEMA = pa.schema({"doc_id": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})
_SHARD_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "texts": pa.list_(pa.string()),
        "trigrams": pa.list_(pa.int32()),
        "postings": pa.list_(pa.binary()),
    }
)

_Shard = tuple[pa.Array, pa.Array, TrigramIndex]


def scan_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Index and scan every row in one pass."""
    return map_batches(
        texts(documents),
        lambda batches: _scan(_build_shards(batches), rules),
        from_arrow_schema(_FINDINGS_SCHEMA),
    )


def index_documents(documents: DataFrame) -> DataFrame:
    """Return one row per shard with its ``doc_ids``, ``texts``, ``trigrams`` and per-trigram ``postings``."""
    return map_batches(
        texts(documents),
        lambda batches: map(_serialize_shard, _build_shards(batches)),
        from_arrow_schema(_SHARD_SCHEMA),
    )


def scan_index(index: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Scan the shards produced by ``index_documents``."""
    shards = index.select(*_SHARD_SCHEMA.names)
    return map_batches(
        shards,
        lambda batches: _scan(_deserialize_shards(batches), rules),
        from_arrow_schema(_FINDINGS_SCHEMA),
    )


def _build_shards(batches: Batches) -> Iterator[_Shard]:
    for batch in split_text_batches(batches, _SHARD_BYTES):
        for start in range(0, len(batch), MAX_TEXTS):
            rows = batch.slice(start, MAX_TEXTS)
            yield rows["doc_id"], rows["text"], TrigramIndex.of(rows["text"])


def _serialize_shard(shard: _Shard) -> pa.RecordBatch:
    doc_ids, doc_texts, index = shard
    columns = (
        doc_ids,
        doc_texts,
        index.trigrams,
        to_binaries(index.postings, index.offsets),
    )
    return pa.record_batch(
        [to_lists(values, [0, len(values)]) for values in columns], _SHARD_SCHEMA
    )


def _deserialize_shards(batches: Batches) -> Iterator[_Shard]:
    for batch in batches:
        for row in zip(*batch.columns):
            doc_ids, doc_texts, trigrams, postings = (cell.values for cell in row)
            yield doc_ids, doc_texts, TrigramIndex(
                len(doc_texts), trigrams.to_numpy(), *to_bytes(postings)
            )


def _scan(shards: Iterable[_Shard], rules: Sequence[SecretRule]) -> Batches:
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    for doc_ids, doc_texts, index in shards:
        spans = [[] for _ in range(index.size)]
        for rule, query in zip(rules, queries):
            for doc_idx in index.candidates(query).tolist():
                spans[doc_idx] += [
                    (rule.kind, *span)
                    for span in rule.spans(doc_texts[doc_idx].as_py())
                ]
        yield pa.record_batch(
            [
                doc_ids,
                [sorted(doc_spans, key=lambda span: span[1]) for doc_spans in spans],
            ],
            _FINDINGS_SCHEMA,
        )
