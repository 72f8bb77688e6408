"""Small test corpora. All text, addresses, numbers and credentials are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row row_key text_hash owner digest line lines dropped number n_lines fingerprint leader component_id segment "
    "ordinal start end length piece group rank offset spans kind pattern found kept score label quality shard"
).split()

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa ze an er is on ul sch tion ment".split()
_COMMON_WORDS = "the of and to a in is that it with".split()


def prose(words: int, seed: int) -> str:
    """Generate one line of synthetic sentences with a compression ratio close to that of natural language."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.4
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        )

    return " ".join(
        (
            generate_word().capitalize()
            if i % 9 == 0
            else generate_word() + "." * (i % 9 == 8)
        )
        for i in range(words)
    )


BENCHMARK_PASSAGE = prose(30, seed=100)
FOOTER = "Subscribe to our newsletter"

EDGE_CASE_BENCHMARK = [
    (10, BENCHMARK_PASSAGE),
    (9, " ".join(BENCHMARK_PASSAGE.split()[5:25]).upper()),
    (9, "Déjà vu"),
    (2, "quoth"),
    (2, "quoth"),
    (None, "nevermore"),
    (3, None),
    (4, "?!"),
]
EDGE_CASE_DOCUMENTS = [
    (0, None),
    (1, ""),
    (2, " \t\r\n\x0b\x0c\n"),
    (3, "Quoth"),
    (4, "déjà  VU"),
    (-5, f"{prose(80, 1)}\n{FOOTER}\nshort\n{FOOTER}"),
    (6, f" {FOOTER.upper()}\r\nshort\n{prose(80, 2)}\n"),
    (7, f"{prose(40, 3)} {BENCHMARK_PASSAGE} {prose(40, 4)}"),
    (7, f"{prose(40, 3)} {BENCHMARK_PASSAGE} {prose(40, 4)}"),
    (8, f"{prose(900, 5)} {BENCHMARK_PASSAGE}"),
    (8, f"{prose(70, 6)}\n{FOOTER}"),
    (9, f"{prose(900, 5)} {BENCHMARK_PASSAGE} again"),
    (None, f"{prose(60, 7)}\n{FOOTER}\nA line without an owner"),
    (None, "A line without an owner\nnevermore"),
    (None, None),
    (10, "ÉCOLE D'ÉTÉ 🙂 ΣΊΣΥΦΟΣ İ K x  y\x00z\x1c w\x85 v <|endoftext|> it's"),
    (11, "école d'été 🙂 σίσυφος\n123456789\n🙂🙂🙂🙂🙂🙂🙂🙂🙂"),
    (12, "123456789\n🙂🙂🙂🙂🙂🙂🙂🙂🙂\nReleased under the MIT License."),
    (13, "spam and eggs " * 400),
    (
        14,
        "🙂 a@b.c@d.e x@y.z+w@v.u 4111111111111111@mail.example.org 256.1.1.1 1.2.3.4.5 0001.002.0.255 a@b",
    ),
    (
        15,
        "+1 (017) 555-0100. +12 +4111 1111 1111 1111 4111-1111-1111-1112 +30569309025904 +1 10.20.30.40 99",
    ),
    (
        16,
        f"🙂 TOKEN = '{'ab12' * 10}' Api_Key:short secret=password=abcdefgh AKIA{'X7' * 8} AKIA1 ſecret=12345678",
    ),
    (17, "\n".join(prose(12, seed % 700) for seed in range(3_000))),
    (18, f"{'x' * 3_000} {'7' * 20_000} {'1 ' * 9_000}"),
    (2**63 - 2, f"{FOOTER}\n{prose(60, 8)}"),
]
EDGE_CASE_LABELS = [
    (-5, 1),
    (6, 1),
    (6, 1),
    (7, 1),
    (8, 0),
    (8, 1),
    (9, 1),
    (13, 0),
    (0, 0),
    (17, None),
    (None, 0),
    (99, 7),
]


def write_corpus(
    folder: Path,
    documents: Sequence[tuple],
    benchmark: Iterable[tuple] = (),
    labels: Iterable[tuple] = (),
) -> str:
    """Write a corpus to ``folder``. Documents span three files and include null metadata and ``CONFLICTING_COLUMNS``."""

    def build_table(rows: Iterable[tuple], **column_types: pa.DataType) -> pa.Table:
        return pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )

    (folder / "documents.parquet").mkdir(parents=True)
    extra_columns = dict.fromkeys(
        (*CONFLICTING_COLUMNS, "lang", "source"), pa.string()
    ) | {"n_chars": pa.int64()}
    for part in range(3):
        rows = [(*row, *CONFLICTING_COLUMNS) for row in documents[part::3]]
        table = build_table(rows, doc_id=pa.int64(), text=pa.string(), **extra_columns)
        pq.write_table(table, folder / "documents.parquet" / f"part-{part}.parquet")
    pq.write_table(
        build_table(benchmark, item_id=pa.int64(), text=pa.string()),
        folder / "benchmark.parquet",
    )
    pq.write_table(
        build_table(labels, doc_id=pa.int64(), quality=pa.int32()),
        folder / "labels.parquet",
    )
    return str(folder)


def read_pairs(data_dir: str, table: str = "documents") -> list[tuple]:
    """Read the first two columns of a table as tuples, without using Spark."""
    return list(
        zip(
            *(
                column.to_pylist()
                for column in pq.read_table(f"{data_dir}/{table}.parquet").columns[:2]
            )
        )
    )
