"""Small test corpora with edge-case rows and column names that collide with the operators' own."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cagebook.llm.tables import TABLE_SCHEMAS
from tests.helpers import create_arrow_table

COLLIDING_COLUMNS = (
    "doc key_id key_hash _key_hash size kept fingerprint lines firsts count n_words place tokens"
    " host verdict coded licenses secrets n_tokens a.b"
).split()


def doc(doc_id: int | None, text: str | None, lang="en", source="web") -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def generate_text(seed: int, n_words: int, per_line: int = 20) -> str:
    """Generate synthetic text from random syllables."""
    rng = random.Random(seed)
    syllables = "th er on an re he in ed nd ha at en es or nt".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[n : n + per_line]) for n in range(0, n_words, per_line)
    )


def make_near_duplicates(row: dict, ids: range, changed_words: int = 0) -> list[dict]:
    """Return one synthetic copy of ``row`` per ID, each with ``changed_words`` words replaced."""
    copies = []
    for doc_id in ids:
        words = row["text"].split(" ")
        for position in random.Random(doc_id).sample(range(len(words)), changed_words):
            words[position] = generate_text(doc_id + position, 1)
        copies.append(doc(doc_id, " ".join(words), row["lang"], row["source"]))
    return copies


EDGE_CASE_DOCS = [
    doc(9000, None),
    doc(9001, ""),
    doc(9002, " \t\r\n\x0b\x0c\n"),
    doc(9003, "One"),
    doc(9004, generate_text(1, 60), lang=None, source=None),
    *[doc(9005, generate_text(2, 60))] * 3,
    doc(9006, generate_text(2, 60), source="other"),
    doc(9007, generate_text(3, 60)),
    doc(9007, generate_text(4, 60)),
    doc(
        9008, "É\u00a0É\x1cé \U0001f600\x00 \u2581a  #b\r\n" * 3 + generate_text(5, 40)
    ),
    doc(9009, generate_text(6, 40_000, per_line=9_000) + "\n" + "x" * 50_000),
    doc(None, generate_text(7, 60)),
    doc(None, generate_text(8, 60)),
    doc(None, None, None, None),
]


def add_colliding_columns(table: pa.Table) -> pa.Table:
    for name in COLLIDING_COLUMNS:
        table = table.append_column(name, pa.array(["own"] * len(table), pa.string()))
    return table


def documents(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(
        add_colliding_columns(create_arrow_table(TABLE_SCHEMAS["documents"], rows))
    )


def to_operator_input(rows) -> list[dict]:
    """Return the rows with the colliding columns that ``documents`` adds."""
    return [row | dict.fromkeys(COLLIDING_COLUMNS, "own") for row in rows]


def write_tables(directory: Path, **tables) -> str:
    for name, rows in tables.items():
        pq.write_table(
            add_colliding_columns(create_arrow_table(TABLE_SCHEMAS[name], rows)),
            directory / f"{name}.parquet",
        )
    return str(directory)
