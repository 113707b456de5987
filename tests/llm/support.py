"""Small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_arrow_table, table

DOCUMENT_TYPES = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
# Names that operators use for output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    document original words lines keys windows N_WORDS failure_bits kept result scored signals votes quality_score
    found spans masked_text masked scan matches slot shard block bucket token_ids pool start fingerprint root id
    row_hash place count component_id minima dense hash a.b
""".split()


def generate_prose(seed: int, num_words: int = 200) -> str:
    """Generate synthetic sentences that statistically resemble clean text."""
    rng = Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in", "that"])
        return "".join(
            rng.choice("bfgklmrtvz") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    sentences = [
        " ".join(generate_word() for _ in range(10)).capitalize() + "."
        for _ in range(num_words // 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "a a a a",
    "a b c x a b c",
    "same\nsame\n\n \n \nsame \nsame",
    "no\u00a0break\u2003em\x1cfile\x85next\x00nul",
    "İ ẞ É 😀 漢字 e\u0301 K \U0010ffff\u0558's",
    "it's we'll  I'M 12 345 <|endoftext|> #*$%&|<> \n\n x  ",
]
# Covers null and duplicate ids, duplicate rows, and a very long text, word and whitespace run.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_prose(1)),
    (None, None),
    (100, generate_prose(2)),
    (100, generate_prose(2)),
    (100, generate_prose(3)),
    (-(2**63), generate_prose(4, 60_000)),
    (2**63 - 1, "ab" * 50_000 + " " * 20_000 + "7" * 20_000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows)


def create_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    return [row[0] for row in df.orderBy("doc_id").select(column).collect()]


def write_documents(folder: Path, texts: Iterable[str | None]) -> str:
    rows = (
        {"doc_id": i, "text": text, "n_chars": len(text or "")}
        for i, text in enumerate(texts)
    )
    pyarrow.parquet.write_table(
        create_arrow_table(DOCUMENT_TYPES, rows), folder / "documents.parquet"
    )
    return str(folder)


def read_texts(folder: str | Path) -> dict[int, str]:
    rows = pyarrow.parquet.read_table(f"{folder}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}
