"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Intermediate and output column names used by the operators, which may collide with input columns.
CONFLICTING_COLUMNS = (
    "key",
    "digest",
    "spans",
    "size",
    "copies",
    "place",
    "score",
    "node",
    "data",
    "kept",
    "ids",
    "label",
)

_SYLLABLES = "ta re on in he an ou st ble ing tion é ü".split()


def generate_text(n_words: int, seed: int) -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices((" ", ". ", ".\n"), (30, 2, 1))[0] for word in words
    ).rstrip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def replace_word(text: str, index: int, replacement: str) -> str:
    words = split_words(text)
    return " ".join([*words[:index], replacement, *words[index + 1 :]])


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n\x0b\x0c ", None),
    (4, generate_text(120, 4), "b"),
    (4, generate_text(120, 4), "b"),
    (5, generate_text(90, 5), None),
    (5, generate_text(70, 6), "é"),
    (None, generate_text(60, 7), "B"),
    (None, None, None),
    (-6, generate_text(60_000, 8), "a"),
    (7, "x" * 5_000, "b"),
    (8, "日本語のテキスト 🙂 naïve\x00zero wide", "b"),
    (2**62, "one", "a"),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(id, text[, source])`` tuples, adding a column for each name in ``CONFLICTING_COLUMNS``."""
    rows = [(*row, "web")[:3] for row in rows]
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array([row[2] for row in rows], pa.string()),
        "n_chars": pa.array(
            [row[1] and len(row[1]) or None for row in rows], pa.int64()
        ),
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))
