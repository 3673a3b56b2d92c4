"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.tables import SCHEMAS
from lakemart.sources.tables import table_path
from tests.support import make_arrow_table, frame

SYLLABLES = "ka lo mi ren tas vu né bo ßel ion pra du ché wen ox il".split()
EDGE_CASE_FRAGMENTS = [
    *"ab.é🙂梦'",
    *[
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x0b",
        "\0",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x85",
    ],
    *["the", "'s", "ing", "12", "à", "<|endoftext|>", "<s>"],
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "word",
    "é 🙂 梦\0",
    "x" * 50_000,
    "a " * 30_000,
    "\n" * 1_000,
]
# Names that collide with the operators' internal columns, plus some that are hard to quote.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "_key",
    "_salt",
    "count",
    "label",
    "starts",
    "best",
    "a.b",
    "twice",
    "twice",
]


def prose(seed: int, n_words: int = 120) -> str:
    """Generate lines of sentences from synthetic words. Texts from different seeds have no passages in common."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        starts_sentence = not words or "." in words[-1]
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        words.append((word.capitalize() if starts_sentence else word) + separator)
    return "".join(words).strip()


def generate_edge_case_texts(n_texts: int) -> list[str]:
    """Generate short random strings that mix whitespace, Unicode scripts and special tokens."""
    rng = random.Random(1)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 30)))
        for _ in range(n_texts)
    ]


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    words = prose(seed).split()
    variants = (
        [f"{word.upper()}!!" for word in words],
        [f"{word}$$$" for word in words],
        [f"{w} |" for w in words],
    )
    return " ".join(variants[seed % 3])


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` random words with tokens unique to the seed and position."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, matching the operators' definition of a word."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return frame(spark, "doc_id bigint, text string", rows)


def make_labels_df(spark: SparkSession, rows: Iterable[tuple[int, int]]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, label)`` tuples."""
    return frame(spark, "doc_id bigint, label int", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each of ``CONFLICTING_COLUMN_NAMES``, with the column name as its value."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all text tables to ``folder`` as Parquet. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)
