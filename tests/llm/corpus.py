"""Builders for small test corpora. All text is synthetic, including deliberately corrupted text."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "_0 a.b count cuts epoch key label leaves piece row score size text_hash tie values"
)

_VOCABULARY = list(
    map("".join, product("bdfgklmnprst", "aeiouäé", ("n", "rt", "la", "mos")))
)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: random.Random, words: int) -> str:
    """Generate random text in eight-word sentences."""
    return " ".join(rng.choice(_VOCABULARY) + "." * (n % 8 == 7) for n in range(words))


def generate_low_quality_text(rng: random.Random, words: int) -> str:
    """Generate text that is either symbol-heavy or uppercase with exclamation marks."""
    text = generate_prose(rng, words)
    return (
        text.replace(" ", "### ")
        if rng.random() < 0.5
        else text.upper().replace(" ", "!! ")
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random word-level deletions, substitutions and insertions to the text."""
    words = text.split()
    for _ in range(num_edits):
        pos, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 0), (1, 1), (0, 1)]
        )
        words[pos : pos + num_removed] = [f"x{rng.randrange(10**6)}"] * num_added
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return create_df(spark, full_rows, DOCUMENTS_SCHEMA)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, and duplicate rows/IDs."""
    rng = random.Random(0)
    duplicate_row = (5, generate_prose(rng, 40), "en", "web")
    return [
        (1, None, None, None),
        (2, "", "en", "web"),
        (3, " \n\t\r\n", "de", ""),
        (4, generate_prose(rng, 250_000), "en", "web"),
        duplicate_row,
        duplicate_row,
        (5, generate_prose(rng, 40), None, "books"),
        (None, generate_prose(rng, 40), "en", None),
        (6, "é" * 600_000, "fr", "web"),
        (-7, "日本語 😀 a\N{NO-BREAK SPACE}b \0 İ", "ja", "web"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMN_NAMES``, with its own name as a literal value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES.split())
    )
