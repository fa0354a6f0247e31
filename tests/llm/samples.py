"""Small test corpora. All texts are synthetic, including the low-quality and corrupted ones."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh64_intdigest

Row = tuple[int | None, str | None]

SYLLABLES = "ka lo mi ren tu sha vel on ist ür é bra do fen gi ho jul ny po que".split()
FUNCTION_WORDS = "the of and a to in is it".split()
# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "id",
    "tie",
    "result",
    "_2",
    "spans",
    "lines",
    "position",
    "point",
    "a.b",
    "TIE",
]


def generate_text(seed: int, num_words: int, line_words: int = 40) -> str:
    rng, parts = random.Random(seed), []
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(FUNCTION_WORDS) if rng.random() < 0.3 else word
        word = word.capitalize() if rng.random() < 0.1 else word
        parts += [word, " " if position % line_words else ".\n"]
    return "".join(parts[:-1])


def make_edge_case_rows() -> list[Row]:
    """Return rows with nulls, empty and long texts, duplicate texts, rows and IDs, and special characters."""
    shared_text = generate_text(1, 90)
    return [
        (5, shared_text),
        (5, shared_text),
        (3, shared_text),
        (
            7,
            generate_text(2, 60)
            + "\n"
            + shared_text[40:400]
            + "\n"
            + generate_text(3, 30),
        ),
        (7, generate_text(4, 50)),
        (None, generate_text(5, 45)),
        (None, shared_text),
        (None, None),
        (8, None),
        (9, ""),
        (10, " \t\n\x0b\x0c\r"),
        (11, "One"),
        (12, "one TWO"),
        (13, "ÉCOLE İ ß x y \x00 \x1c 漢字かな 😀👍🏽 é it's\r\nend\u0085 " * 9),
        (-4, "a" * 700),
        (2**53 + 1, generate_text(6, 30_000)),
        (2**53 + 2, "loop again " * 300),
    ]


def create_docs_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return tokenize(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def signed_hash(text: str | None) -> int:
    return (xxh64_intdigest((text or "").encode(), 42) + 2**63) % 2**64 - 2**63


def deduplicate_and_sort(rows: Iterable[Row]) -> list[Row]:
    """Return the distinct documents, sorted by ID (nulls last) and then by text hash."""
    return sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0, signed_hash(row[1]))
    )
