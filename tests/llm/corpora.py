"""Small test corpora. All texts are synthetic, including the malformed ones."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import product

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordloom.sources.tables import create_small_dataframe

SYLLABLES = ("ka", "lo", "mi", "ne", "pu", "ra", "sé", "ti", "vo", "zü", "an", "or")
WORDS = ["".join(parts) for n in (1, 2, 3) for parts in product(SYLLABLES, repeat=n)]

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row document start stop length ids sequence_id offset anchor count node digest keeper stays "
    "score quality n_tokens n_lines n_dropped dropped lines kept component_id first space item "
    "content payload _hash _row _block _words _salt _key odd.name"
).split()


def generate_text(n_words: int, seed: object) -> str:
    """Generate sentences of random words, deterministically for a given seed."""
    words = random.Random(str(seed)).choices(WORDS, k=n_words)
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    """Apply ``n_edits`` random word insertions, deletions or substitutions to the text."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for pos in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        words[pos : pos + 1] = rng.choice(
            [[], [f"x{seed}y{pos}"], [words[pos], f"x{seed}y{pos}"]]
        )
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with nulls, empty and very long texts, ties, and duplicate rows and IDs."""
    duplicate_text = generate_text(90, "twice")
    shared_text = generate_text(80, "shared")
    long_text = "\n".join(generate_text(400, n) for n in range(60))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "ONE"),
        (6, duplicate_text),
        (6, duplicate_text),
        (7, generate_text(70, "a")),
        (7, generate_text(70, "b")),
        (None, shared_text),
        (None, generate_text(60, "unnamed")),
        (None, None),
        (None, None),
        (8, shared_text),
        (-9, long_text),
        (2**63 - 1, f"{long_text}\n{generate_text(30, 'tail')}"),
        (10, "a" * 5_000),
        (11, "The " * 900),
        (12, "😀 日本語 é  x\x00y <|endoftext|> <s> ▁ it's  \n\n  done. " * 12),
    ]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with internal names."""
    columns = StructType.fromDDL(schema).names
    df = create_small_dataframe(
        spark, (dict(zip(columns, row)) for row in rows), schema
    ).repartition(3)
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in columns
        ),
    )


def create_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return table(spark, rows, "doc_id long, text string")


def add_extra_columns(rows: Iterable[tuple]) -> list[tuple]:
    """Append the extra column values that :func:`create_corpus_df` adds to each row."""
    return [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows]


def read_table_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of tuples."""
    rows = pq.read_table(
        f"{folder}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
