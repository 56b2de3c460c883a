"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deedmart.session import create_local_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One\N{NO-BREAK SPACE}word \N{HOUSE BUILDING} É\0",
    "x" * 3_000,
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "bucket",
        "component",
        "copies",
        "count",
        "draw",
        "host",
        "kept",
        "key",
        "length",
        "measures",
        "offset",
        "path",
    ),
    *(
        "place",
        "rate",
        "row",
        "rule",
        "score",
        "shard",
        "size",
        "spans",
        "start",
        "target",
        "token",
        "toxic",
    ),
    *("trial", "verdict"),
)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(num_edits):
        index, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[index : index + num_removed] = random_words(rng, num_added)
    return words


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus one with a dot in its name."""
    return df.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMNS, "with.dot")}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows, with extra conflicting columns."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    )


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of a Parquet table without Spark."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def uses_python_workers(df: DataFrame, capsys) -> bool:
    """Return whether the physical plan of ``df`` sends data to Python workers."""
    df.explain()
    return bool(re.search("Python|Pandas|Arrow", capsys.readouterr().out))
