"""Synthetic documents for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CLASHING_NAMES = (
    "block bucket start end spans n_removed n_bytes n_words digest bands tile copies root seed id words size piece "
    "rank length ids score license lines token tokens items rule verdict confidence n_items count position _spread"
).split()


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str = DOCS_SCHEMA
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghé日"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, 11))) for _ in range(n_words)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    edit_indices = set(rng.sample(range(len(words)), n_edits))
    return [
        f"x{rng.randrange(10**6)}" if index in edit_indices else word
        for index, word in enumerate(words)
    ]


def repetitive_documents(seed: int) -> list[tuple[int | None, str | None]]:
    """Generate documents with random ids.

    Includes exact duplicates, shared passages, a very frequent line, periodic texts, a long text and edge cases.
    """
    rng = random.Random(seed)
    passages = [random_words(rng, 70) for _ in range(4)]
    common_line = random_words(rng, 20)
    texts = [
        None,
        "",
        " \t\n",
        "short",
        "a " * 700,
        "a " * 300,
        "ab" * 200,
        *[" ".join(passages[0])] * 25,
    ]
    for _ in range(40):
        words = (
            random_words(rng, 15)
            + common_line
            + replace_random_words(rng, rng.choice(passages), rng.randrange(3))
        )
        texts.append(
            "".join(
                word + rng.choice([" "] * 40 + ["\n", " \x0b", "\u00a0"])
                for word in words
            )
        )
    texts.append(" ".join(random_words(rng, 33_000) + passages[1] + passages[2] * 2))
    rows = list(zip(rng.sample(range(-20, 500), len(texts)), texts, strict=True))
    return [
        *rows,
        rows[10],
        (rows[40][0], " ".join(passages[3])),
        (None, " ".join(passages[0])),
    ]


def texts_by_id(rows: Iterable[Sequence]) -> dict[int, str]:
    """Map each non-null id to its lexicographically greatest text, ordered by id."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
