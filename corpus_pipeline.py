"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
the columns of ``documents``. The data folder ``sf_dir`` contains ``documents.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (
    decontamination,
    jaccard_join,
    language_id,
    packing,
    suffix_dedup,
)
from playmart.llm.frames import settle
from playmart.llm.queries import read_table
from playmart.llm.tokenization import load_vocabulary
from playmart.session import release

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled rows and drop texts that are null, have no letters or match no language.

    Unlabelled rows are scored like any other. If no row is labelled, the model is empty and all rows are dropped.
    """
    return language_id.filter_by_language_score(
        docs.select(DOCUMENT_COLUMNS), language_id.train(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Drop null ids and keep texts without words."""
    return jaccard_join.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated 100-byte substrings, and drop documents that become empty.

    Texts that were already null or empty are unchanged. Rows are deduplicated by id, and null ids are dropped.
    """
    cleaned = suffix_dedup.remove_repeated_bytes(docs.select(DOCUMENT_COLUMNS))
    filtered = cleaned.filter("n_removed = 0 OR n_removed < n_bytes")
    return filtered.withColumn(
        "n_chars", F.expr("if(n_removed > 0, length(text), n_chars)")
    ).select(DOCUMENT_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of each document that overlaps the benchmark. Null, empty and short texts are kept."""
    return decontamination.decontaminate(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the ids into 1,024-token sequences. A null or empty text yields one end token."""
    return packing.pack_documents(docs, load_vocabulary())


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = settle(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
