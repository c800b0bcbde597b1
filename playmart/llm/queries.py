"""Queries that run each operator with its production settings on the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import language_id
from playmart.llm.chat import audit_windows, format_conversations
from playmart.llm.decontamination import flag_contaminated
from playmart.llm.jaccard_join import cluster_similar_documents
from playmart.llm.license_scan import scan_licenses
from playmart.llm.neighbours import find_nearest_neighbours
from playmart.llm.packing import pack_documents
from playmart.llm.substring_dedup import remove_repeated_words
from playmart.llm.suffix_dedup import remove_repeated_bytes
from playmart.llm.tokenization import load_vocabulary
from playmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    apply_site_rules,
    classify_urls,
    mine_rules,
)

SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)

# DuckDB reference query for ``repeated_word_removal``, independent of the Spark implementation.
REPEATED_WORD_REMOVAL_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT doc_id, word, place, place + 49 <= n_words AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id,
       count(word) AS n_words,
       count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the site rules, falling back to mined rules.

    For rule mining, each page is labelled by its matching site rule, falling back to the ``labels`` row with the
    same id, where toxic or low-quality pages count as blocked.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id AS page_id", "toxic = 1 OR quality = 0 AS bad"
    )
    labelled = apply_site_rules(pages, SITE_RULES).join(labels, "page_id", "left")
    mined_rules = mine_rules(
        labelled.select(
            "url", F.coalesce(F.col("verdict") == BLOCK, "bad").alias("blocked")
        )
    )
    return classify_urls(pages, mined_rules, SITE_RULES).drop("url")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licence texts and notices in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-word n-gram with a benchmark item, allowing up to two substitutions."""
    flagged = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select("doc_id", "contaminated", "n_items", "longest_overlap")


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later copies of 100-byte substrings and return per-document counts and a hash of the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return per-document counts and a hash of the cleaned text."""
    deduplicated = remove_repeated_words(read_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count, at a Jaccard threshold of 0.8 on 5-word shingles."""
    return cluster_similar_documents(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), load_vocabulary())
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained with 25% of the documents held out."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 4 = 2")
    )
    predictions = language_id.identify_languages(
        docs, language_id.train(docs.filter("NOT held_out"))
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "lang_pred", "score", "size(spans) AS n_spans"
    )


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations into 1,024-token windows, then recover their digests from those windows."""
    return audit_windows(format_conversations(conversations, load_vocabulary()))
