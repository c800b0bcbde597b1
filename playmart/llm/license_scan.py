"""Licence detection by hashing canonicalized text, using only built-in Spark functions.

Canonicalization loosely follows the SPDX matching guidelines: it ignores case, punctuation, whitespace, list
numbering, copyright lines and spelling variants. Any other change in wording prevents a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.license_catalog import load_built_in_licenses
from playmart.operators.joins import broadcast_if_small

# Maps words and stems that are equivalent in licence text to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Matches comment markers and other decoration before the first word of a line.
_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n(©]*+"
# Matches a copyright notice, but not a wrapped line of licence text that happens to start with "copyright" or "(c)".
_COPYRIGHT_PATTERN = r"(?:copyright[ \t:]*+(?:\(c\)|[©\d<\[{])|\(c\)[ \t]*+\d|©)[^\n]*+"
_RIGHTS_RESERVED_PATTERN = rf"\n{_LINE_PREFIX_PATTERN}all rights reserved"
_LIST_NUMBER_PATTERN = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]++(?=\S)"
_IGNORED_PATTERN = rf"\n{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}(?:{_RIGHTS_RESERVED_PATTERN})?|{_LIST_NUMBER_PATTERN})"


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Match each document's full ``text``, and each complete paragraph and line, against known licence texts.

    ``known_licenses`` has ``license`` and ``text`` columns and defaults to :func:`load_built_in_licenses`. If
    several licences share a canonical text, the identifier that sorts first is used.

    Null or empty text hashes as the empty string and never matches. Long texts are not truncated. Rows with the
    same ``doc_id``, including null, are aggregated into one row with their minimum digest. Empty input gives empty
    output, and other columns are ignored.

    Returns:
        One row per ``doc_id``: the SHA-256 ``digest`` of its canonical text; ``is_license_text``, true if the full
        text is a licence; ``license``, the longest match or null; and all matching ``licenses``, sorted.
    """
    known_licenses = (
        load_built_in_licenses(docs.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    texts = (
        known_licenses.select("license", canonicalize_text(F.col("text")).alias("unit"))
        .dropna()
        .filter("unit <> ''")
    )
    license_digests = texts.groupBy(F.sha2("unit", 256).alias("digest")).agg(
        F.min("license").alias("license")
    )

    canonical_docs = docs.select(
        "doc_id", canonicalize_lines(F.col("text")).alias("lines")
    )
    parts = F.concat(
        F.array("lines"),
        F.array_remove(F.split("lines", "\n\n"), F.col("lines")),
        F.split("lines", "\n"),
    )
    segments = canonical_docs.select(
        "doc_id", F.posexplode(parts).alias("place", "part")
    )
    segments = segments.select(
        "doc_id",
        (F.col("place") == 0).alias("whole"),
        F.replace("part", F.lit("\n")).alias("unit"),
    )
    hashed = segments.select(
        "doc_id",
        "whole",
        F.octet_length("unit").alias("size"),
        F.sha2("unit", 256).alias("digest"),
    )
    matched = hashed.join(broadcast_if_small(license_digests), "digest", "left").filter(
        "whole OR license IS NOT NULL"
    )
    return matched.groupBy("doc_id").agg(
        F.expr("min(digest) FILTER (WHERE whole) AS digest"),
        F.expr("any(whole AND license IS NOT NULL) AS is_license_text"),
        F.expr("min(struct(-size, license)) FILTER (WHERE license IS NOT NULL)")[
            "license"
        ].alias("license"),
        F.expr("sort_array(collect_set(license)) AS licenses"),
    )


def canonicalize_text(text: Column) -> Column:
    """Normalize text to the alphanumeric canonical form used for licence matching."""
    return F.replace(canonicalize_lines(text), F.lit("\n"))


def canonicalize_lines(text: Column) -> Column:
    """Normalize text to its canonical form, preserving line breaks."""
    canonical = F.regexp_replace(
        F.lower(F.concat(F.lit("\n"), F.coalesce(text, F.lit("")))),
        _IGNORED_PATTERN,
        "\n",
    )
    for variant, replacement in EQUIVALENT_SPELLINGS.items():
        canonical = F.replace(canonical, F.lit(variant), F.lit(replacement))
    return F.regexp_replace(canonical, r"[^\p{L}\p{N}\n]+", "")
