"""Text normalization for name matching, and user agent parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_case(text: Column | str) -> Column:
    """Trim leading and trailing spaces and convert to lowercase."""
    return F.lower(F.trim(text))


def normalize_unicode(text: Column | str) -> Column:
    """Apply :func:`normalize_case`, then Unicode NFC normalization.

    Spark has no built-in NFC function, so this calls ICU, the library behind its collations, inside the JVM.
    ASCII text is already in NFC and skips that call.
    """
    lowercased = normalize_case(text)
    nfc_text = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), lowercased, F.lit(False)
    )
    return F.when(F.octet_length(text) != F.length(text), nfc_text).otherwise(
        lowercased
    )


def platform(user_agent: Column | str) -> Column:
    """Extract the platform (the first entry in parentheses) from a user agent, or null if there is none."""
    return F.nullif(F.trim(F.regexp_extract(user_agent, r"\(([^;)]*)", 1)), F.lit(""))
