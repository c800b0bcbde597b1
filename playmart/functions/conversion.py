"""Strict casts from raw strings to declared column types.

The functions return SQL strings. A load combines them over dozens of columns, and one parsed expression is much
cheaper to build than hundreds of Column objects.
"""

from __future__ import annotations

from playmart.functions.times import EPOCH

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
# Matches zero with any exponent, or a number so small that rescaling it would stall a task for hours.
ZERO_OR_UNDERFLOW_PATTERN = r"\A *[+-]?[0.]++[eE]|[eE]-0*+[0-9]{5}"

# Epoch millisecond bounds for the years 1 to 9999, inclusive.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999


def get_decimal_scale(data_type: str) -> int | None:
    """Return the decimal scale used when loading a number, or None if the type does not accept fractions."""
    if data_type == "timestamp_ntz":
        return 0
    if data_type.startswith("decimal"):
        return int(data_type.rstrip(")").rpartition(",")[2])
    return None


def try_cast_sql(raw_expr: str, data_type: str) -> str:
    """Build SQL that casts ``raw_expr`` to ``data_type``, yielding null for blank, invalid or out-of-range values.

    Integers are digits with an optional sign. Decimals may have an exponent and are rounded half away from zero.
    Timestamps are parsed as epoch milliseconds.
    """
    if data_type == "string":
        return raw_expr
    if data_type in INTEGER_TYPES:
        return f"try_cast(if({raw_expr} RLIKE r'{INTEGER_PATTERN}', {raw_expr}, NULL) AS {data_type})"
    if data_type.startswith("decimal"):
        number = f"if({raw_expr} RLIKE r'{ZERO_OR_UNDERFLOW_PATTERN}', '0', {raw_expr})"
        return f"try_cast(if({raw_expr} RLIKE r'{DECIMAL_PATTERN}', {number}, NULL) AS {data_type})"
    if data_type == "timestamp_ntz":
        millis = f"CAST({try_cast_sql(raw_expr, 'decimal(18,0)')} AS BIGINT)"
        in_range = f"{millis} >= {MIN_EPOCH_MILLIS} AND {millis} <= {MAX_EPOCH_MILLIS}"
        return f"if({in_range}, timestampadd(MILLISECOND, {millis}, {EPOCH}), NULL)"
    raise ValueError(f"cannot load text into a column of type {data_type}")


def cast_failed_sql(raw_expr: str, cast_expr: str) -> str:
    """Build a SQL predicate that is true when ``raw_expr`` is not blank but ``cast_expr`` is null."""
    return f"({cast_expr} IS NULL AND trim({raw_expr}) <> '')"
