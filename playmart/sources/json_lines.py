"""Strict loading of JSON Lines files into typed columns.

Files are read as text and parsed with column expressions, because Spark's JSON reader cannot report why a record is
invalid, rejects quoted numbers and ignores text after the first object. Batch and streaming jobs share this code.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from playmart.filesystem import FileSystem
from playmart.functions.conversion import (
    cast_failed_sql,
    try_cast_sql,
    get_decimal_scale,
)
from playmart.functions.json_text import (
    JsonPath,
    extract_single_object,
    parse_with_sentinel,
    parse_path,
    quote_numbers,
    unquote_numbers_sql,
    extract_path_value,
)
from playmart.operators.constraints import (
    BAD_NUMBER,
    MALFORMED,
    VIOLATION_COLUMNS,
    Check,
    build_column_checks,
    with_first_violation,
)
from playmart.schema import Table
from playmart.sources.hidden_files import find_hidden_files, read_hidden_files

MAX_BATCH_BYTES = 16 * 1024**3

Folders = str | Sequence[str]


def read_lines(spark: SparkSession, folders: Folders) -> DataFrame:
    """Recursively read all files in ``folders``, including hidden ones, into ``file_path`` and ``line_text`` rows."""
    paths = [folders] if isinstance(folders, str) else list(folders)
    lines_df = _with_file_path(
        spark.read.option("recursiveFileLookup", True).text(paths)
    )
    hidden_files = find_hidden_files(spark, paths)
    return (
        lines_df.unionByName(read_hidden_files(spark, hidden_files))
        if hidden_files
        else lines_df
    )


def stream_lines(
    spark: SparkSession, folder: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the lines of files arriving in ``folder``, with the same columns as :func:`read_lines`.

    Spark's streaming file source skips hidden files, so this raises ``ValueError`` if any exist at startup.
    """
    if hidden_files := find_hidden_files(spark, [folder]):
        raise ValueError(
            f"a stream would miss {len(hidden_files)} hidden files, such as {min(hidden_files)}; rename them"
        )
    # By default Spark ignores a new file whose modification time is a week older than the newest it has seen.
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", maxBytesPerTrigger=batch_bytes
    )
    return _with_file_path(reader.text(folder))


def read_path_mapping(
    spark: SparkSession, file_path: str, table: Table
) -> dict[str, str]:
    """Read a mapping file ``{"jsonpaths": [...]}``, which lists one path per loaded column, in column order."""
    json_paths = json.loads(FileSystem(spark, file_path).read_text(file_path))[
        "jsonpaths"
    ]
    if len(json_paths) != len(table.loaded_columns):
        raise ValueError(
            f"{file_path} has {len(json_paths)} paths, but {table.name} loads {len(table.loaded_columns)} columns"
        )
    return dict(zip(table.loaded_columns, json_paths, strict=True))


def is_record() -> Column:
    """Return a predicate that is true for non-blank lines."""
    return F.expr("trim(line_text) <> ''")


def with_json_object(
    lines_df: DataFrame,
    output_col: str,
    schema: StructType | MapType,
    text_col: str = "line_text",
) -> DataFrame:
    """Add the parsed line as ``output_col``, which is null unless the line is exactly one JSON object."""
    return lines_df.withColumn(
        output_col, parse_with_sentinel(text_col, schema)
    ).withColumn(output_col, extract_single_object(output_col))


def parse_records(
    lines_df: DataFrame, table: Table, json_paths: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each non-blank line into the table's loaded columns and validate it.

    Args:
        lines_df: Rows with a ``line_text`` column. All input columns are preserved.
        table: The table definition that provides column types and constraints.
        json_paths: JSON path by column; a column without a valid path is null. By default each column maps to the
            top-level key of the same name. Keys are case-sensitive.

    Returns:
        The input columns, the typed columns, and the ``reason`` and ``column_name`` of the line's first violation.
    """
    if json_paths is None:
        column_paths = {name: (name,) for name in table.loaded_columns}
    else:
        column_paths = {
            name: parse_path(json_paths.get(name, "")) for name in table.loaded_columns
        }

    fields_df = _with_fields(
        lines_df.filter(is_record()), "_parsed", "line_text", column_paths
    )
    raw_text_df = _with_raw_field_text(fields_df, table, column_paths)
    typed_df = raw_text_df.selectExpr(
        "*",
        *(
            f"{try_cast_sql(f'`_text_{name}`', table.columns[name])} AS `{name}`"
            for name in column_paths
        ),
    )

    checks = [Check("_parsed IS NULL", MALFORMED, None)]
    for name in column_paths:
        if table.columns[name] != "string":
            checks.append(
                Check(cast_failed_sql(f"`_text_{name}`", f"`{name}`"), BAD_NUMBER, name)
            )
        checks += build_column_checks(table, name)
    return with_first_violation(typed_df, checks).select(
        *lines_df.columns, *column_paths, *VIOLATION_COLUMNS
    )


def require_valid_records(records_df: DataFrame) -> DataFrame:
    """Add an assertion that fails the query on an invalid record, regardless of which columns are selected."""
    message_sql = "concat_ws(' ', reason, column_name, 'in', file_path)"
    return records_df.filter(f"assert_true(reason IS NULL, {message_sql}) IS NULL")


def _with_file_path(text_df: DataFrame) -> DataFrame:
    lines_df = text_df.selectExpr("_metadata.file_path AS uri", "value AS line_text")
    path_sql = "if(contains(uri, '%'), url_decode(replace(uri, '+', '%2B')), uri)"
    return lines_df.selectExpr(f"{path_sql} AS file_path", "line_text")


def _with_fields(
    lines_df: DataFrame,
    output_col: str,
    text_col: str,
    column_paths: Mapping[str, JsonPath | None],
) -> DataFrame:
    """Add a struct with the text at each column's JSON path. All top-level keys are parsed in a single pass."""
    keys = sorted(
        {path[0] for path in column_paths.values() if path and len(path) == 1}
    )
    parsed_df = with_json_object(
        lines_df,
        output_col,
        StructType([StructField(key, StringType()) for key in keys]),
        text_col,
    )
    # Spark resolves struct fields case-insensitively, so rename them by position. The last field is the sentinel.
    positional_ddl = ", ".join(
        f"key_{position}: string" for position in range(len(keys) + 1)
    )

    def extract_field(path: JsonPath | None) -> Column:
        if path is None:
            return F.expr("string(NULL)")
        return (
            F.expr(f"{output_col}.key_{keys.index(path[0])}")
            if len(path) == 1
            else extract_path_value(text_col, path)
        )

    fields_struct = F.struct(
        *(extract_field(path).alias(column) for column, path in column_paths.items())
    )
    renamed_df = parsed_df.withColumn(
        output_col, F.expr(f"CAST({output_col} AS struct<{positional_ddl}>)")
    )
    return renamed_df.withColumn(
        output_col, F.when(F.isnotnull(output_col), fields_struct)
    )


def _with_raw_field_text(
    fields_df: DataFrame, table: Table, column_paths: Mapping[str, JsonPath | None]
) -> DataFrame:
    """Add each column's text as ``_text_<column>``, preserving the original numeric literals where needed.

    Spark converts an unquoted JSON number to a double before rendering it as a string. The few lines where that
    could change the stored value are reparsed with their numbers quoted.
    """
    reparse_conditions = {
        name: _double_may_differ(f"_parsed.`{name}`", table.columns[name])
        for name in column_paths
    }
    flagged_df = fields_df.selectExpr(
        "*",
        *(
            f"{condition} AS `_doubt_{name}`"
            for name, condition in reparse_conditions.items()
        ),
    )
    needs_reparse = F.expr(" OR ".join(f"`_doubt_{name}`" for name in column_paths))
    quoted_df = flagged_df.withColumn(
        "_quoted", F.when(needs_reparse, quote_numbers("line_text"))
    )
    exact_sql = {name: unquote_numbers_sql(f"_exact.`{name}`") for name in column_paths}
    return _with_fields(quoted_df, "_exact", "_quoted", column_paths).selectExpr(
        "*",
        *(
            f"if(`_doubt_{name}`, {exact_sql[name]}, _parsed.`{name}`) AS `_text_{name}`"
            for name in column_paths
        ),
    )


def _double_may_differ(text_sql: str, data_type: str) -> str:
    """Return a SQL predicate that is true if parsing the source number as a double could change the stored value."""
    if data_type == "string":
        is_nested_sql = f"ascii({text_sql}) IN (ascii('{{'), ascii('['))"
        return f"(ascii({text_sql}) BETWEEN ascii('-') AND ascii('9') OR {is_nested_sql} OR endswith({text_sql}, 'Infinity\"'))"
    scale = get_decimal_scale(data_type)
    if scale is None:
        return "false"
    unscaled_sql = f"abs(try_cast({text_sql} AS DOUBLE)) * 1e{scale}"
    return f"({unscaled_sql} >= 1e14 OR abs({unscaled_sql} % 1 - 0.5) < 0.05)"
