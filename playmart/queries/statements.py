"""Reference DuckDB SQL that defines the expected results of named queries, independently of their Spark code.

``sql/<name>.sql`` contains one SELECT. If its first line is ``-- uses: a, b``, it can reference the common table
expressions in ``sql/shared/a.sql`` and ``sql/shared/b.sql``.
"""

from __future__ import annotations

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def statement(name: str) -> str:
    """Return a query's SQL, including shared CTEs. The SQL expects views named after the data directory's tables."""
    sql_dir = files(__package__) / "sql"
    sql = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    header, _, body = sql.partition("\n")
    if not header.startswith(_USES_PREFIX):
        return sql
    includes = header.removeprefix(_USES_PREFIX).split(",")
    ctes = [
        (sql_dir / "shared" / f"{include.strip()}.sql")
        .read_text(encoding="utf-8")
        .strip()
        for include in includes
    ]
    return "WITH\n" + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body})"
