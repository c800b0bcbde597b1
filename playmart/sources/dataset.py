"""Access to a dataset directory of Parquet tables: staged history, incremental batches and archived raw files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playmart.schema import STAGING_EVENTS, STAGING_SONGS

LINES_DDL = "file_path string, line_no bigint, line_text string"

TABLE_SCHEMAS = {
    "activity_log": STAGING_EVENTS.ddl,
    "activity_delta": STAGING_EVENTS.ddl,
    "song_catalog": STAGING_SONGS.ddl,
    "catalog_delta": STAGING_SONGS.ddl,
    "log_lines": LINES_DDL,
    "song_lines": LINES_DDL,
    "salvaged_lines": LINES_DDL,
    "log_paths": "column_no bigint, json_path string",
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables in ``folder``, each stored as a file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    @property
    def log(self) -> DataFrame:
        """The staged activity log: one row per page request."""
        return self.table("activity_log")

    @property
    def log_batch(self) -> DataFrame:
        """The next staged batch of the log, including late-arriving and duplicate rows."""
        return self.table("activity_delta")

    @property
    def catalog(self) -> DataFrame:
        """The staged song catalog."""
        return self.table("song_catalog")

    @property
    def catalog_batch(self) -> DataFrame:
        """The next staged batch of the catalog: new, changed and unchanged records."""
        return self.table("catalog_delta")

    def log_paths(self) -> dict[str, str]:
        """Return the JSON path of each log column. The stored mapping identifies columns by 1-based position."""
        columns = STAGING_EVENTS.loaded_columns
        mapping_df = self.table("log_paths").filter(
            f"column_no BETWEEN 1 AND {len(columns)}"
        )
        return {
            columns[column_no - 1]: path for column_no, path in mapping_df.collect()
        }
