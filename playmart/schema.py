"""Columns, constraints and physical layouts of the staging and star schema tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Layout:
    """Physical storage layout of a table. It affects query performance but never query results.

    Attributes:
        distribution_key: Bucketing column. Rows with equal values are co-located across all tables with this key.
        sort_key: Column to sort by within each file, and across files if no other partitioning applies.
        time_column: Timestamp column whose date is stored with each row, so date-range reads can skip other data.
        part: SQL expression that splits the table into partitions that can be overwritten independently.
            ``{buckets}`` is replaced with the warehouse's bucket count. The result must be non-null for valid rows.
        replicated: Whether to broadcast the table in reports and SQL queries, provided its measured size allows.
    """

    distribution_key: str | None = None
    sort_key: str | None = None
    time_column: str | None = None
    part: str | None = None
    replicated: bool = False

    @property
    def style(self) -> str:
        return "all" if self.replicated else "key" if self.distribution_key else "even"


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table definition.

    Attributes:
        name: Table name in the warehouse.
        columns: Mapping of column name to Spark SQL type, in column order.
        required: Non-nullable columns.
        max_lengths: Maximum lengths of string columns, in characters.
        identity: Identity column, whose values the warehouse generates on insert.
        layout: Physical storage layout.
        revision_key: Upsert key. A load supersedes all earlier rows whose key matches one of its own rows.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    identity: str | None = None
    layout: Layout = Layout()
    revision_key: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def loaded_columns(self) -> list[str]:
        """The columns supplied by a load, which exclude the identity column."""
        return [name for name in self.columns if name != self.identity]

    def without_limits(self) -> Table:
        """Return a copy of this table definition without string length constraints."""
        return replace(self, max_lengths={})

    def unconstrained(self) -> Table:
        """Return a copy of this table definition without NOT NULL or string length constraints."""
        return replace(self, required=(), max_lengths={})


# The page that the service logs when a song starts.
PLAY_PAGE = "NextSong"

# With this many buckets, the fact table has one partition per day. Smaller warehouses group several days per partition.
DAILY_FOLDER_BUCKETS = 256
_DAYS_PER_FOLDER = f"greatest(1, {DAILY_FOLDER_BUCKETS} div {{buckets}})"
DATE_FOLDERS = f"coalesce(string(unix_date(CAST(start_time AS DATE)) div {_DAYS_PER_FOLDER}), 'undated')"

STAGING_EVENTS = Table(
    "staging_events",
    {
        "event_id": "bigint",
        "artist": "string",
        "auth": "string",
        "firstname": "string",
        "gender": "string",
        "iteminsession": "int",
        "lastname": "string",
        "length": "decimal(18,5)",
        "level": "string",
        "location": "string",
        "method": "string",
        "page": "string",
        "registration": "decimal(18,0)",
        "sessionid": "bigint",
        "song": "string",
        "status": "int",
        "ts": "bigint",
        "useragent": "string",
        "userid": "bigint",
    },
    max_lengths={"gender": 1, "level": 4, "method": 7},
    identity="event_id",
)

STAGING_SONGS = Table(
    "staging_songs",
    {
        "num_songs": "int",
        "artist_id": "string",
        "artist_latitude": "decimal(9,5)",
        "artist_longitude": "decimal(9,5)",
        "artist_location": "string",
        "artist_name": "string",
        "song_id": "string",
        "title": "string",
        "duration": "decimal(18,5)",
        "year": "int",
    },
    max_lengths={"artist_location": 500, "artist_name": 500, "title": 500},
)

SONGPLAYS = Table(
    "songplays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    required=("songplay_id", "start_time", "user_id"),
    max_lengths={"level": 4},
    identity="songplay_id",
    layout=Layout(
        distribution_key="song_id",
        sort_key="songplay_id",
        time_column="start_time",
        part=DATE_FOLDERS,
    ),
)

USERS = Table(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    required=("user_id",),
    max_lengths={"gender": 1, "level": 4},
    layout=Layout(sort_key="user_id", replicated=True),
)

SONGS = Table(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": "decimal(18,5)",
    },
    required=("song_id", "title", "artist_id", "duration"),
    max_lengths={"title": 500},
    layout=Layout(distribution_key="song_id", sort_key="song_id"),
)

ARTISTS = Table(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "decimal(9,5)",
        "longitude": "decimal(9,5)",
    },
    required=("artist_id",),
    max_lengths={"name": 500, "location": 500},
    layout=Layout(sort_key="artist_id", replicated=True),
)

TIME = Table(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "string",
    },
    required=("start_time",),
    layout=Layout(sort_key="start_time", time_column="start_time", replicated=True),
)

# In load order.
STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
DIMENSIONS = (USERS, SONGS, ARTISTS, TIME)
STAR_TABLES = (SONGPLAYS, *DIMENSIONS)
WAREHOUSE_TABLES = (*STAGING_TABLES, *STAR_TABLES)


def key_column(table: Table) -> str:
    """Return a star table's key, which is its first column. Uniqueness is not enforced for dimension keys."""
    return next(iter(table.columns))
