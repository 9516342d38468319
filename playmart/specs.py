"""Declarative table specs for the staging tables and the star schema.

One spec per table holds its columns in order, their Spark types, their
declared widths in UTF-8 bytes, which columns are required, the primary key
and the storage layout. The loaders, constraint checks, DDL and writers all
read these specs, so they work for any star schema described this way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Spark types of the DDL type names used in the specs.
TYPES: dict[str, DataType] = {
    "string": StringType(), "int": IntegerType(), "bigint": LongType(),
    "smallint": ShortType(), "double": DoubleType(), "timestamp_ntz": TimestampNTZType(),
}

# Width of an undeclared varchar, in bytes.
DEFAULT_WIDTH = 256


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str                 # Spark DDL type name
    width: int | None = None  # bytes, for strings
    required: bool = False    # NOT NULL (primary keys are required too)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: str | None = None
    sort_key: str | None = None
    # Facts are hash-distributed on a key; dimensions are small and are
    # broadcast to joins instead of being stored with a distribution.
    distribution_key: str | None = None
    truncate_strings: bool = False  # cut over-wide strings on load
    generated: tuple[str, ...] = field(default=())  # identity columns

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def widths(self) -> dict[str, int]:
        return {c.name: c.width for c in self.columns if c.width is not None}

    def column(self, name: str) -> ColumnSpec:
        return next(c for c in self.columns if c.name == name)

    def schema(self) -> StructType:
        return StructType([StructField(c.name, TYPES[c.type], True)
                           for c in self.columns])

    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.type}" for c in self.columns)


def _s(name: str, width: int = DEFAULT_WIDTH, required: bool = False) -> ColumnSpec:
    return ColumnSpec(name, "string", width, required)


STAGING_EVENTS = TableSpec(
    "staging_events",
    (
        _s("artist"), _s("auth"), _s("first_name"), _s("gender", 1),
        ColumnSpec("item_in_session", "int"), _s("last_name"),
        ColumnSpec("length", "double"), _s("level", 5), _s("location"),
        _s("method", 5), _s("page"), ColumnSpec("registration", "double"),
        ColumnSpec("session_id", "int"), _s("song"), ColumnSpec("status", "int"),
        ColumnSpec("ts", "bigint"), _s("user_agent"), ColumnSpec("user_id", "int"),
    ),
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    (
        ColumnSpec("num_songs", "int"), _s("artist_id", 25),
        ColumnSpec("artist_latitude", "double"), ColumnSpec("artist_longitude", "double"),
        _s("artist_location"), _s("artist_name"), _s("song_id", 25), _s("title"),
        ColumnSpec("duration", "double"), ColumnSpec("year", "int"),
    ),
    truncate_strings=True,
)

SONGPLAYS = TableSpec(
    "songplays",
    (
        ColumnSpec("songplay_id", "bigint", required=True),
        ColumnSpec("start_time", "timestamp_ntz", required=True),
        ColumnSpec("user_id", "int", required=True),
        _s("level", 10),
        _s("song_id", required=True),
        _s("artist_id", required=True),
        ColumnSpec("session_id", "int", required=True),
        _s("location"),
        _s("user_agent"),
    ),
    primary_key="songplay_id",
    sort_key="start_time",
    distribution_key="start_time",
    generated=("songplay_id",),
)

USERS = TableSpec(
    "users",
    (
        ColumnSpec("user_id", "int", required=True),
        _s("first_name", 25), _s("last_name", 25), _s("gender", 2), _s("level", 10),
    ),
    primary_key="user_id",
    sort_key="user_id",
)

SONGS = TableSpec(
    "songs",
    (
        _s("song_id", 25, required=True), _s("title", 255), _s("artist_id", 25),
        ColumnSpec("year", "int"), ColumnSpec("duration", "int"),
    ),
    primary_key="song_id",
    sort_key="year",
)

ARTISTS = TableSpec(
    "artists",
    (
        _s("artist_id", 25, required=True), _s("name", required=True),
        _s("location", 255), ColumnSpec("latitude", "double"),
        ColumnSpec("longitude", "double"),
    ),
    primary_key="artist_id",
    sort_key="name",
)

TIME = TableSpec(
    "time",
    (
        ColumnSpec("start_time", "timestamp_ntz", required=True),
        ColumnSpec("hour", "smallint", required=True),
        ColumnSpec("day", "smallint", required=True),
        ColumnSpec("week", "smallint", required=True),
        ColumnSpec("month", "smallint", required=True),
        ColumnSpec("year", "smallint", required=True),
        ColumnSpec("weekday", "smallint", required=True),
    ),
    primary_key="start_time",
    sort_key="start_time",
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (USERS, SONGS, ARTISTS, SONGPLAYS, TIME)
# Creation order puts dimensions before the fact that references them.
ALL_TABLES = (STAGING_EVENTS, STAGING_SONGS, USERS, SONGS, ARTISTS, TIME, SONGPLAYS)

# What the tables held when a load that can be repeated began: rows per table,
# and the fact id that comes next.
RUN_STARTS = TableSpec(
    "run_starts",
    (ColumnSpec("run_id", "string"), ColumnSpec("table_name", "string"), ColumnSpec("row_count", "bigint")),
)
SPECS = {spec.name: spec for spec in (*ALL_TABLES, RUN_STARTS)}

# Foreign keys of the fact: fact column -> (dimension table, dimension column).
FACT_REFERENCES = {
    "start_time": ("time", "start_time"),
    "user_id": ("users", "user_id"),
    "song_id": ("songs", "song_id"),
    "artist_id": ("artists", "artist_id"),
}
