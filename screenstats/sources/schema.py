"""Declarative specs of the seven catalog tables.

Each spec lists the columns in file order, with their names in both forms and a
kind.  Both forms of a table follow from it:

* the dump form: camelCase names, lists as comma-joined STRING, flags as INT;
* the loaded form: snake_case names, lists as ARRAY<STRING>, flags as BOOLEAN.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TEXT = "text"
INT = "int"
FLOAT = "float"
FLAG = "flag"
LIST = "list"

_DUMP_TYPES = {
    TEXT: T.StringType(),
    INT: T.IntegerType(),
    FLOAT: T.FloatType(),
    FLAG: T.IntegerType(),
    LIST: T.StringType(),
}
_LOADED_TYPES = {
    TEXT: T.StringType(),
    INT: T.IntegerType(),
    FLOAT: T.FloatType(),
    FLAG: T.BooleanType(),
    LIST: T.ArrayType(T.StringType()),
}


@dataclass(frozen=True)
class TableSpec:
    """One catalog table: its name, dump file name, columns and key."""

    name: str
    dump_file: str
    columns: tuple[tuple[str, str, str], ...]
    key: tuple[str, ...]

    @property
    def dump_names(self) -> list[str]:
        return [dumped for dumped, _, _ in self.columns]

    @property
    def loaded_names(self) -> list[str]:
        return [loaded for _, loaded, _ in self.columns]

    def kind(self, dump_name: str) -> str:
        return next(kind for dumped, _, kind in self.columns if dumped == dump_name)

    def columns_of(self, kind: str) -> list[str]:
        return [dumped for dumped, _, k in self.columns if k == kind]

    def dump_schema(self) -> T.StructType:
        """Schema of the dump file; the key columns are declared non-nullable."""
        return T.StructType(
            [T.StructField(c, _DUMP_TYPES[k], c not in self.key) for c, _, k in self.columns]
        )

    def loaded_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(loaded, _LOADED_TYPES[k], True) for _, loaded, k in self.columns]
        )


TITLES = TableSpec(
    "title_basics",
    "title.basics.tsv",
    (
        ("tconst", "tconst", TEXT),
        ("titleType", "title_type", TEXT),
        ("primaryTitle", "primary_title", TEXT),
        ("originalTitle", "original_title", TEXT),
        ("isAdult", "is_adult", FLAG),
        ("startYear", "start_year", INT),
        ("endYear", "end_year", INT),
        ("runtimeMinutes", "runtime_minutes", INT),
        ("genres", "genres", LIST),
    ),
    ("tconst",),
)
RATINGS = TableSpec(
    "title_ratings",
    "title.ratings.tsv",
    (
        ("tconst", "tconst", TEXT),
        ("averageRating", "average_rating", FLOAT),
        ("numVotes", "num_votes", INT),
    ),
    ("tconst",),
)
PEOPLE = TableSpec(
    "name_basics",
    "name.basics.tsv",
    (
        ("nconst", "nconst", TEXT),
        ("primaryName", "primary_name", TEXT),
        ("birthYear", "birth_year", INT),
        ("deathYear", "death_year", INT),
        ("primaryProfession", "primary_profession", LIST),
        ("knownForTitles", "known_for_titles", LIST),
    ),
    ("nconst",),
)
CREDITS = TableSpec(
    "title_principals",
    "title.principals.tsv",
    (
        ("tconst", "tconst", TEXT),
        ("ordering", "ordering", INT),
        ("nconst", "nconst", TEXT),
        ("category", "category", TEXT),
        ("job", "job", TEXT),
        ("characters", "characters", TEXT),
    ),
    ("tconst", "ordering", "nconst"),
)
CREW = TableSpec(
    "title_crew",
    "title.crew.tsv",
    (
        ("tconst", "tconst", TEXT),
        ("directors", "directors", LIST),
        ("writers", "writers", LIST),
    ),
    ("tconst",),
)
EPISODES = TableSpec(
    "title_episode",
    "title.episode.tsv",
    (
        ("tconst", "tconst", TEXT),
        ("parentTconst", "parent_tconst", TEXT),
        ("seasonNumber", "season_number", INT),
        ("episodeNumber", "episode_number", INT),
    ),
    ("tconst", "parentTconst"),
)
ALIASES = TableSpec(
    "title_akas",
    "title.akas.tsv",
    (
        ("titleId", "title_id", TEXT),
        ("ordering", "ordering", INT),
        ("title", "title", TEXT),
        ("region", "region", TEXT),
        ("language", "language", TEXT),
        ("types", "types", LIST),
        ("attributes", "attributes", LIST),
        ("isOriginalTitle", "is_original_title", FLAG),
    ),
    ("titleId", "ordering"),
)

ALL_TABLES: tuple[TableSpec, ...] = (TITLES, RATINGS, PEOPLE, CREDITS, CREW, EPISODES, ALIASES)
BY_NAME = {spec.name: spec for spec in ALL_TABLES}
