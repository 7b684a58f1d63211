"""Data-quality reports over the seven tables in their dump form.

All four reports read the raw (camelCase) tables so they see the data as
delivered.  Each is a single pass per table followed by one aggregation over
the union of all tables; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenstats.sources.schema import ALL_TABLES, LIST

# Key columns whose repeated values are reported, per table.
TABLE_KEYS = {
    "title_basics": ("tconst",),
    "title_ratings": ("tconst",),
    "name_basics": ("nconst",),
    "title_principals": ("tconst", "ordering"),
    "title_crew": ("tconst",),
    "title_episode": ("tconst",),
    "title_akas": ("titleId", "ordering"),
}

# References to titles and to people, as (table, column); list columns hold
# comma-joined ids.
TITLE_REFERENCES = (
    ("title_ratings", "tconst"),
    ("title_principals", "tconst"),
    ("title_crew", "tconst"),
    ("title_episode", "tconst"),
    ("title_episode", "parentTconst"),
    ("title_akas", "titleId"),
    ("name_basics", "knownForTitles"),
)
PERSON_REFERENCES = (
    ("title_principals", "nconst"),
    ("title_crew", "directors"),
    ("title_crew", "writers"),
)

_LIST_COLUMNS = {(spec.name, c) for spec in ALL_TABLES for c in spec.columns_of(LIST)}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, NULLs and distinct non-NULL values.

    Cells are unpivoted to (table, column, value-as-text) and counted per
    value first, which combines map-side; a second aggregation per column
    then counts rows, NULLs and distinct values.  Columns of an empty table
    have zeros."""
    cells = []
    for name, df in tables.items():
        pairs = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns]
        )
        cells.append(df.select(F.lit(name).alias("table_name"), F.inline(pairs)))
    per_value = _union(cells).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    names = [(name, c) for name, df in tables.items() for c in df.columns]
    columns = next(iter(tables.values())).sparkSession.createDataFrame(names, "table_name string, column_name string")
    return columns.join(counts, ["table_name", "column_name"], "left").fillna(0)


def _key_text(cols: tuple[str, ...]) -> Column:
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat(F.col(cols[0]).cast("string"), F.lit("|"), F.col(cols[1]).cast("string"))


def duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row, with how many of those rows are
    distinct (1 means exact repeats only).  A NULL key is a value of its own.

    Rows are first counted per key (combined map-side); only rows of keys
    that repeat are then compared whole, so the full-row shuffle covers the
    rare duplicates instead of the whole table."""
    reports = []
    for name, cols in TABLE_KEYS.items():
        df = tables[name]
        repeated = (
            df.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(cols)])
        )
        same_key = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(cols)])
        rows = df.join(repeated, same_key, "left_semi")
        per_row = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_key = per_row.groupBy(_key_text(cols).alias("key_value")).agg(
            F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows")
        )
        reports.append(per_key.select(F.lit(name).alias("table_name"), "*"))
    return _union(reports)


def _references(tables: Mapping[str, DataFrame], refs) -> DataFrame:
    parts = []
    for table, column in refs:
        col = F.col(column)
        values = F.explode(F.split(col, ",", -1)) if (table, column) in _LIST_COLUMNS else col
        parts.append(tables[table].select(F.lit(f"{table}.{column}").alias("source"), values.alias("value")))
    refs_df = _union(parts).filter(F.col("value").isNotNull())
    return refs_df.groupBy("source", "value").agg(F.count(F.lit(1)).alias("occurrences"))


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Referenced title and person ids with no row in the table they refer to.

    References are counted per (source, value) before the anti-join, so a
    value referenced millions of times reaches the join as one row."""
    titles = tables["title_basics"].select(F.col("tconst").alias("value")).distinct()
    people = tables["name_basics"].select(F.col("nconst").alias("value")).distinct()
    title_orphans = _references(tables, TITLE_REFERENCES).join(titles, "value", "left_anti")
    person_orphans = _references(tables, PERSON_REFERENCES).join(people, "value", "left_anti")
    return title_orphans.unionByName(person_orphans).select("source", "value", "occurrences")


def _flag_broken(col: str) -> Column:
    return F.col(col).isNotNull() & ~F.col(col).isin(0, 1)


def domain_rules() -> dict[str, tuple[tuple[str, Column, str], ...]]:
    """Domain rules per table: (rule, broken-condition, flagged column)."""
    return {
        "title_basics": (
            ("adult_flag", _flag_broken("isAdult"), "isAdult"),
            ("year_order", F.col("endYear") < F.col("startYear"), "endYear"),
        ),
        "name_basics": (("life_order", F.col("deathYear") < F.col("birthYear"), "deathYear"),),
        "title_ratings": (
            ("rating_range", (F.col("averageRating") < 1.0) | (F.col("averageRating") > 10.0), "averageRating"),
            ("votes_range", F.col("numVotes") < 0, "numVotes"),
        ),
        "title_episode": (
            ("season_range", F.col("seasonNumber") < 1, "seasonNumber"),
            ("episode_range", F.col("episodeNumber") < 1, "episodeNumber"),
        ),
        "title_akas": (("original_flag", _flag_broken("isOriginalTitle"), "isOriginalTitle"),),
    }


ROW_KEYS = {
    "title_basics": "tconst",
    "name_basics": "nconst",
    "title_ratings": "tconst",
    "title_episode": "tconst",
    "title_akas": "titleId",
}


def invalid_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per raw row and broken domain rule, with the flagged value as
    text.  NULLs never break a rule; each table is checked in one pass."""
    reports = []
    for name, rules in domain_rules().items():
        broken = F.array(
            *[
                F.when(cond, F.struct(F.lit(rule).alias("rule"), F.col(col).cast("string").alias("value")))
                for rule, cond, col in rules
            ]
        )
        flagged = tables[name].select(
            F.col(ROW_KEYS[name]).alias("row_key"), F.filter(broken, lambda x: x.isNotNull()).alias("broken")
        )
        reports.append(
            flagged.filter(F.size("broken") > 0).select(
                F.lit(name).alias("table_name"), "row_key", F.inline("broken")
            )
        )
    return _union(reports)


OUTLIER_FENCE = 3.0


def runtime_outliers(titles: DataFrame, *, fence: float = OUTLIER_FENCE, accuracy: int = 10_000) -> DataFrame:
    """Titles whose runtime lies far outside the usual range of their type.

    Per title type (NULL type a group of its own), the quartiles of known
    runtimes come from Spark's percentile sketch (bounded memory per type,
    rank error at most 1/``accuracy`` of the group); a runtime below
    ``Q1 - fence * IQR`` or above ``Q3 + fence * IQR`` is flagged.  The fences
    are one row per type, so they are broadcast and no title is shuffled."""
    known = titles.filter(F.col("runtime_minutes").isNotNull()).select("tconst", "title_type", "runtime_minutes")
    quartiles = known.groupBy("title_type").agg(
        F.percentile_approx("runtime_minutes", [0.25, 0.75], accuracy).alias("q")
    )
    iqr = F.col("q")[1] - F.col("q")[0]
    fences = quartiles.select(
        "title_type",
        (F.col("q")[0] - fence * iqr).cast("double").alias("low_fence"),
        (F.col("q")[1] + fence * iqr).cast("double").alias("high_fence"),
    )
    return (
        known.join(F.broadcast(fences), known.title_type.eqNullSafe(fences.title_type))
        .drop(fences.title_type)
        .filter((F.col("runtime_minutes") < F.col("low_fence")) | (F.col("runtime_minutes") > F.col("high_fence")))
        .select("tconst", "title_type", "runtime_minutes", "low_fence", "high_fence")
    )
