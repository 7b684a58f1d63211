"""Applying delivered title dumps to the titles table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenstats.sources.dump_lines import accepted_rows, check_lines
from screenstats.sources.schema import TITLES

TITLE_COLUMNS = TITLES.loaded_names
VALUE_COLUMNS = [c for c in TITLE_COLUMNS if c != "tconst"]


def winning_dump_rows(lines: DataFrame) -> DataFrame:
    """Per tconst, the accepted dump row of the greatest file name (files are
    applied in ascending name order, so the last one wins).  ``max`` over a
    struct led by the file name combines map-side."""
    rows = accepted_rows(check_lines(lines))
    best = F.max(F.struct("file_name", *VALUE_COLUMNS)).alias("w")
    return rows.groupBy("tconst").agg(best).select(
        "tconst", *[F.col(f"w.{c}").alias(c) for c in VALUE_COLUMNS], F.col("w.file_name").alias("source")
    )


def upsert_title_dump(titles: DataFrame, lines: DataFrame) -> DataFrame:
    """Titles with the winning dump rows replacing or inserting whole rows.

    ``source`` is ``'table'`` for untouched rows, else the winning file name.
    Applying the same dump to the result again gives the same table."""
    dump = winning_dump_rows(lines)
    table = titles.select(*TITLE_COLUMNS)
    merged = table.alias("t").join(dump.alias("d"), "tconst", "full")
    from_dump = F.col("d.source").isNotNull()
    return merged.select(
        "tconst",
        *[F.when(from_dump, F.col(f"d.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in VALUE_COLUMNS],
        F.when(from_dump, F.col("d.source")).otherwise(F.lit("table")).alias("source"),
    )


def title_dump_changes(titles: DataFrame, lines: DataFrame) -> DataFrame:
    """Which titles a dump inserts or changes, and which columns change
    (NULL against a value differs; NULL against NULL does not)."""
    dump = winning_dump_rows(lines)
    table = titles.select(*TITLE_COLUMNS, F.lit(True).alias("present"))
    joined = dump.alias("d").join(table.alias("t"), "tconst", "left")
    changed = F.array_sort(
        F.filter(
            F.array(*[F.when(~F.col(f"d.{c}").eqNullSafe(F.col(f"t.{c}")), F.lit(c)) for c in VALUE_COLUMNS]),
            lambda x: x.isNotNull(),
        )
    )
    inserted = F.col("t.present").isNull()
    out = joined.select(
        "tconst",
        F.when(inserted, F.lit("insert")).otherwise(F.lit("update")).alias("change"),
        F.when(inserted, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )
    return out.filter((F.col("change") == "insert") | (F.size("changed_columns") > 0))
