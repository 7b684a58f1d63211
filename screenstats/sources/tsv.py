"""Typed scans of the catalog's tab-separated dumps (and their Parquet copies).

The dump dialect: UTF-8, tab separator, one header line, ``\\N`` for NULL.
Columns bind by position to the declared schema; header names are ignored.
As with Spark's CSV reader, empty fields and unparsable numbers read as NULL,
short rows are padded with NULL and long rows are cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenstats.functions.transforms import LIST_SEPARATOR
from screenstats.sources.schema import (
    ALIASES,
    CREDITS,
    CREW,
    EPISODES,
    FLAG,
    LIST,
    PEOPLE,
    RATINGS,
    TITLES,
    TableSpec,
)

NULL_TOKEN = "\\N"
DIALECT = {"sep": "\t", "header": True, "nullValue": NULL_TOKEN, "encoding": "UTF-8"}


def scan_tsv(
    spark: SparkSession, schema: T.StructType, path: str, *, unquoted: bool = False
) -> DataFrame:
    """Scan tab-separated files in the dump dialect with a declared schema.

    ``unquoted=True`` turns double quotes into ordinary characters, for dumps
    whose text fields hold unbalanced quotes.
    """
    reader = spark.read.schema(schema).options(**DIALECT)
    if unquoted:
        reader = reader.option("quote", "")
    return reader.csv(path)


def read_dump(spark: SparkSession, spec: TableSpec, path: str, *, unquoted: bool = False) -> DataFrame:
    """The dump form of one table from tab-separated files."""
    return scan_tsv(spark, spec.dump_schema(), path, unquoted=unquoted)


def read_dump_parquet(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """The dump form of one table from a Parquet copy with the dump's column
    names.  Columns bind by name and are cast to the declared types, so the
    scan still prunes columns and pushes filters into the Parquet reader."""
    schema = spec.dump_schema()
    return spark.read.parquet(path).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def _loaded_column(name: str, loaded: str, kind: str, dump_type: T.DataType):
    col = F.col(name).cast(dump_type)
    if kind == LIST:
        col = F.split(col, LIST_SEPARATOR, -1)
    elif kind == FLAG:
        col = col.cast("boolean")
    return col.alias(loaded)


def normalise(dump: DataFrame, spec: TableSpec) -> DataFrame:
    """Dump form to loaded form in one projection: lists split on every
    comma, flags decoded (0 false, other integers true), snake_case names.
    Equivalent to :func:`split_lists`, :func:`decode_flags` and
    :func:`snake_case_columns` in turn."""
    types = {f.name: f.dataType for f in spec.dump_schema().fields}
    return dump.select(*[_loaded_column(*column, types[column[0]]) for column in spec.columns])


def load_table(
    spark: SparkSession, spec: TableSpec, path: str, *, fmt: str = "tsv", unquoted: bool = False
) -> DataFrame:
    """Read one table in dump form (``fmt`` ``tsv`` or ``parquet``) and return
    its loaded form.  With ``unquoted``, double quotes in a TSV dump are ordinary characters."""
    if fmt == "tsv":
        dump = read_dump(spark, spec, path, unquoted=unquoted)
    elif fmt == "parquet":
        dump = spark.read.parquet(path)
    else:
        raise ValueError(f"unknown dump format {fmt!r}")
    return normalise(dump, spec)


def load_titles(spark: SparkSession, path: str, **how) -> DataFrame:
    """Titles: genre arrays, a boolean adult flag, snake_case names."""
    return load_table(spark, TITLES, path, **how)


def load_ratings(spark: SparkSession, path: str, **how) -> DataFrame:
    """Ratings: single-precision rating and vote count, snake_case names."""
    return load_table(spark, RATINGS, path, **how)


def load_people(spark: SparkSession, path: str, **how) -> DataFrame:
    """People: profession and known-for lists split into arrays."""
    return load_table(spark, PEOPLE, path, **how)


def load_credits(spark: SparkSession, path: str, **how) -> DataFrame:
    """Principal credits; ``characters`` stays unparsed text."""
    return load_table(spark, CREDITS, path, **how)


def load_crew(spark: SparkSession, path: str, **how) -> DataFrame:
    """Crew: director and writer id arrays."""
    return load_table(spark, CREW, path, **how)


def load_episodes(spark: SparkSession, path: str, **how) -> DataFrame:
    """Episodes: parent series, season and episode numbers."""
    return load_table(spark, EPISODES, path, **how)


def load_aliases(spark: SparkSession, path: str, **how) -> DataFrame:
    """Regional aliases: type and attribute arrays, boolean original-title flag."""
    return load_table(spark, ALIASES, path, **how)
