"""Write tables back in the dump dialect.

The saver of each table is the inverse of its loader: camelCase names, lists
joined with commas, flags as 0/1.  Columns that a table no longer has (for
example after cleaning) are simply not encoded, so the savers also work on
narrowed tables.  Values are written as Spark's CSV writer does: surrounding
spaces are trimmed, and values holding a tab or a quote are quoted and escaped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from screenstats.functions import transforms as tf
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
from screenstats.sources.tsv import NULL_TOKEN

WRITE_DIALECT = {"sep": "\t", "header": True, "nullValue": NULL_TOKEN, "encoding": "UTF-8"}


def write_tsv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a folder of tab-separated part files."""
    df.write.mode("overwrite").options(**WRITE_DIALECT).csv(path)


def encode(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Loaded form to dump form for the columns ``df`` has."""
    out = df.withColumnsRenamed({loaded: dumped for dumped, loaded, _ in spec.columns})
    present = set(out.columns)
    lists = [c for c in spec.columns_of(LIST) if c in present]
    flags = [c for c in spec.columns_of(FLAG) if c in present]
    return tf.encode_flags(tf.join_lists(out, lists), flags)


def save_table(df: DataFrame, spec: TableSpec, path: str) -> DataFrame:
    """Encode ``df`` to the dump form, write it to ``path`` and return the
    rows that were handed to the writer."""
    out = encode(df, spec)
    write_tsv(out, path)
    return out


def save_titles(df: DataFrame, path: str) -> DataFrame:
    return save_table(df, TITLES, path)


def save_ratings(df: DataFrame, path: str) -> DataFrame:
    return save_table(df, RATINGS, path)


def save_people(df: DataFrame, path: str) -> DataFrame:
    return save_table(df, PEOPLE, path)


def save_credits(df: DataFrame, path: str) -> DataFrame:
    return save_table(df, CREDITS, path)


def save_crew(df: DataFrame, path: str) -> DataFrame:
    return save_table(df, CREW, path)


def save_episodes(df: DataFrame, path: str) -> DataFrame:
    return save_table(df, EPISODES, path)


def save_aliases(df: DataFrame, path: str) -> DataFrame:
    return save_table(df, ALIASES, path)


def export_report(df: DataFrame, folder: str, name: str) -> str:
    """Write an answer, in its order, as the single file ``folder/name.tsv``.

    Answers are small by construction (top-k lists and per-group summaries), so
    one task writes the file.  The part file is moved into place with the
    Hadoop FileContext of the target path (a rename that replaces an earlier
    report of the same name), which works for any Spark-supported storage;
    only the staging folder this call created is removed.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs_pkg = jvm.org.apache.hadoop.fs
    staging = f"{folder.rstrip('/')}/_staging-{name}-{uuid.uuid4().hex[:12]}"
    target = f"{folder.rstrip('/')}/{name}.tsv"
    df.coalesce(1).write.mode("overwrite").options(**WRITE_DIALECT).csv(staging)
    staging_path = fs_pkg.Path(staging)
    fs = staging_path.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    context = fs_pkg.FileContext.getFileContext(staging_path.toUri(), conf)
    options = spark.sparkContext._gateway.new_array(fs_pkg.Options.Rename, 1)
    options[0] = fs_pkg.Options.Rename.OVERWRITE
    context.rename(parts[0], fs_pkg.Path(target), options)
    fs.delete(staging_path, True)
    return target
