"""A ratings table kept current from the update feed.

The table is a folder of versions, ``version=<n>``, each a complete Parquet
table; the newest complete version is the current one.  A merge reads the
current version and writes the next, so a merge that stops midway leaves
the current version untouched, and nothing is ever deleted (older versions
stay for the operator's retention policy).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenstats.plans.feed import merge_rating_updates

_VERSION = "version="
_COLUMNS = ("tconst", "average_rating", "num_votes", "updated_at")


def _versions(spark: SparkSession, table_path: str, *, complete_only: bool = True) -> list[int]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(_VERSION) and name[len(_VERSION):].isdigit():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            if done or not complete_only:
                found.append(int(name[len(_VERSION):]))
    return sorted(found)


def current_ratings(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current version of the table, or None before the first merge."""
    versions = _versions(spark, table_path)
    return spark.read.parquet(f"{table_path}/{_VERSION}{versions[-1]}").select(*_COLUMNS) if versions else None


def apply_rating_updates(
    spark: SparkSession, table_path: str, feed: DataFrame, initial: DataFrame | None = None
) -> DataFrame:
    """Merge ``feed`` into the ratings table at ``table_path``; the result
    becomes the table's new current version and is returned.

    A table without versions starts from ``initial`` (the loaded ratings).
    The merge keeps each title's latest update, so applying the same feed
    twice, or again after a stop, gives the same table."""
    versions = _versions(spark, table_path)
    if versions:
        current = spark.read.parquet(f"{table_path}/{_VERSION}{versions[-1]}")
    elif initial is not None:
        current = initial
    else:
        raise FileNotFoundError(f"no ratings table at {table_path} and no initial ratings given")
    # a fresh number past every version folder, finished or not
    taken = _versions(spark, table_path, complete_only=False)
    target = f"{table_path}/{_VERSION}{(taken[-1] + 1) if taken else 0}"
    merge_rating_updates(current, feed).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select(*_COLUMNS)
