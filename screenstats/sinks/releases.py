"""Several tables published together as one release.

A release is a folder ``release=<n>`` with one Parquet table for each name.  An
empty file beside the tables marks it complete and is created last, so readers
see all tables of the newest complete release, or all of the one before, however
a run ends.  Nothing is deleted: older releases stay for the operator's
retention policy.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_RELEASE = "release="
_COMPLETE = "_COMPLETE"


def _releases(spark: SparkSession, root: str) -> dict[int, bool]:
    """Number of every release below ``root``, and whether it is complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    numbers = [int(n.removeprefix(_RELEASE)) for n in names if n.startswith(_RELEASE)]
    return {n: fs.exists(path(f"{root}/{_RELEASE}{n}/{_COMPLETE}")) for n in numbers}


def current_release(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete release, or None before the first."""
    complete = [n for n, done in _releases(spark, root).items() if done]
    return f"{root}/{_RELEASE}{max(complete)}" if complete else None


def publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> str:
    """Write ``tables`` as the next release below ``root`` and return its folder.

    The tables may read from earlier releases.
    """
    folder = f"{root}/{_RELEASE}{max(_releases(spark, root), default=-1) + 1}"
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{folder}/{name}")
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, _COMPLETE)
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()
    return folder
