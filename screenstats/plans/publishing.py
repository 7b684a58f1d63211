"""The seven catalog tables as one consistent release.

Repeated rows are kept once.  Rows that refer to a title or person without a row
of its own are removed, and so are such elements of list columns; both go to a
quarantine with the missing id.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenstats.plans.catalog import Catalog
from screenstats.session import cut_lineage
from screenstats.sinks.releases import publish


@dataclass(frozen=True)
class References:
    """Columns of a table that name titles (``tconst``) or people (``nconst``)."""

    table: str
    columns: dict[str, str] = field(default_factory=dict)
    lists: dict[str, str] = field(default_factory=dict)


REFERENCES = {
    "titles": References("title_basics"),
    "ratings": References("title_ratings", {"tconst": "tconst"}),
    "people": References("name_basics", lists={"known_for_titles": "tconst"}),
    "credits": References("title_principals", {"tconst": "tconst", "nconst": "nconst"}),
    "crew": References("title_crew", {"tconst": "tconst"}, {"directors": "nconst", "writers": "nconst"}),
    "episodes": References("title_episode", {"tconst": "tconst", "parent_tconst": "tconst"}),
    "aliases": References("title_akas", {"title_id": "tconst"}),
}
QUARANTINE = "table_name string, column_name string, missing_id string, removed string"


def _orphans(rows: DataFrame, known: dict[str, DataFrame], columns: dict[str, str]) -> DataFrame | None:
    """``row``, ``column_name`` and ``missing_id`` of every reference to a missing title or person."""
    found = None
    for column, kind in columns.items():
        missing = rows.join(known[kind], rows[column] == known[kind]["id"], "left_anti")
        missing = missing.select("row", F.lit(column).alias("column_name"), F.col(column).alias("missing_id"))
        found = missing if found is None else found.unionByName(missing)
    return found


def _broken_elements(rows: DataFrame, known: dict[str, DataFrame], lists: dict[str, str]) -> DataFrame | None:
    """The same for every element of a list column, with its ``place``."""
    found = None
    for column, kind in lists.items():
        elements = rows.select("row", F.posexplode(column).alias("place", "missing_id"))
        missing = elements.join(known[kind], F.col("missing_id") == known[kind]["id"], "left_anti")
        missing = missing.select("row", F.lit(column).alias("column_name"), "place", "missing_id")
        found = missing if found is None else found.unionByName(missing)
    return found


def _without_elements(rows: DataFrame, broken: DataFrame, lists: dict[str, str]) -> DataFrame:
    """The rows with the ``broken`` elements taken out of their lists; only rows that lose some change."""
    places = [F.collect_set(F.when(F.col("column_name") == c, F.col("place"))).alias(f"lost_{c}") for c in lists]
    rows = rows.join(broken.groupBy("row").agg(*places), "row", "left")

    def kept(column: str) -> Column:
        lost = F.col(f"lost_{column}")
        left = F.filter(column, lambda _, place: ~F.array_contains(lost, place))
        return F.when(F.size(lost) > 0, left).otherwise(F.col(column))

    return rows.withColumns({c: kept(c) for c in lists}).drop(*(f"lost_{c}" for c in lists))


def publish_catalog(spark: SparkSession, catalog: Catalog, root: str) -> DataFrame:
    """Publish the tables below ``root`` and return what was removed from each.

    The release holds the seven tables under their dump names, and ``quarantine``.
    Readers get it from :func:`screenstats.sinks.releases.current_release`, which
    names the earlier one until all tables are written.
    """
    known = {
        "tconst": catalog.titles.select(F.col("tconst").alias("id")).distinct(),
        "nconst": catalog.people.select(F.col("nconst").alias("id")).distinct(),
    }
    tables, removed, counts = {}, spark.createDataFrame([], QUARANTINE), []
    for name, refers in REFERENCES.items():
        loaded = getattr(catalog, name)
        rows = cut_lineage(loaded.distinct().withColumn("row", F.monotonically_increasing_id()), f"distinct-{name}")
        kept, orphan_rows, elements = rows, 0, 0
        if refers.columns:
            orphans = cut_lineage(_orphans(rows, known, refers.columns), f"orphans-{name}")
            orphan_rows = orphans.select("row").distinct().count()
            kept = rows.join(orphans, "row", "left_anti")
            whole = rows.select("row", F.to_json(F.struct(*loaded.columns)).alias("removed"))
            removed = removed.unionByName(orphans.join(whole, "row").select(F.lit(refers.table).alias("table_name"), *removed.columns[1:]))
        if refers.lists:
            broken = cut_lineage(_broken_elements(kept, known, refers.lists), f"elements-{name}")
            elements = broken.count()
            kept = _without_elements(kept, broken, refers.lists)
            removed = removed.unionByName(
                broken.select(F.lit(refers.table).alias("table_name"), "column_name", "missing_id", F.col("missing_id").alias("removed"))
            )
        tables[refers.table] = kept.select(loaded.columns)
        distinct = rows.count()
        counts.append((refers.table, loaded.count(), distinct, orphan_rows, elements))
    publish(spark, root, tables | {"quarantine": removed})
    report = [(t, n, n - d, orphans, elements, d - orphans) for t, n, d, orphans, elements in counts]
    columns = ["table_name string", *(f"{c} bigint" for c in ("rows_in", "repeated_rows", "orphan_rows", "removed_elements", "rows_out"))]
    return spark.createDataFrame(report, ", ".join(columns))
