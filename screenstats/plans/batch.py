"""The catalog report: load, clean, answer the twenty questions, export.

The columns of cleaned tables that several questions use are persisted once and
shared (memory first, then local disk; a lost block is recomputed from the dumps).  Each
answer is exported in its own order as one ``task.N.tsv`` file, and a
manifest of report names and row counts is returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from screenstats.plans import questions as q
from screenstats.plans.catalog import Catalog, clean_catalog, load_catalog, persist_catalog, release_catalog
from screenstats.sinks.tsv import export_report

Question = Callable[[Catalog, "int | None"], DataFrame]

#: Questions answered at the same time, so that one's last tasks leave no cores idle.
AT_ONCE = 4

# The report's questions in report order; answer N is exported as task.N.
QUESTIONS: tuple[tuple[str, Question], ...] = (
    ("top_recent_genres", lambda c, y: q.top_recent_genres(c.titles, c.ratings, as_of_year=y)),
    ("recent_votes_by_type", lambda c, y: q.recent_votes_by_type(c.titles, c.ratings, as_of_year=y)),
    ("rating_by_adult_flag", lambda c, y: q.rating_by_adult_flag(c.titles, c.ratings)),
    ("cast_age_mix", lambda c, y: q.cast_age_mix(c.people, c.titles, c.credits)),
    ("top_movie_per_year", lambda c, y: q.top_movie_per_year(c.titles, c.ratings)),
    ("mean_seasons", lambda c, y: q.mean_seasons(c.episodes)),
    ("votes_by_credit_count", lambda c, y: q.votes_by_credit_count(c.credits, c.ratings)),
    ("top_regions", lambda c, y: q.top_regions(c.aliases)),
    ("top_rated_performers", lambda c, y: q.top_rated_performers(c.people, c.titles, c.credits, c.ratings)),
    ("rating_by_runtime", lambda c, y: q.rating_by_runtime(c.titles, c.ratings)),
    ("mean_episodes_per_season", lambda c, y: q.mean_episodes_per_season(c.episodes)),
    ("mean_titles_per_performer_year", lambda c, y: q.mean_titles_per_performer_year(c.titles, c.credits)),
    ("movie_votes_by_year", lambda c, y: q.movie_votes_by_year(c.titles, c.ratings)),
    ("movies_per_year", lambda c, y: q.movies_per_year(c.titles)),
    ("top_genre_pairs", lambda c, y: q.top_genre_pairs(c.titles)),
    ("recent_hit_directors", lambda c, y: q.recent_hit_directors(c.people, c.titles, c.crew, c.ratings, as_of_year=y)),
    ("longest_running_series", lambda c, y: q.longest_running_series(c.titles)),
    ("top_directors_least_voted", lambda c, y: q.top_directors_least_voted(c.people, c.titles, c.credits, c.ratings)),
    ("votes_by_alias_count", lambda c, y: q.votes_by_alias_count(c.aliases, c.ratings)),
    ("top_adult_genres", lambda c, y: q.top_adult_genres(c.titles)),
)


def answers(catalog: Catalog, as_of_year: int | None = None) -> list[tuple[str, DataFrame]]:
    """(report name, lazy answer) for every question, on a cleaned catalog."""
    return [(f"task.{i}", fn(catalog, as_of_year)) for i, (_, fn) in enumerate(QUESTIONS, start=1)]


def at_once(spark: SparkSession, work: Callable[[Any], Any], items: Iterable[Any]) -> list[Any]:
    """``work`` done on every item, AT_ONCE of them at a time; the results are in the items' order."""
    with ThreadPoolExecutor(AT_ONCE) as pool:
        return [job.result() for job in [pool.submit(inheritable_thread_target(spark)(work), item) for item in items]]


def export_answers(catalog: Catalog, out: str, as_of_year: int | None = None) -> dict[str, DataFrame]:
    """Export every answer on a cleaned catalog into ``out``; the answers stay persisted, by report name."""
    found = {name: answer.persist(StorageLevel.MEMORY_AND_DISK) for name, answer in answers(catalog, as_of_year)}
    at_once(catalog.titles.sparkSession, lambda name: export_report(found[name], out, name), found)
    return found


def report_batch(
    spark: SparkSession, root: str, out: str, *, fmt: str = "tsv", as_of_year: int | None = None, unquoted: bool = False
) -> DataFrame:
    """Run the whole report over the dumps below ``root`` into folder ``out``.

    Returns the manifest: one row per report with its row count."""
    catalog = persist_catalog(clean_catalog(load_catalog(spark, root, fmt=fmt, unquoted=unquoted)))
    try:
        manifest = []
        for name, answer in export_answers(catalog, out, as_of_year).items():
            manifest.append((name, answer.count()))
            answer.unpersist()
    finally:
        release_catalog(catalog)
    return spark.createDataFrame(manifest, "report string, row_count bigint")
