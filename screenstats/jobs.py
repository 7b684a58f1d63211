"""Runnable jobs: each takes a session and the folder holding the catalog
tables and returns the answer as a DataFrame.

By default the folder holds Parquet copies of the dumps (``title_basics.parquet``
and so on, with the dump's camelCase columns); pass ``fmt="tsv"`` for a folder
of the original tab-separated dumps (``title.basics.tsv`` and so on).  Jobs that
write tables put them below the session's shared checkpoint folder (see
:mod:`screenstats.session`) and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenstats.functions import transforms as tf
from screenstats.plans import approx as ax
from screenstats.plans import catalog as cat
from screenstats.plans import documents as nested
from screenstats.plans import publishing, refresh, similar
from screenstats.plans import costars as cs
from screenstats.plans import feed as fd
from screenstats.plans import genres as gn
from screenstats.plans import models as ml
from screenstats.plans import people as ppl
from screenstats.plans import quality as qa
from screenstats.plans import questions as q
from screenstats.plans import rankings as rk
from screenstats.plans import regions as rg
from screenstats.plans import search as srch
from screenstats.plans import series as ser
from screenstats.plans import title_dump as tdump
from screenstats.plans.batch import report_batch
from screenstats.plans import duplicates as dup
from screenstats.plans import chart, characters, forecast
from screenstats.plans.rating_history import apply_to_history
from screenstats.plans.ratings_table import apply_rating_updates
from screenstats.plans.title_match import match_titles
from screenstats.session import run_dir
from screenstats.sources import dump_lines as dl
from screenstats.sinks import tsv as sinks
from screenstats.sinks.releases import current_release, publish
from screenstats.sources.feed import load_feed
from screenstats.sources.schema import ALIASES, ALL_TABLES, CREDITS, CREW, EPISODES, PEOPLE, RATINGS, TITLES, TableSpec
from screenstats.sources.tsv import load_table, read_dump, read_dump_parquet, scan_tsv


def catalog(spark: SparkSession, root: str, fmt: str = "parquet") -> cat.Catalog:
    return cat.load_catalog(spark, root, fmt=fmt)


def cleaned(spark: SparkSession, root: str, fmt: str = "parquet") -> cat.Catalog:
    return cat.clean_catalog(catalog(spark, root, fmt))


class DumpTables(Mapping):
    """The seven tables in their dump form, keyed by table name and read on
    first use."""

    def __init__(self, spark: SparkSession, root: str, fmt: str):
        self._spark, self._root, self._fmt = spark, root, fmt
        self._specs = {spec.name: spec for spec in ALL_TABLES}
        self._read: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._read:
            spec = self._specs[name]
            reader = read_dump if self._fmt == "tsv" else read_dump_parquet
            self._read[name] = reader(self._spark, spec, cat.table_path(self._root, spec, self._fmt, self._spark))
        return self._read[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._specs)

    def __len__(self) -> int:
        return len(self._specs)


def dump_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> DumpTables:
    """The seven tables in their dump form, keyed by table name."""
    return DumpTables(spark, root, fmt)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# -- loading and saving -------------------------------------------------------


def load_dump(spark: SparkSession, spec: TableSpec, dump_path: str, out_path: str | None = None) -> DataFrame:
    """Read one tab-separated dump with its declared schema, normalise it and
    write the loaded table (Parquet); returns the loaded table."""
    loaded = load_table(spark, spec, dump_path, fmt="tsv")
    return write_table(loaded, out_path or run_dir(spark, f"loaded-{spec.name}"))


def _save(spark: SparkSession, root: str, spec: TableSpec, fmt: str) -> DataFrame:
    loaded = load_table(spark, spec, cat.table_path(root, spec, fmt, spark), fmt=fmt)
    return sinks.save_table(loaded, spec, run_dir(spark, f"saved-{spec.name}"))


def save_titles(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Export titles back to the dump form (a TSV folder)."""
    return _save(spark, root, TITLES, fmt)


def save_ratings(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Export ratings back to the dump form (a TSV folder)."""
    return _save(spark, root, RATINGS, fmt)


def save_people(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Export people back to the dump form (a TSV folder)."""
    return _save(spark, root, PEOPLE, fmt)


def save_credits(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Export principal credits back to the dump form (a TSV folder)."""
    return _save(spark, root, CREDITS, fmt)


def save_crew(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Export crew back to the dump form (a TSV folder)."""
    return _save(spark, root, CREW, fmt)


def save_episodes(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Export episodes back to the dump form (a TSV folder)."""
    return _save(spark, root, EPISODES, fmt)


def save_aliases(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Export aliases back to the dump form (a TSV folder)."""
    return _save(spark, root, ALIASES, fmt)


# -- cleaning -----------------------------------------------------------------


def clean_titles(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Write and return the cleaned titles table."""
    out = cat.clean_titles(catalog(spark, root, fmt).titles)
    return write_table(out, run_dir(spark, "clean-titles"))


def clean_people(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Write and return the cleaned people table."""
    out = cat.clean_people(catalog(spark, root, fmt).people)
    return write_table(out, run_dir(spark, "clean-people"))


def clean_aliases(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Write and return the cleaned aliases table."""
    out = cat.clean_aliases(catalog(spark, root, fmt).aliases)
    return write_table(out, run_dir(spark, "clean-aliases"))


# -- the twenty report questions ---------------------------------------------


def top_recent_genres(spark: SparkSession, root: str, fmt: str = "parquet", as_of_year: int | None = None) -> DataFrame:
    """The ``k`` genres with the highest mean rating over recent rated titles."""
    c = cleaned(spark, root, fmt)
    return q.top_recent_genres(c.titles, c.ratings, as_of_year=as_of_year)


def recent_votes_by_type(spark: SparkSession, root: str, fmt: str = "parquet", as_of_year: int | None = None) -> DataFrame:
    """Mean vote count per title type over recent rated titles (NULL type is a group)."""
    c = cleaned(spark, root, fmt)
    return q.recent_votes_by_type(c.titles, c.ratings, as_of_year=as_of_year)


def rating_by_adult_flag(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Mean rating of rated titles per adult flag."""
    c = cleaned(spark, root, fmt)
    return q.rating_by_adult_flag(c.titles, c.ratings)


def cast_age_mix(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Average number of performer credits per movie in each age bracket."""
    c = cleaned(spark, root, fmt)
    return q.cast_age_mix(c.people, c.titles, c.credits)


def top_movie_per_year(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The most-voted rated movie of each start year, keeping all ties."""
    c = cleaned(spark, root, fmt)
    return q.top_movie_per_year(c.titles, c.ratings)


def mean_seasons(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Mean over parents of their highest season number."""
    return q.mean_seasons(cleaned(spark, root, fmt).episodes)


def votes_by_credit_count(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Mean votes of rated titles per number of credit rows of the title."""
    c = cleaned(spark, root, fmt)
    return q.votes_by_credit_count(c.credits, c.ratings)


def top_regions(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The ``k`` regions with the most alias rows (rows, not distinct titles)."""
    return q.top_regions(cleaned(spark, root, fmt).aliases)


def top_rated_performers(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The ``k`` performers with the highest mean rating over popular movies and series (more than
    ``min_votes_above`` votes), among people with at least ``min_titles`` such titles.  A title
    with a NULL rating still counts."""
    c = cleaned(spark, root, fmt)
    return q.top_rated_performers(c.people, c.titles, c.credits, c.ratings)


def rating_by_runtime(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Mean rating of rated movies per runtime bucket ``floor(minutes/width)*width``."""
    c = cleaned(spark, root, fmt)
    return q.rating_by_runtime(c.titles, c.ratings)


def mean_episodes_per_season(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Mean number of episode rows per (series, season) with numbered episodes."""
    return q.mean_episodes_per_season(cleaned(spark, root, fmt).episodes)


def mean_titles_per_performer_year(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Mean number of distinct titles per active (performer, year)."""
    c = cleaned(spark, root, fmt)
    return q.mean_titles_per_performer_year(c.titles, c.credits)


def movie_votes_by_year(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Mean vote count of rated movies per known start year, newest first."""
    c = cleaned(spark, root, fmt)
    return q.movie_votes_by_year(c.titles, c.ratings)


def movies_per_year(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Movies, rated or not, per known start year, newest first; gaps not filled."""
    return q.movies_per_year(cleaned(spark, root, fmt).titles)


def top_genre_pairs(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The ``k`` most frequent pairs of genres on the same title."""
    return q.top_genre_pairs(cleaned(spark, root, fmt).titles)


def recent_hit_directors(spark: SparkSession, root: str, fmt: str = "parquet", as_of_year: int | None = None) -> DataFrame:
    """Names of the directors (from the crew table) of the ``k`` most-voted recent rated movies.
    The cut comes first: a movie without directors still uses a slot.  Namesakes repeat."""
    c = cleaned(spark, root, fmt)
    return q.recent_hit_directors(c.people, c.titles, c.crew, c.ratings, as_of_year=as_of_year)


def longest_running_series(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The ``k`` ended TV series with the longest span ``end_year - start_year``."""
    return q.longest_running_series(cleaned(spark, root, fmt).titles)


def top_directors_least_voted(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """For the ``k`` directors (director credits) with the highest mean votes, one least-voted
    rated title each (NULL votes first, ties by id)."""
    c = cleaned(spark, root, fmt)
    return q.top_directors_least_voted(c.people, c.titles, c.credits, c.ratings)


def votes_by_alias_count(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Mean votes of rated titles per number of alias rows (not regions)."""
    c = cleaned(spark, root, fmt)
    return q.votes_by_alias_count(c.aliases, c.ratings)


def top_adult_genres(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The ``k`` genres with the most adult titles; votes play no part."""
    return q.top_adult_genres(cleaned(spark, root, fmt).titles)


# -- rankings, rollups and rating summaries -----------------------------------


def weighted_top_movies(spark: SparkSession, root: str, fmt: str = "parquet", m: int = 25000) -> DataFrame:
    """Movies ranked by the vote-weighted rating ``v/(v+m)*R + m/(v+m)*C``."""
    c = catalog(spark, root, fmt)
    return rk.weighted_top_movies(c.titles, c.ratings, m=m)


def top_titles_per_genre(spark: SparkSession, root: str, fmt: str = "parquet", min_votes: int = 1000) -> DataFrame:
    """The ``k`` best-rated movies with at least ``min_votes`` votes per genre."""
    c = catalog(spark, root, fmt)
    return rk.top_titles_per_genre(c.titles, c.ratings, min_votes=min_votes)


def genre_share_by_decade(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Per decade and genre: titles carrying the genre and their share of the decade."""
    return rk.genre_share_by_decade(catalog(spark, root, fmt).titles)


def title_count_rollup(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Title and rated-title counts per (type, decade), per type and overall."""
    c = catalog(spark, root, fmt)
    return rk.title_count_rollup(c.titles, c.ratings)


def movies_per_year_growth(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Movies per start year with gaps filled, the change from the previous calendar year and the
    running total."""
    return rk.movies_per_year_growth(catalog(spark, root, fmt).titles)


def rating_coverage_by_type(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Per title type: titles, rated titles and unrated titles."""
    c = catalog(spark, root, fmt)
    return rk.rating_coverage_by_type(c.titles, c.ratings)


def rating_vote_correlation_by_type(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Per title type, Pearson correlation of rating with ln(votes)."""
    c = catalog(spark, root, fmt)
    return rk.rating_vote_correlation_by_type(c.titles, c.ratings)


# -- people ----------------------------------------------------------------------


def person_career_span(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """First and last credited year, distinct titles and span per credited person."""
    c = catalog(spark, root, fmt)
    return ppl.person_career_span(c.credits, c.titles, c.people)


def director_filmography(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Per crew-table director: movies, rated movies, mean rating, total votes."""
    c = catalog(spark, root, fmt)
    return ppl.director_filmography(c.crew, c.titles, c.ratings)


def profession_counts(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Per listed profession: people claiming it and how many of them have a credit."""
    c = catalog(spark, root, fmt)
    return ppl.profession_counts(c.people, c.credits)


def known_for_ratings(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Per person with known-for titles: how many exist, how many are rated, and their mean rating."""
    c = catalog(spark, root, fmt)
    return ppl.known_for_ratings(c.people, c.titles, c.ratings)


def crew_credit_agreement(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Per title, directors named in the crew table against director credits."""
    c = catalog(spark, root, fmt)
    return ppl.crew_credit_agreement(c.crew, c.credits)


def credits_by_category_year(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Credit rows and distinct people per credit category and title start year."""
    c = catalog(spark, root, fmt)
    return ppl.credits_by_category_year(c.credits, c.titles)


def people_namesakes(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Groups of two or more distinct people sharing a normalised name and birth year: candidates
    for duplicate entries."""
    return ppl.people_namesakes(catalog(spark, root, fmt).people)


def merge_duplicate_people(spark: SparkSession, root: str, fmt: str = "parquet", table_path: str | None = None) -> DataFrame:
    """Merge people entered more than once, write people, credits, crew and the replaced ids as one
    release, and return the merged people."""
    c = catalog(spark, root, fmt)
    release = dup.merge_duplicate_people(spark, c.people, c.credits, c.crew, table_path or run_dir(spark, "merged-people"))
    return spark.read.parquet(f"{release}/people")


def character_portrayals(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Per character named in the credits: people who played it, titles, first and last year."""
    c = catalog(spark, root, fmt)
    return characters.character_portrayals(c.credits, c.titles)


# -- series ----------------------------------------------------------------------


def series_summary(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Per series: episode rows, distinct seasons, rated episodes and their mean rating."""
    c = catalog(spark, root, fmt)
    return ser.series_summary(c.titles, c.episodes, c.ratings)


def season_rating_trend(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Mean episode rating per (series, season) and its change from the series' next lower season.
    The window runs over one row per season."""
    c = catalog(spark, root, fmt)
    return ser.season_rating_trend(c.episodes, c.ratings)


def episode_numbering_gaps(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Per (series, season): highest episode number, distinct numbers, numbers missing from 1 to
    the highest, and repeated rows."""
    return ser.episode_numbering_gaps(catalog(spark, root, fmt).episodes)


def series_gap_years(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Per series: first and last start year of its episodes, the years with episodes, and the
    years between first and last without any (hiatuses)."""
    c = catalog(spark, root, fmt)
    return ser.series_gap_years(c.episodes, c.titles)


# -- regions and text ------------------------------------------------------------


def region_language_counts(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Alias rows and distinct titles per (region, language)."""
    return rg.region_language_counts(catalog(spark, root, fmt).aliases)


def alias_title_matches(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Per region: alias rows, rows whose normalised title equals the title's normalised primary
    title, and rows exactly equal to it."""
    c = catalog(spark, root, fmt)
    return rg.alias_title_matches(c.aliases, c.titles)


def title_word_frequency(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The ``k`` most frequent words of normalised primary titles, with the number of distinct
    titles holding each."""
    return srch.title_word_frequency(catalog(spark, root, fmt).titles)


DEFAULT_SEARCH_PHRASE = "kafé"


def title_search(
    spark: SparkSession, root: str, fmt: str = "parquet", phrase: str = DEFAULT_SEARCH_PHRASE, keys_path: str | None = None
) -> DataFrame:
    """Titles whose normalised primary title or any normalised alias title contains the normalised
    ``phrase``.  ``keys_path`` names a table that :func:`title_search_keys` wrote; without one, it is
    written first."""
    keys = spark.read.parquet(keys_path) if keys_path else title_search_keys(spark, root, fmt)
    return srch.title_search(catalog(spark, root, fmt).titles, keys, phrase)


def title_search_keys(spark: SparkSession, root: str, fmt: str = "parquet", keys_path: str | None = None) -> DataFrame:
    """Write and return the normalised text of every primary and alias title, for phrase searches."""
    c = catalog(spark, root, fmt)
    return write_table(srch.title_search_keys(c.titles, c.aliases), keys_path or run_dir(spark, "title-search-keys"))


def match_title_list(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Match a delivered list of titles to title ids: the original titles and years of accepted dump lines."""
    accepted = dl.accepted_rows(dl.check_lines(dump_lines(spark, root)))
    names = F.col("original_title").alias("listed_title"), F.col("start_year").alias("listed_year")
    c = catalog(spark, root, fmt)
    return match_titles(accepted.select("file_name", "line_number", *names), c.titles, c.aliases, c.ratings)


def similar_movies(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The ten most similar other movies of every movie, by shared people and genres."""
    c = catalog(spark, root, fmt)
    return similar.similar_movies(c.titles, c.credits)


def duplicate_movies(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Pairs of movies that were probably entered twice: similar names, about the same year and
    shared people."""
    c = catalog(spark, root, fmt)
    return dup.duplicate_movies(c.titles, c.aliases, c.credits)


def title_documents(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Write one nested document per title as JSON, one per line, and return them."""
    documents = nested.title_documents(catalog(spark, root, fmt))
    path = run_dir(spark, "title-documents")
    documents.write.option("ignoreNullFields", False).json(path)
    return spark.read.schema(documents.schema).json(path)


def publish_catalog(spark: SparkSession, root: str, fmt: str = "parquet", table_path: str | None = None) -> DataFrame:
    """Publish the seven tables as one consistent release and return what was removed from each."""
    return publishing.publish_catalog(spark, catalog(spark, root, fmt), table_path or run_dir(spark, "catalog"))


# -- data quality ----------------------------------------------------------------


def column_null_profile(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Per (table, column): rows, NULLs and distinct non-NULL values."""
    return qa.column_null_profile(dump_tables(spark, root, fmt))


def duplicate_keys(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Key values held by more than one row, with how many of those rows are distinct (1 means
    exact repeats only).  A NULL key is a value of its own."""
    return qa.duplicate_keys(dump_tables(spark, root, fmt))


def orphan_references(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Referenced title and person ids with no row in the table they refer to."""
    return qa.orphan_references(dump_tables(spark, root, fmt))


def invalid_values(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """One row per raw row and broken domain rule, with the flagged value as text.  NULLs never
    break a rule; each table is checked in one pass."""
    return qa.invalid_values(dump_tables(spark, root, fmt))


def runtime_outliers(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Titles whose runtime lies far outside the usual range of their type."""
    return qa.runtime_outliers(catalog(spark, root, fmt).titles)


# -- the rating update feed --------------------------------------------------------


def feed(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The rating update feed below ``root`` (``rating_updates.parquet`` or
    ``rating.updates.tsv``)."""
    name = "rating_updates.parquet" if fmt == "parquet" else "rating.updates.tsv"
    return load_feed(spark, f"{root.rstrip('/')}/{name}", fmt=fmt)


def dedupe_update_feed(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Write and return the feed with repeated deliveries removed."""
    return write_table(fd.dedupe_update_feed(feed(spark, root, fmt)), run_dir(spark, "feed-deduplicated"))


def feed_lateness_by_day(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Per UTC day of arrival: deliveries, late deliveries and the largest delay."""
    return fd.feed_lateness_by_day(feed(spark, root, fmt))


def daily_vote_gain(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Per title and UTC day with updates: the day's closing vote count and its gain over the
    title's previous day with updates."""
    return fd.daily_vote_gain(feed(spark, root, fmt))


def trending_titles(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The ``k`` titles gaining the most votes over the last ``days`` UTC days of the feed (the day
    of its latest update and the days before it)."""
    return fd.trending_titles(feed(spark, root, fmt), catalog(spark, root, fmt).titles)


def merge_rating_updates(spark: SparkSession, root: str, fmt: str = "parquet", table_path: str | None = None) -> DataFrame:
    """Keep a ratings table current from the feed.  Without ``table_path`` a
    new table is started below the shared folder from the loaded ratings."""
    target = table_path or run_dir(spark, "ratings-current")
    initial = catalog(spark, root, fmt).ratings
    return apply_rating_updates(spark, target, feed(spark, root, fmt), initial=initial)


def rating_history(spark: SparkSession, root: str, fmt: str = "parquet", table_path: str | None = None) -> DataFrame:
    """Every title's rating and vote count as validity intervals.  The feed is added to the history
    stored at ``table_path``; without one, a new history is started below the shared folder."""
    return apply_to_history(spark, table_path or run_dir(spark, "rating-history"), feed(spark, root, fmt))


def daily_movie_chart(spark: SparkSession, root: str, fmt: str = "parquet", m: int = 25000) -> DataFrame:
    """Write and return the chart of the best movies at the end of every day of the feed."""
    c = catalog(spark, root, fmt)
    return write_table(chart.daily_movie_chart(c.titles, c.ratings, feed(spark, root, fmt), m=m), run_dir(spark, "movie-charts"))


def vote_forecast(spark: SparkSession, root: str, fmt: str = "parquet", days: int = 30) -> DataFrame:
    """Each title's latest votes and those expected ``days`` after the feed's end."""
    return forecast.vote_forecast(feed(spark, root, fmt), days=days)


# -- delivered title dumps ---------------------------------------------------------


def dump_lines(spark: SparkSession, root: str) -> DataFrame:
    """Numbered lines of delivered title dump files (``dump_lines.parquet``)."""
    return dl.lines_form(spark.read.parquet(f"{root.rstrip('/')}/dump_lines.parquet"))


def parse_title_dump(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the title rows parsed permissively from dump lines."""
    return write_table(dl.parse_lines(dump_lines(spark, root)), run_dir(spark, "dump-parsed"))


def validate_title_dump(spark: SparkSession, root: str) -> DataFrame:
    """Validate dump lines: write accepted lines as parsed title rows, rejected
    lines with their reason to a quarantine table and the per-file counts;
    return the quarantine table."""
    lines = dump_lines(spark, root)
    out = run_dir(spark, "dump-validated")
    checked = write_table(dl.check_lines(lines), f"{out}/checked")
    write_table(dl.accepted_rows(checked), f"{out}/accepted")
    write_table(dl.counts_per_file(checked), f"{out}/counts")
    return write_table(dl.rejected_lines(checked), f"{out}/quarantine")


def upsert_title_dump(spark: SparkSession, root: str, fmt: str = "parquet", table_path: str | None = None) -> DataFrame:
    """Upsert the dump's valid rows into the titles table at ``table_path`` and quarantine the
    rejected lines; returns the merged table.  A table without releases starts from the loaded
    titles; without ``table_path`` a new one is started below the shared folder."""
    lines = dump_lines(spark, root)
    target = table_path or run_dir(spark, "titles")
    current = current_release(spark, target)
    titles = spark.read.parquet(f"{current}/titles") if current else catalog(spark, root, fmt).titles
    rejected = dl.rejected_lines(dl.check_lines(lines))
    release = publish(spark, target, {"titles": tdump.upsert_title_dump(titles, lines), "quarantine": rejected})
    return spark.read.parquet(f"{release}/titles")


def refresh_report(
    spark: SparkSession, root: str, fmt: str = "parquet", out: str | None = None, as_of_year: int | None = None
) -> DataFrame:
    """Apply the delivered dump and rating feed, run the report again and count how much each answer
    changed.  The new reports go to ``out``, by default below the shared folder."""
    before = catalog(spark, root, fmt)
    titles = upsert_title_dump(spark, root, fmt).drop("source")
    ratings = merge_rating_updates(spark, root, fmt).drop("updated_at")
    after = before.replace(titles=titles, ratings=ratings)
    return refresh.refresh_report(spark, before, after, out or run_dir(spark, "reports"), as_of_year=as_of_year)


def title_dump_changes(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Which titles a dump inserts or changes, and which columns change (NULL against a value
    differs; NULL against NULL does not)."""
    return tdump.title_dump_changes(catalog(spark, root, fmt).titles, dump_lines(spark, root))


# -- co-stars --------------------------------------------------------------------------


def frequent_costar_pairs(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The ``k`` performer pairs sharing the most titles (nconst_1 < nconst_2)."""
    return cs.frequent_costar_pairs(catalog(spark, root, fmt).credits)


def frequent_director_actor_pairs(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The ``k`` (director, performer) pairs of different people who worked together on the most
    titles."""
    return cs.frequent_director_actor_pairs(catalog(spark, root, fmt).credits)


def costar_degrees(spark: SparkSession, root: str, fmt: str = "parquet", source: str = "nm0000007") -> DataFrame:
    """Co-star distance from ``source`` to every performer reachable from it."""
    return cs.costar_degrees(catalog(spark, root, fmt).credits, source)


def costar_components(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Connected groups of performers, named by their smallest nconst."""
    return cs.costar_components(catalog(spark, root, fmt).credits)


def person_pagerank(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """PageRank of performers on the co-star graph weighted by shared titles."""
    return cs.person_pagerank(catalog(spark, root, fmt).credits)


# -- approximate aggregates ------------------------------------------------------------


def approx_distinct_performers_per_genre(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Estimated distinct performers credited on titles of each genre."""
    c = catalog(spark, root, fmt)
    return ax.approx_distinct_performers_per_genre(c.titles, c.credits)


def approx_rating_quantiles_by_type(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of ratings per title type."""
    c = catalog(spark, root, fmt)
    return ax.approx_rating_quantiles_by_type(c.titles, c.ratings)


def approx_top_credited_people(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The ``k`` people with the most credit rows, with their counts."""
    return ax.approx_top_credited_people(catalog(spark, root, fmt).credits)


# -- learned fills ----------------------------------------------------------------------


def rating_regression(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Predicted ratings (within 1-10) for every title without a ratings row."""
    c = catalog(spark, root, fmt)
    return ml.rating_regression(c.titles, c.ratings)


def adult_flag_imputation(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Predicted adult flag for every title whose raw flag is missing."""
    return ml.adult_flag_imputation(dump_tables(spark, root, fmt)["title_basics"])


def genre_classifier(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Predicted genres for titles without genres, learned from tagged titles."""
    c = catalog(spark, root, fmt)
    return gn.genre_classifier(c.titles, c.credits, c.aliases)


# -- the building blocks as jobs over whole tables ----------------------------------------


def scan_dump(spark: SparkSession, dump_path: str, spec: TableSpec = TITLES) -> DataFrame:
    """Typed scan of one tab-separated dump with its declared schema."""
    return scan_tsv(spark, spec.dump_schema(), dump_path)


def sink_tsv(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Write the titles table in dump form as a TSV folder; returns the rows written."""
    dump = dump_tables(spark, root, fmt)["title_basics"]
    sinks.write_tsv(dump, run_dir(spark, "tsv-titles"))
    return dump


def split_lists(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Titles in dump form with the genre list split into an array."""
    return tf.split_lists(dump_tables(spark, root, fmt)["title_basics"], "genres")


def join_lists(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Loaded people with both list columns joined back into strings."""
    return tf.join_lists(catalog(spark, root, fmt).people, ["primary_profession", "known_for_titles"])


def decode_flags(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Aliases in dump form with the original-title flag as a boolean."""
    return tf.decode_flags(dump_tables(spark, root, fmt)["title_akas"], "isOriginalTitle")


def encode_flags(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Loaded titles with the adult flag back as 0/1."""
    return tf.encode_flags(catalog(spark, root, fmt).titles, "is_adult")


def snake_case_columns(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Episodes in dump form with snake_case column names."""
    return tf.snake_case_columns(dump_tables(spark, root, fmt)["title_episode"])


def camel_case_columns(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Loaded ratings with camelCase column names."""
    return tf.camel_case_columns(catalog(spark, root, fmt).ratings)


def drop_columns(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Loaded people without the columns the report never uses."""
    return tf.drop_columns(catalog(spark, root, fmt).people, ["death_year", "primary_profession", "known_for_titles"])


def require_values(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Loaded aliases that have a region."""
    return tf.require_values(catalog(spark, root, fmt).aliases, "region")


def fill_defaults(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Loaded titles with a missing adult flag set to false."""
    return tf.fill_defaults(catalog(spark, root, fmt).titles, {"is_adult": False})


def clean_catalog(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Write the three cleaned tables (titles, people, aliases) and return
    their names and row counts."""
    c = cat.clean_catalog(catalog(spark, root, fmt))
    out = run_dir(spark, "clean-catalog")
    counts = []
    for name, df in (("title_basics", c.titles), ("name_basics", c.people), ("title_akas", c.aliases)):
        written = write_table(df, f"{out}/{name}")
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def export_report(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Export the first report question as a single TSV file and return the
    file's rows, read back with the answer's schema."""
    c = cat.clean_catalog(catalog(spark, root, fmt))
    answer = q.top_recent_genres(c.titles, c.ratings)
    path = sinks.export_report(answer, run_dir(spark, "report"), "task.1")
    return scan_tsv(spark, answer.schema, path)


def report_batch_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The whole twenty-question report over Parquet copies of the dumps:
    reports are written below the shared folder; returns the manifest."""
    return report_batch(spark, root, run_dir(spark, "reports"), fmt="parquet")
