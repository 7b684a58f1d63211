"""Rankings, people, series, regions and data quality on the hand catalog,
compared with answers worked out by hand."""

import math
import statistics

import pytest

from screenstats.plans import catalog as cat
from screenstats.plans import people, regions, series
from tests.hand_catalog import write_hand_catalog


@pytest.fixture(scope="module")
def c(spark, tmp_path_factory):
    return cat.load_catalog(spark, str(write_hand_catalog(tmp_path_factory.mktemp("hand"))), fmt="tsv")


def rows(df):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]


def unordered(df):
    return set(rows(df))


def test_person_career_span(c):
    assert unordered(people.person_career_span(c.credits, c.titles, c.people)) == {
        ("n1", "Ada", 1990, 2026, 7, 36), ("n2", "Bo", 2019, 2026, 3, 7), ("n3", "Cy", 2019, 2020, 2, 1),
        ("n4", None, 2026, 2026, 1, 0), ("n5", "Cy", 2020, 2021, 2, 1), ("n6", "Di", 2020, 2020, 1, 0),
    }


def test_director_filmography(c):
    assert unordered(people.director_filmography(c.crew, c.titles, c.ratings)) == {
        ("n3", 2, 2, 7.0, 1000), ("n5", 1, 1, 6.0, 500), ("n2", 1, 1, 5.0, 101), ("n4", 1, 1, 9.0, 200)
    }


def test_professions_and_known_titles(c):
    without_first = c.credits.where("nconst != 'n1'")
    assert unordered(people.profession_counts(c.people, without_first)) == {("actress", 1, 0), ("actor", 2, 2), ("director", 3, 3)}
    few = c.titles.where("tconst != 't2'"), c.ratings.where("tconst != 't2'")
    assert unordered(people.known_for_ratings(c.people, *few)) == {
        ("n1", 2, 1, 1, 8.0), ("n2", 1, 1, 1, 8.0), ("n3", 1, 1, 1, 8.0), ("n5", 1, 0, 0, None)
    }


def test_credits_against_crew_and_by_year(c):
    assert unordered(people.crew_credit_agreement(c.crew, c.credits)) == {
        ("t1", 1, 0, 0), ("t2", 1, 1, 0), ("t3", 0, 1, 1), ("t4", 1, 0, 0), ("t7", 0, 0, 1)
    }
    assert unordered(people.credits_by_category_year(c.credits, c.titles)) == {
        ("actress", 2020, 3, 1), ("self", 2020, 2, 2), ("actor", 2020, 2, 2), ("director", 2020, 2, 2),
        ("actress", 2019, 1, 1), ("actor", 2019, 1, 1), ("director", 2019, 1, 1), ("director", 2021, 1, 1),
        ("actress", 2026, 1, 1), ("actor", 2026, 1, 1), ("director", 2026, 1, 1),
        ("actress", 2000, 1, 1), ("actress", 1990, 1, 1),
    }


def test_people_namesakes(spark):
    named = [("n1", "Zoë  Li", 1980), ("n2", "ZOË LI", 1980), ("n3", "Zoë Li", 1981), ("n4", " ", 1980), ("n5", "", 1980), ("n1", "Zoë Li", 1980)]
    found = rows(people.people_namesakes(spark.createDataFrame(named, "nconst string, primary_name string, birth_year int")))
    assert [(r[1], r[2], r[3]) for r in found] == [(1980, 2, ["n1", "n2"])]


def test_series(spark, c):
    rated = spark.createDataFrame([("t8", 8.0), ("e2", 6.0), ("e3", 9.0), ("t5", 1.0)], "tconst string, average_rating double")
    assert unordered(series.series_summary(c.titles, c.episodes, rated)) == {
        ("t5", "Epsilon", 3, 2, 3, 7.666667), ("t6", "Zeta", 2, 1, 0, None)
    }
    assert unordered(series.season_rating_trend(c.episodes, rated)) == {
        ("t5", 1, 2, 7.0, None), ("t5", 3, 1, 9.0, 2.0), ("t6", 2, 1, None, None)
    }


def test_episode_numbers_and_years(spark):
    episodes = [("a", "s", 1, 1), ("b", "s", 1, 2), ("c", "s", 1, 2), ("d", "s", 1, 5), ("e", "s", 2, 0), ("f", "s", None, 9)]
    episodes = spark.createDataFrame(episodes, "tconst string, parent_tconst string, season_number int, episode_number int")
    assert unordered(series.episode_numbering_gaps(episodes)) == {("s", 1, 5, 3, 2, 1), ("s", 2, 0, 1, 0, 0)}
    years = spark.createDataFrame([("a", 2001), ("b", 2001), ("c", 2004), ("d", None)], "tconst string, start_year int")
    assert rows(series.series_gap_years(episodes, years)) == [("s", 2001, 2004, 2, 2)]


def test_regions(c):
    assert unordered(regions.region_language_counts(c.aliases)) == {
        ("US", "en", 2, 1), ("US", None, 1, 1), ("UA", "uk", 1, 1), ("DE", "de", 1, 1), (None, None, 1, 1)
    }
    assert unordered(regions.alias_title_matches(c.aliases, c.titles)) == {
        ("US", 3, 2, 2), ("UA", 1, 0, 0), ("DE", 1, 1, 1), (None, 1, 1, 1)
    }
