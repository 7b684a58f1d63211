"""The twenty report questions on the hand catalog, compared in order with
answers worked out by hand (as_of_year 2025)."""

import pytest

from screenstats.plans import catalog as cat
from screenstats.plans import questions as q
from tests.hand_catalog import write_hand_catalog

YEAR = 2025


@pytest.fixture(scope="module")
def c(spark, tmp_path_factory):
    root = write_hand_catalog(tmp_path_factory.mktemp("hand"))
    return cat.clean_catalog(cat.load_catalog(spark, str(root), fmt="tsv"))


def rows(df):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]


def test_top_recent_genres(c):
    got = rows(q.top_recent_genres(c.titles, c.ratings, as_of_year=YEAR))
    assert got == [("Comedy", 7.0), ("Drama", 7.0), ("Action", 6.0), ("Adult", 3.0)]


def test_recent_votes_by_type(c):
    assert rows(q.recent_votes_by_type(c.titles, c.ratings, as_of_year=YEAR)) == [("movie", 400.0), ("short", None)]


def test_rating_by_adult_flag(c):
    assert rows(q.rating_by_adult_flag(c.titles, c.ratings)) == [(False, 6.9), (True, 4.0)]


def test_cast_age_mix(c):
    assert rows(q.cast_age_mix(c.people, c.titles, c.credits)) == [
        ("0-12", 0.5), ("13-17", 0.25), ("18-25", 0.25), ("26-39", 0.25), ("40-59", 1.0), ("60+", 0.25)
    ]


def test_cast_age_mix_empty_bracket(spark, tmp_path):
    root = write_hand_catalog(tmp_path, {"title.principals.tsv": ["t4|3|n2|actor|\\N|\\N"]})
    c = cat.clean_catalog(cat.load_catalog(spark, str(root), fmt="tsv"))
    got = dict(rows(q.cast_age_mix(c.people, c.titles, c.credits)))
    assert got["18-25"] == 0.0 and len(got) == 6


def test_cast_age_mix_no_movies(c):
    got = rows(q.cast_age_mix(c.people, c.titles.limit(0), c.credits))
    assert [r[1] for r in got] == [None] * 6


def test_top_movie_per_year(c):
    assert rows(q.top_movie_per_year(c.titles, c.ratings)) == [
        (2026, "Delta"), (2020, "Alpha"), (2020, "Beta"), (2019, "Gamma")
    ]


def test_mean_seasons(c):
    assert rows(q.mean_seasons(c.episodes)) == [(2.5,)]


def test_votes_by_credit_count(c):
    assert rows(q.votes_by_credit_count(c.credits, c.ratings)) == [(1, 550.0), (3, 267.0), (5, 500.0)]


def test_top_regions(c):
    assert rows(q.top_regions(c.aliases)) == [("US", 3), ("DE", 1), ("UA", 1)]


def test_top_rated_performers(c):
    assert rows(q.top_rated_performers(c.people, c.titles, c.credits, c.ratings)) == [("Ada", 7.1)]


def test_rating_by_runtime(c):
    assert rows(q.rating_by_runtime(c.titles, c.ratings)) == [(90, 7.0), (100, 5.0)]


def test_mean_episodes_per_season(c):
    assert rows(q.mean_episodes_per_season(c.episodes)) == [(1.5,)]


def test_mean_titles_per_performer_year(c):
    assert rows(q.mean_titles_per_performer_year(c.titles, c.credits)) == [(1.25,)]


def test_movie_votes_by_year(c):
    assert rows(q.movie_votes_by_year(c.titles, c.ratings)) == [(2026, 200.0), (2020, 500.0), (2019, 101.0)]


def test_movies_per_year(c):
    assert rows(q.movies_per_year(c.titles)) == [(2026, 1), (2020, 2), (2019, 1)]


def test_top_genre_pairs(c):
    assert rows(q.top_genre_pairs(c.titles)) == [
        ("Comedy", "Drama", 2), ("Action", "Comedy", 1), ("Action", "Drama", 1), ("Adult", "Drama", 1)
    ]


def test_recent_hit_directors(c):
    assert rows(q.recent_hit_directors(c.people, c.titles, c.crew, c.ratings, as_of_year=YEAR)) == [("Cy",), ("Cy",)]


def test_longest_running_series(c):
    assert rows(q.longest_running_series(c.titles)) == [("Epsilon", 10)]


def test_top_directors_least_voted(c):
    assert rows(q.top_directors_least_voted(c.people, c.titles, c.credits, c.ratings)) == [
        ("Cy", "Eta"), ("Cy", "Gamma")
    ]


def test_votes_by_alias_count(c):
    assert rows(q.votes_by_alias_count(c.aliases, c.ratings)) == [(1, 300.5), (3, 500.0)]


def test_top_adult_genres(c):
    assert rows(q.top_adult_genres(c.titles)) == [("Adult", 2), ("Drama", 1)]


def test_answers_survive_repartitioning(c):
    spread = c.map(lambda df: df.repartition(7))
    assert rows(q.top_genre_pairs(spread.titles)) == rows(q.top_genre_pairs(c.titles))
    assert rows(q.cast_age_mix(spread.people, spread.titles, spread.credits)) == rows(
        q.cast_age_mix(c.people, c.titles, c.credits)
    )


def test_every_question_on_an_empty_catalog(c):
    from screenstats.plans.batch import answers

    empty = c.map(lambda df: df.limit(0))
    got = {name: df.collect() for name, df in answers(empty, YEAR)}
    one_row_means = {"task.6", "task.11", "task.12"}
    for name, rows in got.items():
        if name == "task.4":
            assert [r.avg_num_actors for r in rows] == [None] * 6
        elif name in one_row_means:
            assert len(rows) == 1 and rows[0][0] is None
        else:
            assert rows == [], name


def test_parquet_copies_give_the_same_answers(spark, tmp_path, c):
    import gzip

    from screenstats.plans.batch import answers

    dumps = write_hand_catalog(tmp_path / "dumps")
    # the people dump as delivered, compressed
    people = dumps / "name.basics.tsv"
    with gzip.open(str(people) + ".gz", "wb") as f:
        f.write(people.read_bytes())
    people.unlink()
    cat.convert_dumps(spark, str(dumps), str(tmp_path / "parquet"))
    copy = cat.clean_catalog(cat.load_catalog(spark, str(tmp_path / "parquet"), fmt="parquet"))
    for (name, expected), (_, got) in zip(answers(c, YEAR), answers(copy, YEAR)):
        assert rows(got) == rows(expected), name
