"""Data-quality reports and rating-feed jobs on made-up rows, compared with answers worked out by hand."""

import pytest
from pyspark.sql import functions as F

from screenstats import jobs
from screenstats.plans import feed as f
from tests.hand_catalog import write_hand_catalog

#: Faulty lines, made up for the tests; ``|`` stands for the tab.
FAULTS = {
    "title.basics.tsv": ["t10|movie|Iota|Iota|2|2000|1999|\\N|\\N"],
    "name.basics.tsv": ["n7|Ed|2000|1999|\\N|t99,t1"],
    "title.ratings.tsv": ["t1|8.0|500", "t2|9.0|1", "t3|11.0|-1"],
    "title.principals.tsv": ["t1|1|n99|actor|\\N|\\N"],
    "title.episode.tsv": ["e9|t5|0|0"],
    "title.akas.tsv": ["t1|9|Alpha|US|en|\\N|\\N|5"],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = write_hand_catalog(tmp_path_factory.mktemp("faulty"))
    for name, lines in FAULTS.items():
        with (root / name).open("a", encoding="utf-8") as file:
            file.writelines(line.replace("|", "\t") + "\n" for line in lines)
    return str(root)


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_duplicate_keys(spark, folder):
    assert found(jobs.duplicate_keys(spark, folder, fmt="tsv")) == {
        ("title_ratings", "t1", 2, 1), ("title_ratings", "t2", 2, 2), ("title_ratings", "t3", 2, 2),
        ("title_principals", "t1|1", 2, 2),
    }


def test_orphan_references(spark, folder):
    assert found(jobs.orphan_references(spark, folder, fmt="tsv")) == {
        *(("title_episode.tconst", episode, 1) for episode in ("e2", "e3", "e4", "e5", "e9")),
        ("name_basics.knownForTitles", "t99", 1), ("title_principals.nconst", "n99", 1),
    }


def test_invalid_values(spark, folder):
    assert found(jobs.invalid_values(spark, folder, fmt="tsv")) == {
        ("title_basics", "t10", "adult_flag", "2"), ("title_basics", "t10", "year_order", "1999"),
        ("name_basics", "n7", "life_order", "1999"),
        ("title_ratings", "t3", "rating_range", "11.0"), ("title_ratings", "t3", "votes_range", "-1"),
        ("title_episode", "e9", "season_range", "0"), ("title_episode", "e9", "episode_range", "0"),
        ("title_akas", "t1", "original_flag", "5"),
    }


def test_column_null_profile(spark, folder):
    profile = jobs.column_null_profile(spark, folder, fmt="tsv")
    assert found(profile.where("table_name = 'title_ratings'")) == {
        ("title_ratings", "tconst", 10, 0, 7), ("title_ratings", "averageRating", 10, 0, 8),
        ("title_ratings", "numVotes", 10, 1, 7),
    }


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        (1, "a", 7.0, 100, "2024-01-01 10:00", "2024-01-01 10:10"),
        (1, "a", 7.0, 100, "2024-01-01 10:00", "2024-01-01 10:10"),
        (2, "a", 7.5, 150, "2024-01-01 20:00", "2024-01-02 00:30"),
        (6, "a", 7.5, 155, "2024-01-01 20:00", "2024-01-02 00:30"),  # the larger id wins
        (3, "a", 7.25, 140, "2024-01-03 09:00", "2024-01-03 09:00"),
        (5, "b", 5.5, 60, "2024-01-03 08:00", "2024-01-03 08:40"),  # the later arrival wins
        (4, "b", 5.0, 10, "2024-01-03 08:00", "2024-01-03 08:30"),
    ]
    columns = "update_id long, tconst string, average_rating float, num_votes int, updated_at string, received_at string"
    return spark.createDataFrame(rows, columns).withColumns({c: F.col(c).cast("timestamp") for c in ("updated_at", "received_at")})


def test_deliveries(feed):
    assert sorted(r.update_id for r in f.dedupe_update_feed(feed).collect()) == [1, 2, 3, 4, 5, 6]
    late = f.feed_lateness_by_day(feed).withColumn("day", F.col("day").cast("string"))
    assert found(late) == {("2024-01-01", 1, 0, 600.0), ("2024-01-02", 2, 2, 16200.0), ("2024-01-03", 3, 0, 2400.0)}


def test_votes_by_day(spark, feed):
    daily = f.daily_vote_gain(feed).withColumn("day", F.col("day").cast("string"))
    assert found(daily) == {("a", "2024-01-01", 155, None), ("a", "2024-01-03", 140, -15), ("b", "2024-01-03", 60, None)}
    titles = spark.createDataFrame([("a", "Alpha")], "tconst string, primary_title string")
    assert [tuple(r) for r in f.trending_titles(feed, titles, days=1).collect()] == [("b", None, 50), ("a", "Alpha", 0)]
    assert [tuple(r) for r in f.trending_titles(feed, titles, days=3, k=1).collect()] == [("a", "Alpha", 55)]


def test_merged_ratings(spark, feed):
    ratings = spark.createDataFrame([("a", 6.0, 1), ("c", 3.0, 5)], "tconst string, average_rating float, num_votes int")
    merged = f.merge_rating_updates(ratings, feed)
    expected = {("a", 7.25, 140), ("b", 5.5, 60), ("c", 3.0, 5)}
    assert found(merged.select("tconst", "average_rating", "num_votes")) == expected
    again = f.merge_rating_updates(merged, feed.where("update_id < 3"))
    assert found(again.select("tconst", "average_rating", "num_votes")) == expected
