"""What is derived from the rating feed: daily charts, vote forecasts and alerts."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from screenstats import jobs
from screenstats.plans.chart import daily_movie_chart
from screenstats.plans.forecast import vote_forecast
from screenstats.streaming.rating_drops import rating_drops, run_rating_drops


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def counting(rows):
    """Of the updates of a title at one moment, the one that counts, in order of time."""
    best = {}
    for r in rows:
        key = (r.tconst, r.updated_at)
        if key not in best or (r.received_at, r.update_id) > (best[key].received_at, best[key].update_id):
            best[key] = r
    return [best[key] for key in sorted(best)]


@pytest.mark.parametrize("m, k", [(20000, 250), (100, 7)])
def test_daily_movie_chart(spark, folder, m, k):
    c, feed = jobs.catalog(spark, folder), jobs.feed(spark, folder)
    movies = {r.tconst for r in c.titles.where("title_type = 'movie'").select("tconst").collect()}
    state = {r.tconst: (r.average_rating, r.num_votes) for r in c.ratings.collect() if r.tconst in movies}
    by_day = defaultdict(list)
    for r in counting(feed.collect()):
        by_day[r.updated_at.date()].append(r)
    expected, before = {}, {}
    for day in sorted(by_day):
        state |= {r.tconst: (r.average_rating, r.num_votes) for r in by_day[day] if r.tconst in movies}
        rated = {t: (rating, votes) for t, (rating, votes) in state.items() if rating is not None}
        mean = sum(rating for rating, _ in rated.values()) / len(rated)
        scores = {t: v / (v + m) * r + m / (v + m) * mean for t, (r, v) in rated.items() if v is not None and v >= m}
        ranks = {t: i for i, t in enumerate(sorted(scores, key=lambda t: (-round(scores[t], 10), t))[:k], 1)}
        expected |= {(day, t): (i, state[t][1], pytest.approx(scores[t]), before.get(t)) for t, i in ranks.items()}
        before = ranks
    found = daily_movie_chart(c.titles, c.ratings, feed, m=m, k=k).collect()
    assert {(r.day, r.tconst): (r.rank, r.num_votes, r.weighted_rating, r.previous_rank) for r in found} == expected
    assert len(found) == len(expected) > 0


def test_forecast_beats_unchanged_votes(spark, data_dir):
    feed = jobs.feed(spark, f"{data_dir}/sf0.01")
    end = feed.agg(F.max("updated_at")).first()[0]
    known = feed.where(F.col("updated_at") <= end - dt.timedelta(days=30))
    forecasts = {r.tconst: r for r in vote_forecast(known).collect()}
    later = {r.tconst for r in feed.where(F.col("updated_at") >= end - dt.timedelta(days=7)).collect()}
    latest = {r.tconst: r.num_votes for r in vote_forecast(feed).collect()}
    tested = [t for t in later & forecasts.keys() if latest[t] is not None and forecasts[t].num_votes is not None]
    wrong = sum(abs(forecasts[t].forecast_votes - latest[t]) for t in tested)
    unchanged = sum(abs(forecasts[t].num_votes - latest[t]) for t in tested)
    assert len(tested) > 50 and wrong < 0.5 * unchanged


FEED = "update_id long, tconst string, average_rating float, num_votes int, updated_at timestamp, received_at timestamp"


def test_forecast_of_odd_titles(spark):
    at = dt.datetime(2026, 1, 1)
    votes = {"steady": [100, 110, 120], "purged": [900, 500, 5], "unknown": [None], "lost": [50, 60, None], "single": [7]}
    rows = [(i, t, 5.0, v, at + dt.timedelta(days=i), at) for t, given in votes.items() for i, v in enumerate(given)]
    found = {r.tconst: r for r in vote_forecast(spark.createDataFrame(rows * 2, FEED)).collect()}
    assert {t: r.num_votes for t, r in found.items()} == {t: given[-1] for t, given in votes.items()}
    assert all(0 <= r.forecast_votes < 1e9 for r in found.values())
    assert vote_forecast(spark.createDataFrame([], FEED)).count() == 0


def expected_drops(rows):
    titles = defaultdict(list)
    for r in counting(rows):
        if r.average_rating is not None:
            titles[r.tconst].append(r)
    found = {}
    for title, updates in titles.items():
        for r in updates:
            day = [o.average_rating for o in updates if r.updated_at - dt.timedelta(days=1) <= o.updated_at < r.updated_at]
            if day and round(10 * max(day)) - round(10 * r.average_rating) >= 5:
                found[title, r.updated_at] = (r.average_rating, max(day))
    return found


def test_rating_drops_with_restart(spark, folder, tmp_path):
    feed = spark.read.parquet(f"{folder}/rating_updates.parquet")
    arrivals, out, checkpoint = (str(tmp_path / name) for name in ("arrivals", "out", "checkpoint"))
    # by id instead of time, so that most files hold late updates
    for part in range(4):
        feed.where(F.col("updateId") % 4 == part).coalesce(1).write.mode("append").parquet(arrivals)
        if part % 2:
            run_rating_drops(spark, arrivals, out, checkpoint, files_per_trigger=1, fold=part == 3)
    found = rating_drops(spark, out).collect()
    assert {(r.tconst, r.updated_at): (r.average_rating, r.peak_rating) for r in found} == expected_drops(jobs.feed(spark, folder).collect())


def test_late_updates_withdraw_and_add_alerts(spark, tmp_path):
    arrivals, out, checkpoint = (str(tmp_path / name) for name in ("arrivals", "out", "checkpoint"))
    noon = dt.datetime(2026, 1, 2, 12)
    schema = "updateId long, tconst string, averageRating float, numVotes int, updatedAt timestamp, receivedAt timestamp"

    def deliver(*rows):
        spark.createDataFrame([(i, "t1", rating, 9, at, noon + dt.timedelta(days=i)) for i, rating, at in rows], schema).write.mode("append").parquet(arrivals)
        run_rating_drops(spark, arrivals, out, checkpoint)
        return [(r.updated_at, round(r.average_rating, 1), round(r.peak_rating, 1)) for r in rating_drops(spark, out).collect()]

    day = dt.timedelta(days=1)
    assert deliver((1, 8.0, noon), (2, 7.5, noon + day)) == [(noon + day, 7.5, 8.0)]  # exactly 24 hours and half a point
    assert deliver((3, 7.9, noon)) == []  # corrects the first
    assert deliver((4, 9.0, noon + day / 2)) == [(noon + day, 7.5, 9.0)]
    assert deliver((5, None, noon + day)) == []
    assert deliver() == []
