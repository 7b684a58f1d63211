"""Approximate aggregates stay within their stated error of exact answers."""

import math
from collections import Counter, defaultdict

import pandas as pd
import pytest

from screenstats import jobs

PERFORMERS = {"self", "actor", "actress"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_distinct_performers_within_five_percent(spark, folder):
    titles = pd.read_parquet(f"{folder}/title_basics.parquet")
    credits = pd.read_parquet(f"{folder}/title_principals.parquet")
    genres = {t: set(g.split(",")) for t, g in zip(titles.tconst, titles.genres) if g is not None}
    exact = defaultdict(set)
    for t, n, c in zip(credits.tconst, credits.nconst, credits.category):
        if c in PERFORMERS:
            for g in genres.get(t, ()):
                exact[g].add(n)
    got = dict((g, v) for g, v in jobs.approx_distinct_performers_per_genre(spark, folder).collect())
    assert set(got) == set(exact)
    for g, people in exact.items():
        assert abs(got[g] - len(people)) <= 0.05 * len(people)


def test_rating_quantiles_within_one_percent_of_rank(spark, folder):
    titles = pd.read_parquet(f"{folder}/title_basics.parquet")[["tconst", "titleType"]]
    ratings = pd.read_parquet(f"{folder}/title_ratings.parquet")
    rated = ratings[ratings.averageRating.notna()].merge(titles, on="tconst")
    groups = {k: sorted(g.averageRating) for k, g in rated.groupby(rated.titleType.fillna("<null>"))}
    for t, p10, p50, p90 in jobs.approx_rating_quantiles_by_type(spark, folder).collect():
        values = groups["<null>" if t is None else t]
        n = len(values)
        for q, v in ((0.1, p10), (0.5, p50), (0.9, p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (t, q, v)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9


def test_top_credited_people(spark, folder):
    credits = pd.read_parquet(f"{folder}/title_principals.parquet")
    counts = Counter(credits.nconst)
    n = len(credits)
    ranked = sorted(counts.values(), reverse=True)
    twenty_first = ranked[20] if len(ranked) > 20 else 0
    twentieth = ranked[19]
    got = jobs.approx_top_credited_people(spark, folder).collect()
    assert len(got) == 20
    for person, estimate in got:
        assert abs(estimate - counts[person]) <= 0.001 * n
        assert counts[person] >= twentieth - 0.002 * n
    listed = {p for p, _ in got}
    for person, c in counts.items():
        if c > twenty_first + 0.002 * n:
            assert person in listed
