"""Every job that has reference SQL gives the same rows as DuckDB running that
SQL over the same Parquet tables, on the small scale and on the odd copy
(NULLs, repeated rows and repeated keys)."""

import pytest

from screenstats import jobs
from screenstats.sql import reference_sql, reference_sql_names
from tests.compare import assert_same, duck

# Jobs whose answers carry an order of their own; compared row by row.
ORDERED = {
    "top_recent_genres",
    "recent_votes_by_type",
    "rating_by_adult_flag",
    "cast_age_mix",
    "top_movie_per_year",
    "votes_by_credit_count",
    "top_regions",
    "top_rated_performers",
    "rating_by_runtime",
    "movie_votes_by_year",
    "movies_per_year",
    "top_genre_pairs",
    "recent_hit_directors",
    "longest_running_series",
    "top_directors_least_voted",
    "votes_by_alias_count",
    "top_adult_genres",
    "trending_titles",
}

BATCH_JOBS = [n for n in reference_sql_names() if hasattr(jobs, n) and not n.startswith("load_")]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_reference_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, con, reference_sql(name), ordered=name in ORDERED)
