"""Physical plans: built-in expressions only (Python runs only where text
must be Unicode-normalised), no cartesian products, and filters reach the
Parquet scans."""

import pytest

from screenstats import jobs
from screenstats.plans.batch import QUESTIONS

TEXT_JOBS = {"alias_title_matches", "people_namesakes", "title_word_frequency", "title_search"}
PLAIN_JOBS = [name for name, _ in QUESTIONS] + [
    "weighted_top_movies",
    "top_titles_per_genre",
    "genre_share_by_decade",
    "title_count_rollup",
    "movies_per_year_growth",
    "rating_coverage_by_type",
    "rating_vote_correlation_by_type",
    "person_career_span",
    "director_filmography",
    "profession_counts",
    "known_for_ratings",
    "crew_credit_agreement",
    "credits_by_category_year",
    "series_summary",
    "season_rating_trend",
    "episode_numbering_gaps",
    "region_language_counts",
    "column_null_profile",
    "duplicate_keys",
    "orphan_references",
    "invalid_values",
    "feed_lateness_by_day",
    "daily_vote_gain",
    "trending_titles",
    "title_dump_changes",
    "approx_distinct_performers_per_genre",
    "approx_rating_quantiles_by_type",
    "approx_top_credited_people",
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", PLAIN_JOBS + sorted(TEXT_JOBS))
def test_plan_shape(spark, folder, name):
    plan = physical(getattr(jobs, name)(spark, folder))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in TEXT_JOBS:
        assert "ArrowEvalPython" not in plan


def test_year_filter_reaches_the_scan(spark, folder):
    plan = jobs.top_recent_genres(spark, folder, as_of_year=2020)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(startYear,2015)" in plan


def test_per_genre_top_k_limits_before_the_shuffle(spark, folder):
    plan = physical(jobs.top_titles_per_genre(spark, folder))
    assert "WindowGroupLimit" in plan


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_names_are_normalised_once(spark, data_dir):
    assert _plan(jobs.people_namesakes(spark, f"{data_dir}/sf0.001")).count("EvalPython [") == 1


def test_titles_are_not_shuffled_by_type(spark, data_dir):
    plan = _plan(jobs.runtime_outliers(spark, f"{data_dir}/sf0.001"))
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning(title_type") == 1


def test_yearly_winners_are_picked_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.top_movie_per_year(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and plan.count("title_ratings") == 1


def test_cast_ages_read_each_table_once(spark, data_dir):
    plan = _plan(jobs.cast_age_mix(spark, f"{data_dir}/sf0.001"))
    assert plan.count("FileScan") == 3
