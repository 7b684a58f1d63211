"""The versioned ratings merge is idempotent and survives a stop midway."""

import shutil
from datetime import datetime

from screenstats import jobs
from screenstats.plans.ratings_table import apply_rating_updates, current_ratings
from tests.compare import spark_rows


def test_merge_twice_changes_nothing(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    table = str(tmp_path / "ratings")
    first = sorted(spark_rows(jobs.merge_rating_updates(spark, root, table_path=table)))
    second = sorted(spark_rows(jobs.merge_rating_updates(spark, root, table_path=table)))
    assert first == second
    assert sorted(spark_rows(current_ratings(spark, table))) == second


def test_a_stopped_merge_leaves_the_current_version(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    table = tmp_path / "ratings"
    expected = sorted(spark_rows(jobs.merge_rating_updates(spark, root, table_path=str(table))))
    # a merge that stopped while writing its version: files but no _SUCCESS
    shutil.copytree(table / "version=0", table / "version=1")
    (table / "version=1" / "_SUCCESS").unlink()
    assert sorted(spark_rows(current_ratings(spark, str(table)))) == expected
    again = apply_rating_updates(spark, str(table), jobs.feed(spark, root))
    assert sorted(spark_rows(again)) == expected


def test_a_correction_outlives_repeated_deliveries(spark, tmp_path):
    kinds = "update_id long, tconst string, average_rating float, num_votes int, updated_at timestamp, received_at timestamp"
    day = datetime(2026, 1, 1)
    first = spark.createDataFrame([(1, "tt1", 5.0, 10, day, day.replace(hour=1))], kinds)
    correction = spark.createDataFrame([(2, "tt1", 6.0, 11, day, day.replace(hour=2))], kinds)
    ratings = spark.createDataFrame([("tt1", 4.0, 9)], "tconst string, average_rating float, num_votes int")
    for feed in (first, correction, first):
        found = apply_rating_updates(spark, str(tmp_path / "ratings"), feed, initial=ratings)
    assert found.columns == ["tconst", "average_rating", "num_votes", "updated_at"]
    assert [(r.average_rating, r.num_votes) for r in found.collect()] == [(6.0, 11)]
