"""Jobs write below the session's shared checkpoint folder."""

from screenstats.session import IterationStore, cut_lineage, run_dir, shared_dir


def test_shared_dir_is_the_checkpoint_folder(spark):
    assert shared_dir(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_run_dirs_are_fresh(spark):
    a, b = run_dir(spark, "x"), run_dir(spark, "x")
    assert a != b and a.startswith(shared_dir(spark))


def test_iteration_store_keeps_only_the_newest_step(spark, tmp_path):
    store = IterationStore(spark, "steps")
    first = store.save(spark.range(3), "state")
    second = store.save(first.selectExpr("id + 1 AS id"), "state")
    assert sorted(r.id for r in second.collect()) == [1, 2, 3]
    assert cut_lineage(second).count() == 3
