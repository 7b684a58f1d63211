"""The batch report writes twenty single-file reports matching the answers."""

import csv
from threading import Barrier

from screenstats.plans import batch
from screenstats.plans.catalog import clean_catalog, load_catalog
from tests.hand_catalog import write_hand_catalog


def test_report_batch_on_hand_catalog(spark, tmp_path):
    root = write_hand_catalog(tmp_path / "dumps")
    out = tmp_path / "reports"
    manifest = batch.report_batch(spark, str(root), str(out), as_of_year=2025).collect()
    assert [r.report for r in manifest] == [f"task.{i}" for i in range(1, 21)]
    c = clean_catalog(load_catalog(spark, str(root), fmt="tsv"))
    for (name, answer), row in zip(batch.answers(c, 2025), manifest):
        with open(out / f"{name}.tsv", newline="", encoding="utf-8") as f:
            lines = list(csv.reader(f, delimiter="\t"))
        assert lines[0] == answer.columns
        expected = [["\\N" if v is None else str(v).lower() if isinstance(v, bool) else str(v) for v in r]
                    for r in answer.collect()]
        assert len(lines) - 1 == row.row_count == len(expected)
        assert [[v for v in line] for line in lines[1:]] == expected
    # running again replaces the reports instead of failing or duplicating
    again = batch.report_batch(spark, str(root), str(out), as_of_year=2025).collect()
    assert again == manifest
    visible = sorted(p.name for p in out.iterdir() if not p.name.startswith("."))
    assert visible == sorted(f"task.{i}.tsv" for i in range(1, 21))


def test_questions_are_answered_side_by_side(spark):
    together = Barrier(2, timeout=30)
    assert batch.at_once(spark, lambda item: (together.wait() >= 0, item), range(6)) == [(True, i) for i in range(6)]
