"""Graph steps that must end with a right answer or say that they have none."""

import numpy as np
import pytest

from screenstats.operators.components import connected_components
from screenstats.plans.quality import column_null_profile
from screenstats.session import IterationStore


def test_a_chain_takes_few_rounds(spark):
    store = IterationStore(spark, "chain")
    links = [(i, i + 1) for i in range(1000)] + [(5000, 4000), (4000, 4000), (None, 3), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long"), store).collect())
    assert found == dict.fromkeys(range(1, 1001), 0) | {5000: 4000}
    assert store.step < 60


def test_columns_of_an_empty_table_are_profiled(spark):
    found = column_null_profile({"t": spark.createDataFrame([], "a int, b string")}).collect()
    assert sorted(tuple(r) for r in found) == [("t", "a", 0, 0, 0), ("t", "b", 0, 0, 0)]
