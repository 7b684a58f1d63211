"""Connected components of a large link list, in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenstats.session import IterationStore


def _toward_smallest(links: DataFrame, store: IterationStore) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it knows, itself included."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("node", "other")
    smallest = store.save(both.groupBy("node").agg(F.min("other").alias("other")), "smallest")
    smallest = smallest.select("node", F.least("node", "other").alias("low"))
    return both.where("other > node").join(smallest, "node").select(F.col("other").alias("high"), "low")


def _gather(links: DataFrame, store: IterationStore) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = store.save(links.groupBy("high").agg(F.min("low").alias("root")), "smallest")
    moved = links.join(smallest, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.where("high > low").unionByName(smallest.select("high", F.col("root").alias("low")))


def connected_components(links: DataFrame, store: IterationStore) -> DataFrame:
    """Every linked node with the smallest node reachable from it: ``node``, ``component``.

    ``links`` has two columns of orderable ids; direction, repeats, self-links
    and nulls do not matter.  Alternating star contractions shorten every path
    by about half per round, so long chains take few rounds, and each round is
    a pre-aggregated minimum and a join.  Nodes without a link to another node
    are not returned.
    """
    a, b = (F.col(c) for c in links.columns)
    state = store.save(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a != b).distinct(), "links"
    )
    while True:
        ends = state.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            state.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        )
        ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if ends.where("up > 1 or (up = 1 and down = 1)").isEmpty():
            return state.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = store.save(_toward_smallest(state, store).distinct(), "links")
        state = store.save(_gather(state, store).distinct(), "links")
