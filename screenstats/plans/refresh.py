"""What a delivery changes in the catalog report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenstats.plans.batch import answers, at_once, export_answers
from screenstats.plans.catalog import Catalog, clean_catalog, persist_catalog, release_catalog


def _comparable(answer: DataFrame) -> DataFrame:
    """The answer with means rounded, as their last digits depend on the order of summing."""
    means = {f.name for f in answer.schema.fields if isinstance(f.dataType, T.DoubleType)}
    return answer.select(*(F.round(c, 9).alias(c) if c in means else F.col(c) for c in answer.columns))


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """``rows_before``, ``rows_after``, ``added`` and ``removed``: rows are compared in all columns and counted with repeats."""
    sides = [_comparable(x).withColumn("_side", F.lit(side)) for side, x in ((-1, before), (1, after))]
    rows = sides[0].union(sides[1]).groupBy(*before.columns)
    rows = rows.agg(*(F.count_if(F.col("_side") == side).alias(name) for side, name in ((-1, "_before"), (1, "_after"))))
    gain = F.col("_after") - F.col("_before")
    totals = {"rows_before": F.col("_before"), "rows_after": F.col("_after"), "added": F.greatest(gain, F.lit(0)), "removed": F.greatest(-gain, F.lit(0))}
    return rows.agg(*(F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in totals.items()))


def refresh_report(spark: SparkSession, before: Catalog, after: Catalog, out: str, *, as_of_year: int | None = None) -> DataFrame:
    """Export the report over the refreshed catalog into ``out`` and count how much each answer changed."""
    catalogs = [persist_catalog(clean_catalog(c)) for c in (before, after)]
    try:
        new = export_answers(catalogs[1], out, as_of_year)

        def compare(report: tuple[str, DataFrame]) -> tuple:
            name, old = report
            counts = changed_rows(old, new[name]).first()
            new[name].unpersist()
            return name, *counts

        found = at_once(spark, compare, answers(catalogs[0], as_of_year))
    finally:
        for catalog in catalogs:
            release_catalog(catalog)
    return spark.createDataFrame(found, "report string, rows_before bigint, rows_after bigint, added bigint, removed bigint")
