"""Table-agnostic transforms between the dump form and the loaded form.

All of them are single projections (or one filter) over built-in expressions,
so they fuse into the scan's whole-stage code and never shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenstats.functions.naming import camel_case, snake_case

LIST_SEPARATOR = ","


def _names(cols: str | Iterable[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def split_lists(df: DataFrame, cols: str | Iterable[str]) -> DataFrame:
    """Split comma-joined strings into arrays in place.

    Every comma splits: no trimming, empty tokens are kept, NULL stays NULL
    and ``''`` gives ``['']``.
    """
    return df.withColumns({c: F.split(F.col(c), LIST_SEPARATOR, -1) for c in _names(cols)})


def join_lists(df: DataFrame, cols: str | Iterable[str]) -> DataFrame:
    """Join arrays back into comma-joined strings in place.

    NULL elements are skipped, ``[]`` gives ``''`` and NULL stays NULL.
    """
    return df.withColumns({c: F.array_join(F.col(c), LIST_SEPARATOR) for c in _names(cols)})


def decode_flags(df: DataFrame, cols: str | Iterable[str]) -> DataFrame:
    """Integer flags to booleans: 0 is false, any other integer true."""
    return df.withColumns({c: F.col(c).cast("boolean") for c in _names(cols)})


def encode_flags(df: DataFrame, cols: str | Iterable[str]) -> DataFrame:
    """Booleans to 0/1 integers; NULL stays NULL."""
    return df.withColumns({c: F.col(c).cast("int") for c in _names(cols)})


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column from camelCase to snake_case in one projection."""
    return df.toDF(*[snake_case(c) for c in df.columns])


def camel_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column from snake_case to camelCase in one projection."""
    return df.toDF(*[camel_case(c) for c in df.columns])


def drop_columns(df: DataFrame, cols: str | Iterable[str]) -> DataFrame:
    """Drop the named columns whatever they hold; unknown names are ignored."""
    return df.drop(*_names(cols))


def require_values(df: DataFrame, cols: str | Iterable[str]) -> DataFrame:
    """Drop rows holding NULL (or NaN) in any of the named columns."""
    return df.na.drop(how="any", subset=_names(cols))


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace NULLs by each column's default, given as ``{column: value}``.

    As with ``DataFrame.na.fill``, a value whose type does not suit the column
    leaves that column unchanged.
    """
    return df.na.fill(dict(defaults)) if defaults else df
