"""Readers: the catalog's tab-separated dumps, their Parquet copies and the
rating update feed."""
