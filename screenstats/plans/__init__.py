"""Questions about the catalog, each a function from loaded tables to a lazy
DataFrame, grouped by subject."""
