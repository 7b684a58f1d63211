"""Column-level helpers: naming rules, table transforms and text normalisation."""
