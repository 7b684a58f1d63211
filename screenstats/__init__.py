"""screenstats: film and television catalog analytics on PySpark.

The library reads the seven tab-separated catalog dumps (titles, ratings,
people, credits, crew, episodes and regional aliases), normalises and cleans
them, and answers questions about them as lazy Spark DataFrames.  Every job is
expressed with DataFrame built-ins so Catalyst can prune, push down and plan
it; Python runs inside tasks only where Spark has no built-in (Unicode text
normalisation and a few per-partition model steps).
"""

__version__ = "0.1.0"
