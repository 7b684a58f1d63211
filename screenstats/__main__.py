"""Command line: run the catalog report or one job.

    python -m screenstats report --dumps DIR --out DIR [--format tsv|parquet] [--as-of-year YEAR] [--unquoted]
    python -m screenstats job NAME --catalog DIR [--format parquet|tsv] [--out DIR] [--phrase TEXT ...]
    python -m screenstats convert --dumps DIR --out DIR [--unquoted]

``--unquoted`` reads dumps whose texts hold loose double quotes.  ``job`` prints the answer (or writes it as Parquet to ``--out``).  The Spark
session comes from the environment (``spark-submit`` or a local default),
with the web UI off.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from screenstats import jobs
from screenstats.plans.batch import report_batch
from screenstats.plans.catalog import convert_dumps


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    )


def _parameters() -> dict[str, type]:
    """What jobs take besides their tables, such as a search phrase, with its type."""
    found = {}
    for name in _job_names():
        for parameter in list(inspect.signature(getattr(jobs, name)).parameters.values())[2:]:
            if parameter.name not in ("fmt", "out"):
                found[parameter.name] = int if "int" in str(parameter.annotation) else str
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="screenstats")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run the twenty-question report")
    rep.add_argument("--dumps", required=True)
    rep.add_argument("--out", required=True)
    rep.add_argument("--format", default="tsv", choices=["tsv", "parquet"])
    rep.add_argument("--as-of-year", type=int, default=None)
    rep.add_argument("--unquoted", action="store_true", help="double quotes in TSV dumps are ordinary characters")
    conv = sub.add_parser("convert", help="write Parquet copies of the seven dumps")
    conv.add_argument("--dumps", required=True)
    conv.add_argument("--out", required=True)
    conv.add_argument("--unquoted", action="store_true", help="double quotes are ordinary characters")
    job = sub.add_parser("job", help="run one job")
    job.add_argument("name", choices=_job_names())
    job.add_argument("--catalog", required=True)
    job.add_argument("--format", default="parquet", choices=["tsv", "parquet"])
    job.add_argument("--out", default=None)
    for name, kind in _parameters().items():
        job.add_argument(f"--{name.replace('_', '-')}", type=kind, default=None, help="for jobs that take it")
    args = parser.parse_args(argv)
    given = {name: getattr(args, name) for name in _parameters() if getattr(args, name, None) is not None}
    if args.command == "job" and (unknown := given.keys() - inspect.signature(getattr(jobs, args.name)).parameters):
        parser.error(f"{args.name} takes no {', '.join(sorted(unknown))}")

    # batch runs need no web UI
    spark = SparkSession.builder.appName("screenstats").config("spark.ui.enabled", "false").getOrCreate()
    if args.command == "convert":
        for name, path in convert_dumps(spark, args.dumps, args.out, unquoted=args.unquoted).items():
            print(name, path)
        return
    if args.command == "report":
        how = {"fmt": args.format, "as_of_year": args.as_of_year, "unquoted": args.unquoted}
        report_batch(spark, args.dumps, args.out, **how).show(truncate=False)
        return
    fn = getattr(jobs, args.name)
    kwargs = {"fmt": args.format} if "fmt" in inspect.signature(fn).parameters else {}
    answer = fn(spark, args.catalog, **kwargs, **given)
    if args.out:
        answer.write.mode("overwrite").parquet(args.out)
    else:
        answer.show(50, truncate=False)


if __name__ == "__main__":
    main()
