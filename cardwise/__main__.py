"""Command line: ``python -m cardwise list`` or ``python -m cardwise run QUERY INPUT OUTPUT``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cardwise.plans import registry


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardwise", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query and write its result as Parquet")
    run.add_argument("query")
    run.add_argument("input", help="folder with the delivered tables")
    run.add_argument("output", help="folder to write the result to")
    args = parser.parse_args(argv)

    queries = registry.queries()
    if args.command == "list":
        for name, fn in sorted(queries.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    spark = SparkSession.builder.appName(f"cardwise {args.query}").getOrCreate()
    queries[args.query](spark, args.input).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
