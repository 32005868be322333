"""Command line: run the stored study pipeline or one query.

    python -m domainlex study  --tables /data/tables --root /data/study [--mode overwrite]
    python -m domainlex query  cross_domain_matrix --tables /data/tables --out /data/out/matrix
    python -m domainlex list

With ``spark-submit`` the cluster's session settings apply; run locally, a
``local[*]`` session is created.  Query results are written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from domainlex.plans import jobs, study
from domainlex.sources import tables

#: Query name -> function in ``domainlex.plans.study`` where the two differ.
RENAMED = {"lexicon": "lexicon_scores"}
NOT_QUERIES = {"review_table", "prepared_rows", "split_rows", "train_rows", "trained_lexicons", "scoring_lexicons",
               "study_lexicons", "rated_rows", "matrix", "scored_cells", "landed_reviews"}


def available_queries() -> dict:
    found = {}
    for name, fn in inspect.getmembers(study, inspect.isfunction):
        if fn.__module__ != study.__name__ or name.startswith("_") or name in NOT_QUERIES:
            continue
        found[name] = fn
    for public, internal in RENAMED.items():
        found[public] = found.pop(internal)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="domainlex", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("study", help="prepare, split, train and evaluate; store every stage")
    run.add_argument("--tables", required=True, help="folder holding reviews.parquet and manifests.parquet")
    run.add_argument("--root", required=True, help="output folder for processed/, split/, lexicons/, results/")
    run.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    one = sub.add_parser("query", help="run one query and write its rows as Parquet")
    one.add_argument("name")
    one.add_argument("--tables", required=True)
    one.add_argument("--out", required=True)
    sub.add_parser("list", help="list the query names")
    args = parser.parse_args(argv)

    queries = available_queries()
    if args.command == "list":
        print("\n".join(sorted(queries)))
        return 0
    spark = SparkSession.builder.appName("domainlex").getOrCreate()
    if args.command == "study":
        jobs.sentiment_study(spark, tables.read_reviews(spark, args.tables), tables.read_manifests(spark, args.tables),
                             args.root, mode=args.mode)
        return 0
    if args.name not in queries:
        parser.error(f"unknown query {args.name!r}; see 'python -m domainlex list'")
    queries[args.name](spark, args.tables).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
