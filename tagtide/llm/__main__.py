"""``python -m tagtide.llm QUERY DATA OUTPUT``: run a predefined corpus query and write its result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tagtide.llm import queries
from tagtide.session import build_session
from tagtide.sources.scratch import temporary_tables

QUERIES = {
    name: func
    for name, func in inspect.getmembers(queries, inspect.isfunction)
    if func.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query named in ``argv``, creating a session if ``spark`` is not provided."""
    parser = argparse.ArgumentParser(
        prog="python -m tagtide.llm", description="Run a corpus query."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data", help="folder of <table>.parquet tables")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = spark or build_session(f"tagtide {args.query}")
    with temporary_tables(spark):
        QUERIES[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
