"""Command line: run one report, job or SQL query over a table folder and write its result.

    python -m meteolake list
    python -m meteolake province_summary /data/weather /data/out/province_summary
    python -m meteolake sql /data/weather /data/out/hot --csv --query "SELECT * FROM observations WHERE temp_max > 40"

Reports are the ``run_*`` functions of ``meteolake.plans``; jobs that write their
own tables (cleaning, landing, streaming) also return what they wrote. SQL sees every table
under its name; one that the folder lacks has no rows. Results are Parquet in a new folder, or
with ``--csv`` headed CSV files beside any that the folder already holds.
"""

from __future__ import annotations

import argparse
import sys

from meteolake.plans import fact_loading, ingest, maps, measure_report, observation_reports, raw_cleaning, stream_landing
from meteolake.schemas import TABLES
from meteolake.session import build_session
from meteolake.sources.files import run_sql, write_csv
from meteolake.sources.tables import read_or_empty, table_path

MODULES = (observation_reports, raw_cleaning, ingest, fact_loading, maps, measure_report, stream_landing)


def available() -> dict:
    """Report name -> function, for every ``run_*`` function taking a session and a table folder."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            if name.startswith("run_"):
                found[name.removeprefix("run_")] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meteolake", description=__doc__.splitlines()[0])
    parser.add_argument("report", help="report or job name, 'sql' or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--query", help="the query that 'sql' runs")
    parser.add_argument("--csv", action="store_true", help="write CSV instead of Parquet")
    parser.add_argument("--master", default="local[*]", help="Spark master, or 'cluster' to keep the submitted one")
    args = parser.parse_args(argv)
    reports = available()
    if args.report == "list":
        print("\n".join(sorted(reports)))
        return 0
    if args.report == "sql" and args.query:
        reports["sql"] = lambda spark, folder: run_sql(
            spark, args.query, {name: read_or_empty(spark, table_path(folder, name), schema) for name, schema in TABLES.items()})
    if args.report not in reports or not args.data_dir or not args.output:
        parser.error(f"give a report name ({', '.join(sorted(reports))}), a table folder and an output path")
    spark = build_session(None if args.master == "cluster" else args.master)
    result = reports[args.report](spark, args.data_dir)
    if args.csv:
        write_csv(result, args.output)
    else:
        result.write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
