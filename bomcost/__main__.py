"""Command line: run one named query over a data folder.

    python -m bomcost QUERY DATA_DIR [--out PATH] [--show N] [--master local[8]]

With ``--out`` the result is written as Parquet to PATH (a new folder);
otherwise the first rows are printed. Runs that write versions put them
below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from bomcost import queries
from bomcost.session import build_session


# Queries whose result tells a scheduler to stop, and the rows that do.
ALARMS = {"post_run_verification": "alert", "sync_alerts": "true"}


def available() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m bomcost", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=available(), metavar="QUERY")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"bomcost-{args.query}")
    df = getattr(queries, args.query)(spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    alarm = args.query in ALARMS and not df.filter(ALARMS[args.query]).isEmpty()
    spark.stop()
    return int(alarm)


if __name__ == "__main__":
    sys.exit(main())
