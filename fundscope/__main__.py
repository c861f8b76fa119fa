"""Run one job from the command line.

    python -m fundscope JOB ROOT [--show N] [--write PATH] [--fund-codes A,B] [--symbols X,Y]
    spark-submit --py-files fundscope.zip -m fundscope top_funds /data/crawl --show 20

JOB is the name of a job in ``fundscope.plans`` (for example ``load_activity`` or
``top_funds``); ROOT is the folder of input tables. ``--write`` saves the result as a new
Parquet folder (it must not exist yet). ``--fund-codes`` and ``--symbols`` choose funds and stocks
for the jobs that take them, such as ``chart_data``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import plans
from .plans import (analytics, crawl, holdings, listing, loads, money, quality, reports,
                    streams)
from .session import build_session


def available_jobs() -> dict[str, object]:
    """Public functions of the plan modules whose first two parameters are (spark, root)."""
    jobs = {}
    for module in (reports, holdings, money, quality, crawl, listing, loads, analytics, streams):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def chosen(job, **lists: str | None) -> dict[str, list[str]]:
    """The comma-separated lists given, as arguments of ``job``."""
    given = {name: text.split(",") for name, text in lists.items() if text is not None}
    unknown = given.keys() - inspect.signature(job).parameters.keys()
    if unknown:
        raise SystemExit(f"{job.__name__} takes no {', '.join(sorted(unknown))}")
    return given


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m fundscope", description=plans.__doc__)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("root", help="folder holding the input tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--write", help="new Parquet folder for the result")
    parser.add_argument("--fund-codes", help="comma-separated fund codes (default: all)")
    parser.add_argument("--symbols", help="comma-separated stock symbols (default: all)")
    args = parser.parse_args(argv)
    job = jobs[args.job]
    options = chosen(job, fund_codes=args.fund_codes, symbols=args.symbols)
    spark = build_session()
    df = job(spark, args.root, **options)
    if args.write:
        df.write.mode("errorifexists").parquet(args.write)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
