"""Run one job: ``spark-submit -m repscope JOB DATA_DIR [--set NAME=VALUE]... [--out PATH] [--show N]``.

Jobs are the functions of ``repscope.jobs`` (for example ``country_verdict``
or ``collect_comments``). The result is written as Parquet to ``--out``, or
its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from repscope.jobs import catalog, collection, log, models, reports, storage
from repscope.session import build_session

MODULES = (reports, log, collection, catalog, storage, models)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="repscope", description="Run a product-reputation job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder of <table>.parquet inputs")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", type=lambda x: x.partition("=")[::2],
                        help="a parameter of the job, such as product or store")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"repscope-{args.job}")
    result = jobs[args.job](spark, args.data_dir, **dict(args.set))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
