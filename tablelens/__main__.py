"""Run one job from the command line and write its result.

    python -m tablelens retail.customer_spend_profile /data/tables --output /data/out/profile --format parquet
    python -m tablelens --list

A job is ``module.function`` under ``tablelens.plans``: a function of (spark, data_dir) returning a
DataFrame. Without ``--output`` the first rows are shown instead.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from tablelens import plans
from tablelens.session import build_session
from tablelens.sources.files import write_table


def available_jobs() -> list[str]:
    """``module.function`` names of every public job in ``tablelens.plans``."""
    names = []
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"tablelens.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"]:
                names.append(f"{info.name}.{name}")
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablelens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job as module.function, e.g. retail.customer_spend_profile")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables as {name}.parquet")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "avro"])
    parser.add_argument("--master", default=None, help="Spark master; default: the session's own")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(available_jobs()))
        return
    if not args.job or not args.data_dir:
        parser.error("job and data_dir are required")
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tablelens.plans.{module_name}"), func_name)
    spark = build_session(args.master) if args.master else build_session()
    result = job(spark, args.data_dir)
    if args.output:
        write_table(result, args.output, args.format)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
