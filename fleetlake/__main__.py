"""Run one named job from the command line.

    python -m fleetlake JOB TABLES_DIR [--out FOLDER] [--show N] [--master URL]

Without ``--out`` the first rows are shown; with it the result is written there as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from fleetlake.plans import feed_reports, lake_jobs, model_jobs, movement_reports, stream_jobs, trip_jobs
from fleetlake.session import build_session


def jobs() -> dict:
    found = {}
    for module in (lake_jobs, trip_jobs, feed_reports, movement_reports, stream_jobs, model_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="fleetlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = known[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
