"""Run one job over a folder of tables and write its result as Parquet.

    python -m parlance top_tags /data/tables /data/out/top_tags
    python -m parlance --list

Jobs are the ``*_job(spark, data_dir)`` functions of the plan modules.
"""

from __future__ import annotations

import argparse
import sys

from parlance.plans import analysis, dashboard, messages, models, quality, streams, transcripts
from parlance.session import build_session

_MODULES = (dashboard, transcripts, messages, streams, models, analysis, quality)


def jobs() -> dict:
    found = {}
    for module in _MODULES:
        for name in dir(module):
            if name.endswith("_job") and not name.startswith("_"):
                found[name[: -len("_job")]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="parlance", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("out", nargs="?", help="output folder (Parquet); omitted: print rows")
    parser.add_argument("--list", action="store_true", help="list the job names")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job or missing data_dir: {args.job}")
    spark = build_session(args.master, f"parlance-{args.job}")
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=120)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
