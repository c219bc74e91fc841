"""Run one job over a folder of ledger tables.

    python -m ledgerlens list
    python -m ledgerlens <job> <folder> [--show N] [--out PATH]

The job's result is shown (``--show``) or written as Parquet (``--out``).
Jobs that keep state (loads, snapshots, exports) write under the session's
``spark.checkpoint.dir``, which must name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _jobs() -> dict:
    from .plans import jobs

    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "path"]:
            out[name[:-4] if name.endswith("_job") else name] = fn
    out.pop("seeded_store", None)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.job == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job or missing folder; try: {sys.argv[0]} list")
    from pyspark.sql import SparkSession

    from .session import apply_recommended_conf

    spark = SparkSession.builder.appName(f"ledgerlens {args.job}").getOrCreate()
    apply_recommended_conf(spark)
    df = jobs[args.job](spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
