"""Run a job, the daily batch or the scoring stream from the command line.

    python -m txnlake <job> <data_dir> [--output PATH] [--show N] [--master URL]
    python -m txnlake daily <lake_root> [--incremental]
    python -m txnlake score <lake_root> --model PATH [--interval "2 seconds"]
    python -m txnlake --list

``data_dir`` holds the lake's tables as ``<name>.parquet``.  With ``--output`` a job's
result is written as Parquet (the path must not exist yet); otherwise its first rows are
shown.  ``daily`` ingests new landing files, brings silver up to date and rebuilds the
marts, then shows the row counts; ``score`` scores new landing files until stopped, with a
Python model saved by ``operators.scoring.save_python_model`` or an MLlib pipeline model.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from txnlake.plans import jobs
from txnlake.session import build_session


def available_jobs() -> dict:
    """Public functions of ``txnlake.plans.jobs`` taking (spark, data_dir)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            found[name] = fn
    return found


def load_model(spark, path: str):
    """An MLlib pipeline model if ``path`` holds one, else a saved Python model."""
    from pyspark.ml import PipelineModel

    from txnlake.operators.scoring import load_python_model
    from txnlake.sources.lake import path_exists
    if path_exists(spark, f"{path.rstrip('/')}/metadata"):
        return PipelineModel.load(path)
    return load_python_model(spark, path)


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job, and show or write its result."""
    parser = argparse.ArgumentParser(prog="txnlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--incremental", action="store_true")
    parser.add_argument("--model")
    parser.add_argument("--interval", default="2 seconds")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry) + ["daily", "score"]))
        return 0
    if not args.data_dir:
        parser.error("missing data_dir (or lake root); see --list")
    spark = build_session(args.master, app_name=f"txnlake-{args.job}")
    if args.job == "daily":
        from txnlake.plans.batch import run_daily_batch
        from txnlake.sources.lake import Lake
        run_daily_batch(spark, Lake(args.data_dir), incremental=args.incremental).show(truncate=False)
        return 0
    if args.job == "score":
        from txnlake.sources.lake import Lake
        from txnlake.streaming.scoring import start_scoring_stream
        if not args.model:
            parser.error("score needs --model")
        lake = Lake(args.data_dir)
        start_scoring_stream(spark, lake, load_model(spark, args.model), interval=args.interval).awaitTermination()
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
