"""Run a job from the command line (also as a ``spark-submit`` main file).

    python -m playlake daily_delivery --root /data/plays --day 2019-02-08 \\
        --min-rows 100 --out /shared/deliveries
    python -m playlake delivery_backfill --root /data/plays --start 2019-02-01 \\
        --end 2019-02-14 --out /shared/deliveries
    python -m playlake zip_subscription_counts --root /data/plays --save /shared/reports/zip
    python -m playlake materialize_enriched_dataset --root /data/plays --out /shared/dataset
    python -m playlake plays_by_age_gender --root /data/plays --dataset /shared/dataset

A job's result is written as Parquet to ``--save``, or its first rows are
printed.  Bad arguments stop the run before Spark starts.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from playlake.plans import (activity, delivery, estimates, landing, models, partners, privacy, quality,
                            reports, shareable, snapshots, streams)

_MODULES = (activity, delivery, estimates, landing, models, partners, privacy, quality, reports, shareable,
            snapshots, streams)


def jobs() -> dict:
    """Every job of the plans modules: functions taking ``(spark, root, ...)``."""
    found = {}
    for mod in _MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                found[name.removesuffix("_job")] = fn
    return found


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="playlake", description="Run a playlake job.")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("--root", required=True, help="folder holding the input tables")
    parser.add_argument("--save", help="write the result as Parquet here")
    parser.add_argument("--out", help="output folder of jobs that deliver or store files")
    parser.add_argument("--day", help="batch day, yyyy-MM-dd")
    parser.add_argument("--start", help="first day of a range, yyyy-MM-dd")
    parser.add_argument("--end", help="last day of a range, yyyy-MM-dd")
    parser.add_argument("--min-rows", type=int, help="minimum dataset rows for a delivery")
    parser.add_argument("--dataset", help="stored enriched dataset for report jobs to read")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    if args.min_rows is not None and args.min_rows < 0:
        parser.error("--min-rows must not be negative")
    return args


def job_kwargs(fn, args: argparse.Namespace) -> dict:
    """Pass the options the job accepts; the output folder goes to whichever
    of ``out``, ``out_root`` or ``store`` it takes."""
    params = inspect.signature(fn).parameters
    given = {"day": args.day, "start": args.start, "end": args.end, "min_rows": args.min_rows,
             "dataset_path": args.dataset}
    kwargs = {k: v for k, v in given.items() if v is not None and k in params}
    unused = [k for k, v in given.items() if v is not None and k not in params]
    if unused:
        raise SystemExit(f"{fn.__name__} takes no option {', '.join('--' + u.replace('_', '-') for u in unused)}")
    if args.out:
        target = next((p for p in ("out", "out_root", "store", "path") if p in params), None)
        if target is None:
            raise SystemExit(f"{fn.__name__} writes no files; use --save for its result")
        kwargs[target] = args.out
    return kwargs


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    fn = jobs()[args.job]
    kwargs = job_kwargs(fn, args)
    from playlake.session import build_session
    spark = build_session(args.master, f"playlake-{args.job}")
    result = fn(spark, args.root, **kwargs)
    if args.save:
        result.write.mode("error").parquet(args.save)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
