"""Run a packaged job from the command line.

    python -m riskstream list
    python -m riskstream run score_transactions /data/landing --out /data/out/scored
    python -m riskstream run user_sessions /data/landing --show 20

A job's result is written as Parquet to ``--out`` (a new folder), or shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import alert_jobs, feedback_jobs, graph_model_jobs, history_jobs, scoring_jobs, stream_jobs, topic_reports
from .session import build_session

MODULES = [scoring_jobs, alert_jobs, history_jobs, topic_reports, stream_jobs, graph_model_jobs, feedback_jobs]
HELPERS = {"raw_records", "parsed_records", "scored_records", "parsed_with_meta", "kept", "stored",
           "alert_records", "valid_alert_records", "labelled_scores", "labelled_set", "train_model",
           "graph_transactions", "raw_topic", "alert_topic", "transactions_to_alerts", "not_nan", "sample_mask"}


def jobs() -> dict[str, object]:
    """Every public ``(spark, base_dir, ...)`` job of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="riskstream")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("base_dir", help="folder holding the stored tables")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; try 'list'", file=sys.stderr)
        return 2
    spark = build_session(args.master, app_name=f"riskstream-{args.job}")
    result = registry[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
