"""Command line: run one job over a folder of rental tables.

    python -m reelhouse top_categories --source /data/rentals
    python -m reelhouse customer_balance --source /data/rentals --output /out/balances
    python -m reelhouse end_to_end_run --source /data/rentals --run-dir /shared/runs/2026-01-05

Without ``--output`` the result is shown (at most ``--rows`` rows); with it the
result is written as Parquet.  Jobs that write their own output (migration,
purge, upserts, streams) put it under ``spark.checkpoint.dir`` unless given a
folder.
"""

from __future__ import annotations

import argparse
import inspect

from reelhouse.plans import estimates, ledger, maintenance, migration, network, reports, risk, runs, views
from reelhouse.session import build_session
from reelhouse.sources.store import write_parquet
from reelhouse.streaming import rentals as streams

_MODULES = (reports, views, ledger, maintenance, estimates, network, risk, migration, runs, streams)


def jobs() -> dict:
    """Every public job of the plan modules: takes (spark, source), returns a DataFrame."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "source"] and str(sig.return_annotation) == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="reelhouse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--source", required=True, help="folder with one Parquet table per name")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--run-dir", help="run folder for end_to_end_run (reuse it to restart)")
    parser.add_argument("--rows", type=int, default=50, help="rows to show")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(f"reelhouse-{args.job}", master=args.master)
    fn = available[args.job]
    kwargs = {"run_dir": args.run_dir} if args.run_dir and "run_dir" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.source, **kwargs)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
