"""Command-line runner: ``python -m eventlens run JOB --tables DIR --out DIR``.

``list`` shows the jobs over stored tables and ``run`` runs one, writing its result as
Parquet (or CSV) to the output folder, replacing what was there. ``baskets`` runs the
main shop job straight from CSV log files, and ``consume`` takes in new game events
from a topic; run it again to go on where it stopped.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from eventlens.plans import game, jobs, shop, streams


def available_jobs() -> dict:
    found = {}
    for mod in (shop, game, streams, jobs):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                found[f"{mod.__name__.rsplit('.', 1)[-1]}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventlens", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", help="job name as shown by 'list', e.g. shop.market_basket")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", required=True, help="output folder (replaced)")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--master", default=None, help="Spark master; default from spark-submit")
    baskets = sub.add_parser("baskets", help="category counts, product pairs and user affinity from CSV log files")
    baskets.add_argument("--csv", required=True, help="folder or pattern of the log files")
    baskets.add_argument("--out", required=True, help="output folder (its results are replaced)")
    consume = sub.add_parser("consume", help="add new game events of a topic to the players' totals")
    source = consume.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka bootstrap servers")
    source.add_argument("--topic-dir", help="folder of Parquet files that stands in for a broker")
    consume.add_argument("--out", required=True, help="folder of totals, quarantine and progress")
    for command in (baskets, consume):
        command.add_argument("--master", default=None, help="Spark master; default from spark-submit")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.command == "list":
        for name, fn in sorted(found.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}\t{summary[0] if summary else ''}")
        return 0
    if args.command == "run" and args.job not in found:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from eventlens.session import build_session
    from eventlens.sources.csv_files import write_csv

    spark = build_session(f"eventlens {args.command}", master=args.master)
    if args.command == "baskets":
        jobs.basket_affinity_from_csv(spark, args.csv, args.out)
        return 0
    if args.command == "consume":
        if args.brokers:
            streams.consume_game_topic(spark, args.out, options={"kafka.bootstrap.servers": args.brokers})
        else:
            streams.consume_game_topic(spark, args.out, "parquet", args.topic_dir)
        return 0
    result = found[args.job](spark, args.tables)
    if args.format == "csv":
        write_csv(result, args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
