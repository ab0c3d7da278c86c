"""Command line: run the monitor for a month, sync the registry, ingest, or run one job.

Examples::

    python -m growthwatch monitor --data /data/erp --month 2026-11 --persist all --guard
    python -m growthwatch sync-registry --data /data/erp --version 2026-11
    python -m growthwatch ingest --data /data/erp
    python -m growthwatch extract purchases --data /data/erp --start 2026-01-01 --end 2026-06-30 --company 12
    python -m growthwatch job purchases_alert_check --data /data/erp --out /data/reports/alerts

Outputs go below ``spark.checkpoint.dir`` (or ``--output-root``); each
command prints a one-line JSON summary.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from decimal import Decimal

from growthwatch.session import OUTPUT_ROOT_KEY, build_session


def _jobs() -> dict:
    from growthwatch.jobs import analysis, extracts, history, ingest, monitoring, registry, streams

    found = {}
    for module in (analysis, extracts, history, ingest, monitoring, registry, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if (
                callable(fn)
                and not name.startswith("_")
                and getattr(fn, "__module__", "") == module.__name__
                and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
            ):
                found[name] = fn
    return found


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="growthwatch", description=__doc__.split("\n")[0])
    p.add_argument("--master", help="Spark master (default: from the environment)")
    p.add_argument("--shuffle-partitions", type=int, help="spark.sql.shuffle.partitions")
    p.add_argument("--output-root", help="folder for job outputs (default: below spark.checkpoint.dir)")
    sub = p.add_subparsers(dest="command", required=True)

    m = sub.add_parser("monitor", help="run the monitor for one month")
    m.add_argument("--data", required=True, help="folder holding the input tables as <name>.parquet")
    m.add_argument("--month", required=True, help="calendar month YYYY-MM")
    m.add_argument("--metrics", default="headcount,purchases,sales")
    m.add_argument("--persist", choices=["none", "alerted", "all"], default="none")
    m.add_argument("--notify", choices=["digest", "per_alert", "none"], default="digest")
    m.add_argument("--guard", action="store_true", help="store only tax ids present in the registry")
    m.add_argument("--no-seed", action="store_true", help="do not store companies without history")
    m.add_argument("--first-rule", action="store_true", help="also alert against the first snapshot")
    m.add_argument("--threshold", type=Decimal, default=Decimal("0.20"), help="growth that alerts, e.g. 0.30")
    m.add_argument("--codes", default="8", help="comma-separated leave codes that end an employment")
    m.add_argument("--job", default="monitor", help="name of the output folder of this monitor")

    r = sub.add_parser("sync-registry", help="bring the client registry in line with the ERP")
    r.add_argument("--data", required=True)
    r.add_argument("--version", required=True, help="label of the registry version to publish, e.g. 2026-11")
    r.add_argument("--preserve", default="", help="comma-separated columns whose existing values are kept")

    i = sub.add_parser("ingest", help="validate the input tables and store typed copies")
    i.add_argument("--data", required=True)

    e = sub.add_parser("extract", help="export purchases, sales or invoices of a period as delimited text")
    e.add_argument("name", choices=["purchases", "sales", "invoices"])
    e.add_argument("--data", required=True)
    e.add_argument("--start", required=True, help="first day, YYYY-MM-DD")
    e.add_argument("--end", required=True, help="last day, YYYY-MM-DD")
    e.add_argument("--company", type=int, help="company id (default: all; invoices need one)")

    j = sub.add_parser("job", help="run one named job of the scheduled run")
    j.add_argument("name")
    j.add_argument("--data", required=True)
    j.add_argument("--out", help="write the result to this new folder as Parquet (default: count the rows)")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    if args.output_root:
        spark.conf.set(OUTPUT_ROOT_KEY, args.output_root)
    summary: dict = {"command": args.command}
    if args.command == "monitor":
        from growthwatch.jobs.monitoring import monitor_month
        from growthwatch.operators.compare import VS_FIRST, VS_LAST

        result = monitor_month(
            spark,
            args.data,
            args.month,
            tuple(m.strip() for m in args.metrics.split(",") if m.strip()),
            job=args.job,
            persist=args.persist,
            notify=args.notify,
            guard=args.guard,
            seed_new=not args.no_seed,
            rules=(VS_LAST, VS_FIRST) if args.first_rule else (VS_LAST,),
            threshold=args.threshold,
            codes=tuple(int(code) for code in args.codes.split(",")),
        )
        summary.update(month=args.month, counts=result.counts)
    elif args.command == "sync-registry":
        from growthwatch.jobs.params import Tables, output_dir
        from growthwatch.plans.registry_sync import SyncPaths, current_registry, sync_registry

        t = Tables(spark, args.data)
        paths = SyncPaths(output_dir(spark, "registry_sync", args.data))
        base = current_registry(spark, paths, args.version, t.registry)
        preserve = [c.strip() for c in args.preserve.split(",") if c.strip()]
        published = sync_registry(
            spark, t.company, t.municipality, t.federal_unit, base, paths, args.version, preserve
        )
        summary.update(version=args.version, rows=published.count(), path=paths.registry)
    elif args.command == "ingest":
        from growthwatch.jobs.ingest import erp_ingest

        summary["tables"] = {r["table_name"]: r.asDict() for r in erp_ingest(spark, args.data).collect()}
    elif args.command == "extract":
        from growthwatch.jobs.extracts import export_extract

        summary.update(extract=args.name, path=export_extract(spark, args.data, args.name, args.start, args.end, args.company))
    else:
        jobs = _jobs()
        if args.name not in jobs:
            print(f"unknown job {args.name}; known: {', '.join(sorted(jobs))}", file=sys.stderr)
            return 2
        df = jobs[args.name](spark, args.data)
        if args.out:
            df.write.parquet(args.out)
            summary.update(job=args.name, out=args.out)
        else:
            summary.update(job=args.name, rows=df.count())
    print(json.dumps(summary, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
