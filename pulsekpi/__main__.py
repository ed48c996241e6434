"""Command line: ``python -m pulsekpi <command> ...``.

Commands:

* ``report NAME --tables DIR --out PATH``: run one report of :mod:`pulsekpi.tablejobs` and write it as Parquet.
* ``backfill --tables DIR --out DIR``: recompute the KPI tables, rejects and counters from stored messages.
* ``rebuild --tables DIR --store DIR --first yyyyMMdd --last yyyyMMdd``: replace chosen days in a store.
* ``restart --tables DIR --out DIR``: resume the consumer group from its stored offsets.
* ``stream --landing DIR --tables DIR --work DIR [--available-now]``: run the one-second streaming job over a
  folder of landed message files.
"""

from __future__ import annotations

import argparse
import sys

from pulsekpi import tablejobs
from pulsekpi.plans import backfill
from pulsekpi.session import build_session
from pulsekpi.sources.messages import log_stream_source
from pulsekpi.streaming.job import KpiStreamJob
from pulsekpi.tables import TableFolder


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="pulsekpi", description="Top-up transaction KPIs on Spark")
    p.add_argument("--master", default=None, help="Spark master, e.g. local[8]; the cluster's default if omitted")
    sub = p.add_subparsers(dest="command", required=True)

    report = sub.add_parser("report", help="run one report and write it")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--out", required=True)

    for name in ("backfill", "restart"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--tables", required=True)
        cmd.add_argument("--out", required=True)

    rebuild = sub.add_parser("rebuild", help="replace chosen request days in a backfilled store")
    rebuild.add_argument("--tables", required=True)
    rebuild.add_argument("--store", required=True)
    rebuild.add_argument("--first", required=True)
    rebuild.add_argument("--last", required=True)

    stream = sub.add_parser("stream", help="run the streaming job over landed files")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--tables", required=True, help="folder holding the province dictionary")
    stream.add_argument("--work", required=True)
    stream.add_argument("--available-now", action="store_true")
    stream.add_argument("--files-per-trigger", type=int, default=1)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    tables = TableFolder(spark, args.tables)
    if args.command == "report":
        job = getattr(tablejobs, args.name, None)
        if job is None or args.name.startswith("_"):
            print(f"unknown report {args.name}", file=sys.stderr)
            return 2
        job(spark, args.tables).write.mode("overwrite").parquet(args.out)
    elif args.command == "backfill":
        backfill.kpi_batch_backfill(tables.messages(""), tables.dictionary(), args.out)
    elif args.command == "restart":
        backfill.kpi_restart_resume(
            tables.messages(""), tables.ledger(), tables.counter_snapshot(), tables.dictionary(), args.out
        )
    elif args.command == "rebuild":
        backfill.kpi_day_rebuild(tables.messages(""), tables.dictionary(), args.store, args.first, args.last)
    elif args.command == "stream":
        job = KpiStreamJob(spark, args.work, tables.dictionary())
        source = log_stream_source(spark, args.landing, tables.settings.topic, args.files_per_trigger)
        if args.available_now:
            job.run(source)
        else:
            job.start(source).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
