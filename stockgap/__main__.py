"""Command line: ``python -m stockgap daily|reconcile|attribute|files|load|history|backfill ...``.

``daily`` and ``history`` exit with 1 when any export day failed the gate, after the good days are written.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from stockgap.plans import loading, report_set, runs
from stockgap.session import build_session
from stockgap.sinks.files import write_area_summary
from stockgap.sources.report_files import list_export_files, read_report_files


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stockgap", description=__doc__)
    parser.add_argument("--master", default=None, help="Spark master; spark-submit's when omitted")
    sub = parser.add_subparsers(dest="command", required=True)

    daily = sub.add_parser("daily", help="run the daily report from raw export files")
    daily.add_argument("--exports", required=True, help="folder with Demand/, Despatch/ and Stock/ exports")
    daily.add_argument("--exclusions", required=True, help="exclusions list (.csv), or folder of the store_exclusions table")
    daily.add_argument("--out", required=True, help="output folder")
    daily.add_argument("--stage-export", action="store_true", help="also write the filtered stock rows and area totals")

    for name, text in (("reconcile", "step one of a day: write its failures"),
                       ("attribute", "step two of a day: attribute the failures of step one")):
        step = sub.add_parser(name, help=text)
        step.add_argument("--tables", required=True, help="folder with the history tables")
        step.add_argument("--day", required=True, type=dt.date.fromisoformat, help="as YYYY-MM-DD")
        step.add_argument("--out", required=True, help="output folder, the same for both steps")

    files = sub.add_parser("files", help="write the full set of report files of history days, with a manifest")
    files.add_argument("--tables", required=True, help="folder with the history tables")
    files.add_argument("--exclusions", required=True, help="hand-typed exclusions list (.csv); a missing list excludes no store")
    files.add_argument("--out", required=True, help="output folder")
    files.add_argument("--day", action="append", type=dt.date.fromisoformat, help="only this day (repeatable)")

    history = sub.add_parser("history", help="load export days that pass the gate, then report over old and new days")
    history.add_argument("--exports", required=True, help="folder with Demand/, Despatch/ and Stock/ exports")
    history.add_argument("--tables", required=True, help="folder with the history tables, which stay as they are")
    history.add_argument("--loads", required=True, help="folder that keeps the loaded days")
    history.add_argument("--out", required=True, help="output folder of the area summary")

    load = sub.add_parser("load", help="parse raw exports into the history tables that reports read")
    load.add_argument("--exports", required=True, help="folder with Demand/, Despatch/ and Stock/ exports")
    load.add_argument("--history", required=True, help="folder of the history tables")

    backfill = sub.add_parser("backfill", help="recompute the reports of every history day")
    backfill.add_argument("--tables", required=True, help="folder with the history tables")
    backfill.add_argument("--out", required=True, help="output folder")
    backfill.add_argument("--day", action="append", type=dt.date.fromisoformat, help="only this day (repeatable)")
    backfill.add_argument("--rewrite", action="store_true", help="recompute days already committed")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    if args.command in ("daily", "history"):
        if args.command == "daily":
            status = runs.run_daily(spark, args.exports, args.exclusions, args.out, stage_export=args.stage_export)
        else:
            status = loading.load_passing_days(read_report_files(spark, args.exports), args.loads,
                                               list_export_files(spark, args.exports))
            write_area_summary(loading.loaded_area_report(spark, args.tables, args.loads), args.out)
        failed = [r[0] for r in status.where("status = 'failed'").collect()]
        for day in failed:
            print(f"failed: {day or 'files without a valid day in their name'}", file=sys.stderr)
        return 1 if failed else 0
    if args.command == "reconcile":
        runs.run_reconcile_day(spark, args.tables, args.day, args.out)
    elif args.command == "attribute":
        runs.run_attribution_day(spark, args.tables, args.day, args.out)
    elif args.command == "files":
        report_set.write_report_set(spark, args.tables, args.exclusions, args.out, args.day)
    elif args.command == "load":
        runs.load_exports(spark, args.exports, args.history)
    else:
        runs.run_backfill(spark, args.tables, args.out, days=args.day, rewrite=args.rewrite)
    return 0


if __name__ == "__main__":
    sys.exit(main())
