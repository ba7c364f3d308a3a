"""Command-line entry for the weekly report.

    python -m salespulse.plans.run_weekly --base /data/exports --out /reports/weekly
    spark-submit --py-files salespulse.zip salespulse/plans/run_weekly.py --base ... --out ...

With ``--csv FOLDER`` instead of ``--base`` it starts from the CSV export files under that folder. New files are landed
under ``--out``. With ``--week 2026_05`` it reports on that week's files, and fails if one of the five exports has no valid
one. Without, it writes a report for every export week, each from the latest exports up to that week.

Reads the tables under ``--base``, writes every section under ``--out`` as a
new run, commits it, and prints the run id and section row counts.
"""

from __future__ import annotations

import argparse
import datetime as dt

from salespulse.plans.inputs import read_inputs
from salespulse.plans.landing import land_files, landed_inputs
from salespulse.plans.report import SECTIONS, read_section, write_weekly_report
from salespulse.plans.weekly_reports import read_reports, write_weekly_reports
from salespulse.session import build_session
from salespulse.sources.files import export_lines_from_files


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Write the weekly sales report.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--base", help="folder holding one Parquet dataset per input table")
    source.add_argument("--csv", help="folder holding CSV export files, in any depth")
    parser.add_argument("--week", help="with --csv: the export week to report on, such as 2026_05; default every week")
    parser.add_argument("--out", required=True, help="report folder; each run is added beside earlier ones")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, default=None, help="YYYY-MM-DD, default today")
    args = parser.parse_args(argv)
    spark = build_session("salespulse-weekly-report")
    if args.csv:
        landed = f"{args.out.rstrip('/')}/exports"
        land_files(export_lines_from_files(spark, args.csv), landed)
        if not args.week:
            run_id = write_weekly_reports(spark, landed, f"{args.out.rstrip('/')}/weekly", run_date=args.run_date)
            print(f"run {run_id}")
            for name, rows in read_reports(spark, f"{args.out.rstrip('/')}/weekly").items():
                print(f"  {name}: {rows.count()} rows")
            return
        inputs = landed_inputs(spark, landed, week=args.week)
    else:
        inputs = read_inputs(spark, args.base)
    run_id = write_weekly_report(spark, inputs, args.out, args.run_date)
    print(f"run {run_id}")
    for name in SECTIONS:
        print(f"  {name}: {read_section(spark, args.out, name).count()} rows")


if __name__ == "__main__":
    main()
