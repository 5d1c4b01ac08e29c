"""Command-line entry points for the batch jobs.

    python -m tradedq validate-raw   --input EXPORTS --output OUT
    python -m tradedq warehouse      --input EXPORTS --output OUT
    python -m tradedq profile-validate --input EXPORTS --output OUT
    python -m tradedq full-report    --input EXPORTS --output OUT [--report-date D] [--as-of D]
    python -m tradedq quarantine     --input EXPORTS --output OUT
    python -m tradedq load-raw       --input EXPORTS --output OUT

EXPORTS holds raw_transactions, counterparty_limits and position_summary (Parquet, or CSV
with ``--format csv``). Runs are stamped with the current time. The exit code is 0 whether
the data passes or fails validation; the verdict is in the written report.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from tradedq.operators.clean import clean_transactions
from tradedq.plans import validation as V
from tradedq.plans import warehouse as WH
from tradedq.plans.staging import load_raw_tables
from tradedq.session import build_session
from tradedq.operators.dictionary import require_conformance, schema_conformance
from tradedq.sources import read_raw_table, stored_schemas, table_path


def _read(spark, folder: str, name: str, fmt: str):
    return read_raw_table(spark, table_path(folder, name, fmt), name, fmt)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tradedq")
    parser.add_argument("command", choices=["validate-raw", "warehouse", "profile-validate", "full-report", "quarantine", "load-raw"])
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--report-date", default="2025-12-31")
    parser.add_argument("--as-of", default="2025-12-31")
    parser.add_argument("--evidence", type=int, default=100, help="failing records embedded per rule in the JSON report")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    require_conformance(schema_conformance(spark, stored_schemas(spark, args.input, args.format)))
    run_ts = dt.datetime.now().replace(microsecond=0)
    trades = _read(spark, args.input, "raw_transactions", args.format)
    limits = _read(spark, args.input, "counterparty_limits", args.format)
    if args.command == "validate-raw":
        rep = V.validate_raw_report(trades, limits, run_ts, args.output, args.evidence)
        out = {"overall_status": rep.overall_status, "report": rep.report_path, "violations": rep.violations_written}
    elif args.command == "warehouse":
        run = WH.warehouse_build(trades, limits, run_ts, args.output)
        out = {r.table_name: r.row_count for r in run.counts.collect()}
    elif args.command == "profile-validate":
        rep = V.profile_clean_validate(trades, limits, run_ts, args.output, args.evidence)
        out = {"overall_status": rep.overall_status, "report": rep.report_path}
    elif args.command == "full-report":
        positions = _read(spark, args.input, "position_summary", args.format)
        rep = V.full_quality_report(trades, limits, positions, run_ts, args.output, args.report_date, args.as_of, n=args.evidence)
        out = {"overall_status": rep.overall_status, "report": rep.report_path}
    elif args.command == "quarantine":
        q = V.quarantine_rejects(clean_transactions(trades), limits, args.output)
        out = {"accepted": q.accepted, "quarantined": q.quarantined_count}
    else:
        positions = _read(spark, args.input, "position_summary", args.format)
        counts = load_raw_tables({"transactions": trades, "counterparty_limits": limits, "position_summary": positions}, args.output)
        out = {r.table_name: r.row_count for r in counts.collect()}
    print(json.dumps(out, default=str))
    spark.stop()


if __name__ == "__main__":
    main()
