"""The command-line entry point runs the end-to-end jobs and writes their outputs."""

from __future__ import annotations

import glob
import json
import os

from tradedq.__main__ import main


def test_validate_raw_and_warehouse_commands(spark, sf_small, scratch, capsys, monkeypatch):
    monkeypatch.setattr(spark, "stop", lambda: None)
    main(["validate-raw", "--input", sf_small, "--output", os.path.join(scratch, "report"), "--evidence", "3"])
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["overall_status"] in ("PASS", "FAIL") and out["violations"] > 0
    with open(glob.glob(os.path.join(scratch, "report", "report", "*.json"))[0]) as fh:
        doc = json.load(fh)
    assert all(len(r["failing_records"]) <= 3 for r in doc["rules"])

    main(["warehouse", "--input", sf_small, "--output", os.path.join(scratch, "wh")])
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert set(counts) == {"DIM_COUNTERPARTY", "DIM_INSTRUMENT", "DIM_DATE", "DIM_CURRENCY", "FACT_TRANSACTIONS"}
    with open(glob.glob(os.path.join(scratch, "wh", "run_log", "*.json"))[0]) as fh:
        log = json.loads(fh.readline())
    assert log["status"] == "SUCCESS" and log["records_rejected"] == log["records_input"] - log["records_clean"]
