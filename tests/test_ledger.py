"""The current sales ledger: periods change whole, whatever the order of arrival."""

from __future__ import annotations

import os
from datetime import date, datetime

from conftest import HEADER, sale_line
from storeledger.streaming import ledger

JAN, FEB = date(2025, 1, 1), date(2025, 2, 1)
FILES = [
    ("jan-20", JAN, date(2025, 1, 20), datetime(2025, 1, 21)),
    ("jan-31", JAN, date(2025, 1, 31), datetime(2025, 2, 1)),
    ("jan-bad", JAN, date(2025, 1, 31), datetime(2025, 2, 9)),
    ("jan-10", JAN, date(2025, 1, 10), datetime(2025, 1, 11)),
    ("feb-5", FEB, date(2025, 2, 5), None),
    ("feb-empty", FEB, date(2025, 2, 5), datetime(2025, 2, 6)),
    ("undated", None, date(2025, 2, 5), datetime(2025, 2, 6)),
]
LINES = {
    "jan-20": [HEADER, sale_line("1", "1", "1.00"), sale_line("1", "1", "1.00")],
    "jan-31": [HEADER, sale_line("1", "1", "3.00"), sale_line("2", "1", "4.00")],
    "jan-bad": [HEADER, sale_line("1", "1", "9.00"), sale_line("1", "1", "N/A")],
    "jan-10": [HEADER, sale_line("1", "1", "0.50")],
    "feb-5": [HEADER, sale_line("3", "2", "5.00")],
    "feb-empty": [HEADER, HEADER],
    "undated": [HEADER, sale_line("4", "2", "6.00")],
}


def run(spark, root: str, arrivals: list[str]) -> list[set]:
    """What readers see after each arrival; the stream is started anew every time."""
    watch, out = os.path.join(root, "landing"), os.path.join(root, "out")
    os.makedirs(watch)
    files = spark.createDataFrame(FILES, "extract_file string, period_start date, period_end date, created_at timestamp")
    seen = []
    for name in arrivals:
        with open(os.path.join(watch, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(LINES[name]))
        ledger.start_ledger_stream(spark, watch, out, os.path.join(root, "progress"), lambda s: files, available_now=True).awaitTermination()
        seen.append({(r.period_start, r.extract_file, r.line_no, str(r.amount)) for r in ledger.current_sales(spark, out).collect()})
    return seen


def test_an_empty_ledger(spark, scratch_dir):
    assert ledger.current_sales(spark, scratch_dir).collect() == []
    assert ledger.current_sales(spark, scratch_dir).columns == ledger.LEDGER_COLUMNS


def test_command_line_job_takes_in_what_has_landed(spark, scratch_dir):
    watch, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    os.makedirs(watch)
    with open(os.path.join(watch, "feb-5"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(LINES["feb-5"]))
    table = os.path.join(scratch_dir, "files")
    spark.createDataFrame(FILES, "extract_file string, period_start date, period_end date, created_at timestamp").write.parquet(table)
    ledger.main(["--watch", watch, "--files", table, "--output", out, "--checkpoint", os.path.join(scratch_dir, "progress")])
    assert [(r.period_start, r.store_number, r.customer_number) for r in ledger.current_sales(spark, out).collect()] == [(FEB, "2", "3")]
