"""Snapshot reports and small reports on hand-written rows."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from conftest import HEADER, make_lines, make_portfolio, sale_line, tab
from storeledger.plans import diagnostics, sales

D = Decimal


def files_table(spark, rows):
    schema = "extract_file string, period_start date, period_end date, created_at timestamp, arrived_at timestamp"
    return spark.createDataFrame(rows, schema)


def full_line(date_text: str, department: str, kind: str, amount: str) -> str:
    return tab("r", '"0000000001"', '"0007"', date_text, '"text"', department, kind, *([""] * 6), amount)


@pytest.mark.parametrize("amount", ["1234567890123456.78", "9999999999999999.99", "-0.01"])
def test_approximate_median_is_an_amount_at_any_size(spark, amount):
    one = spark.createDataFrame([(D(amount),)], "amount decimal(18,2)")
    assert tuple(diagnostics.approx_median_sale_amount(one).first()) == (D(amount), 1)
    assert tuple(diagnostics.approx_median_sale_amount(one.where("false")).first()) == (None, 0)


def test_latest_snapshot_stands_for_its_period(spark):
    start = date(2025, 1, 1)
    files = files_table(spark, [("a", start, date(2025, 1, 9), None, None), ("b", start, date(2025, 1, 9), datetime(2025, 2, 1), None), ("c", start, None, datetime(2025, 3, 1), None)])
    medians = spark.createDataFrame([(f, D(1), "7", None) for f in "abc"], "extract_file string, total_amount decimal(28,2), store_number string, branch string")
    assert [tuple(r) for r in sales.latest_period_medians(medians, files).collect()] == [(start, date(2025, 1, 9), "b", D(1), "7", None)]


def test_small_reports(spark):
    joined = spark.createDataFrame([("f", 1, "7", "1", None, D(2)), ("f", 2, "7", "1", None, D(2))], "extract_file string, line_no bigint, store_number string, customer_number string, branch string, amount decimal(18,2)")
    assert [tuple(r) for r in sales.sales_by_store_branch(joined).collect()] == [("f", "7", None, D(2))] * 2
    totals = spark.createDataFrame([("f", "7", b, D(t)) for b, t in (("N", 5), (None, 5), ("S", 1))], "extract_file string, store_number string, branch string, total_amount decimal(28,2)")
    assert [tuple(r) for r in sales.upper_median_per_store(totals).collect()] == [("f", "7", None, D(5), 3)]
    portfolio = make_portfolio(spark, [("7", "1", "North"), ("7", "2", " NORTH "), ("7", "3", "North"), ("8", "1", "north"), ("7", "4", None)])
    assert [tuple(r) for r in diagnostics.branch_label_variants(portfolio).collect()] == [("7", "NORTH", 2, 3)]
    lines = make_lines(spark, {"f": [HEADER, sale_line('"01"', "7", "0.5"), sale_line("1", "7", "19.99"), sale_line("2", "7", "x")]})
    assert {tuple(r) for r in diagnostics.key_normalization_collisions(lines).collect()} == {("customer", "1", 2, 2)}
    assert [(r.line_no, r.exact_amount) for r in diagnostics.float32_amount_mismatches(lines).collect()] == [(3, D("19.99"))]


def test_late_bookings_and_float_drift(spark):
    lines = make_lines(spark, {"f": [HEADER, full_line("20241231", "1", "1", "19.99"), full_line("20250101", "1", "1", "0.5")]})
    files = files_table(spark, [("f", date(2025, 1, 1), None, None, None)])
    late = diagnostics.late_booking_lines(lines, files).collect()
    assert [(r.line_no, r.days_before, r.amount) for r in late] == [(2, 1, D("19.99"))]
    mapping = spark.createDataFrame([("7", "1", None)], "store_number string, customer_number string, branch string")
    drift = diagnostics.float32_drift_from_lines(lines, mapping).collect()
    assert [(r.exact_total, r.drift) for r in drift] == [(D("20.49"), D("-2.28881836E-7"))]
