"""The hand-sized golden case: join, totals, upper median and report line."""

from decimal import Decimal

import pytest
from conftest import make_lines, make_portfolio, sale_line, tab

from storeledger.plans import diagnostics, report
from storeledger.plans import sales as sp

GOLDEN_HEADER = tab("f0", "customer", "store", *[f"f{i}" for i in range(3, 13)], "amount")
GOLDEN_LINES = [
    GOLDEN_HEADER,
    sale_line('"0010"', '"001"', '"100.25"'),
    sale_line('"0010"', '"001"', '"100.25"'),
    sale_line('"0011"', '"001"', '"-50.50"'),
    sale_line("12", "1", "40.00") + "\tignored",
    GOLDEN_HEADER,
    sale_line('"0010"', '"002"', '"300.00"'),
    sale_line('"0020"', '"002"', '"75.50"'),
    sale_line('"0030"', '"003"', '"200.00"'),
    sale_line('"0050"', '"000"', '"999.00"'),
    sale_line('"0060"', '"05"', '"999.00"'),
    sale_line('"0099"', '"001"', '"999.00"'),
]
GOLDEN_PORTFOLIO = [
    ("1", "10", "NORTH"),
    ("1", "11", "NORTH"),
    ("1", "12", "SOUTH"),
    ("2", "10", "NORTH"),
    ("2", "20", "EAST"),
    ("2", "20", "WEST"),
    ("3", "30", None),
    ("4", "40", "IDLE"),
    ("0", "50", "ZERO"),
    ("05", "60", "PADDED"),
    (None, "70", "NOKEY"),
]
GOLDEN_TOTALS = [
    (Decimal("40.00"), "1", "SOUTH"),
    (Decimal("75.50"), "2", "EAST"),
    (Decimal("75.50"), "2", "WEST"),
    (Decimal("150.00"), "1", "NORTH"),
    (Decimal("200.00"), "3", None),
    (Decimal("300.00"), "2", "NORTH"),
]


@pytest.fixture()
def golden(spark):
    lines = make_lines(spark, {"golden.csv": GOLDEN_LINES})
    mapping = sp.branch_mapping(make_portfolio(spark, GOLDEN_PORTFOLIO))
    return lines, mapping


@pytest.mark.parametrize("mode", ["exact", "float32"])
def test_golden_totals_and_median(spark, golden, mode):
    lines, mapping = golden
    sales = sp.import_sales(lines, mode)
    assert sales.count() == 10
    assert sp.join_sales_to_branches(sales, mapping).count() == 8
    totals = sp.store_branch_totals(sales, mapping, mode)
    ordered = [(r.total_amount, r.store_number, r.branch) for r in sp.sort_by_total(totals).collect()]
    assert ordered == GOLDEN_TOTALS
    one_pass = sp.store_branch_totals_from_lines(lines, mapping, mode)
    assert sorted(map(tuple, one_pass.collect()), key=str) == sorted(map(tuple, totals.collect()), key=str)
    median = sp.median_store_branch_sales(totals).collect()
    assert [(r.total_amount, r.store_number, r.branch) for r in median] == [(Decimal("150.00"), "1", "NORTH")]


def test_golden_ranked_and_report(spark, golden):
    lines, mapping = golden
    totals = sp.store_branch_totals(sp.import_sales(lines), mapping)
    ranked = sorted(sp.ranked_store_branch_totals(totals).collect(), key=lambda r: r.idx)
    assert [r.idx for r in ranked] == list(range(6))
    assert [r.is_median for r in ranked] == [False, False, False, True, False, False]
    lines_out = report.report_lines(sp.median_store_branch_sales(totals)).collect()
    assert [r.report_line for r in lines_out] == ["150.00 ------------------------------ 1++++++++++++++++NORTH"]


def test_report_line_null_branch_and_negative(spark):
    medians = spark.createDataFrame(
        [("a.csv", Decimal("-3.10"), "7", None)], "extract_file string, total_amount decimal(28,2), store_number string, branch string"
    )
    assert report.report_lines(medians).first().report_line == "-3.10 ------------------------------ 7++++++++++++++++null"


def test_golden_diagnostics(spark, golden):
    lines, mapping = golden
    sales = sp.import_sales(lines)
    per_customer = sp.customer_sums(sales)
    unmatched = sorted(tuple(r)[1:] for r in diagnostics.unmatched_sales_keys(per_customer, mapping).collect())
    assert unmatched == [("", "50", 1, Decimal("999.00")), ("1", "99", 1, Decimal("999.00")), ("5", "60", 1, Decimal("999.00"))]
    portfolio = make_portfolio(spark, GOLDEN_PORTFOLIO)
    idle = {(r.store_number, r.customer_number) for r in diagnostics.idle_portfolio_customers(per_customer, portfolio).collect()}
    assert idle == {("4", "40"), ("0", "50"), ("05", "60"), (None, "70")}
    dups = [tuple(r) for r in diagnostics.portfolio_duplicate_keys(portfolio).collect()]
    assert dups == [("2", "20", 2, 2, False)]


@pytest.mark.parametrize(
    "amounts, expected",
    [
        (["10"], "10.00"),
        (["10", "20"], "20.00"),
        (["10", "20", "30"], "20.00"),
        (["10", "20", "30", "40"], "30.00"),
    ],
)
def test_upper_median_of_totals(spark, amounts, expected):
    body = [sale_line(f'"{i + 1}"', '"1"', a) for i, a in enumerate(amounts)]
    lines = make_lines(spark, {"m.csv": [tab("h")] + body})
    mapping = sp.branch_mapping(make_portfolio(spark, [("1", str(i + 1), f"B{i}") for i in range(len(amounts))]))
    totals = sp.store_branch_totals(sp.import_sales(lines), mapping)
    assert str(sp.median_store_branch_sales(totals).first().total_amount) == expected


def test_ties_break_by_store_string(spark):
    body = [sale_line('"5"', f'"{s}"', "10.00") for s in ("1", "10", "2")]
    lines = make_lines(spark, {"t.csv": [tab("h")] + body})
    mapping = sp.branch_mapping(make_portfolio(spark, [(s, "5", "B") for s in ("1", "10", "2")]))
    totals = sp.store_branch_totals(sp.import_sales(lines), mapping)
    assert sp.median_store_branch_sales(totals).first().store_number == "10"


def test_empty_inputs_give_empty_results(spark):
    lines = make_lines(spark, {"h.csv": [tab("h")], "n.csv": [tab("h"), sale_line('"1"', '"9"', "1.00")]})
    mapping = sp.branch_mapping(make_portfolio(spark, [("1", "1", "B")]))
    totals = sp.store_branch_totals(sp.import_sales(lines), mapping)
    assert sp.median_store_branch_sales(totals).count() == 0
    assert sp.upper_median_per_store(totals).count() == 0


def test_latest_snapshot_stands_for_its_period(spark):
    import datetime as dt

    medians = spark.createDataFrame(
        [("feb_early.csv", Decimal("1.00"), "1", "A"), ("feb_full.csv", Decimal("2.00"), "2", "B"), ("mar.csv", Decimal("3.00"), "3", None)],
        "extract_file string, total_amount decimal(28,2), store_number string, branch string",
    )
    files = spark.createDataFrame(
        [
            ("feb_early.csv", dt.date(2025, 2, 1), dt.date(2025, 2, 12), dt.datetime(2025, 2, 13)),
            ("feb_full.csv", dt.date(2025, 2, 1), dt.date(2025, 2, 28), dt.datetime(2025, 3, 1)),
            ("feb_failed.csv", dt.date(2025, 2, 1), dt.date(2025, 2, 28), dt.datetime(2025, 3, 2)),
            ("mar.csv", dt.date(2025, 3, 1), dt.date(2025, 3, 8), dt.datetime(2025, 3, 9)),
        ],
        "extract_file string, period_start date, period_end date, created_at timestamp",
    )
    got = sorted((r.period_start.month, r.extract_file) for r in sp.latest_period_medians(medians, files).collect())
    # The failed file has no median row, so the latest snapshot with one wins.
    assert got == [(2, "feb_full.csv"), (3, "mar.csv")]


def test_group_count_of_files_without_sales_or_matches(spark):
    lines = make_lines(spark, {
        "copies": [GOLDEN_HEADER] * 3,
        "unmatched": [GOLDEN_HEADER, sale_line("99", "1", "1.00")],
        "groups": [GOLDEN_HEADER, sale_line("30", "3", "1.00"), sale_line("30", "3", "2.00"), sale_line("20", "2", "3.00")],
        "bad": [GOLDEN_HEADER, sale_line("30", "3", "1.00"), "short"],
    })
    counts = sp.group_count_from_lines(lines, sp.branch_mapping(make_portfolio(spark, GOLDEN_PORTFOLIO)))
    # Store 3 has one group, without a branch; customer 20 of store 2 belongs to two.
    assert {tuple(r) for r in counts.collect()} == {("copies", 0), ("unmatched", 0), ("groups", 3)}
