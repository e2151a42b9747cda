"""Hot keys: one customer and one amount carry a third of all lines.

Results are checked against a brute-force computation in Python and must not
depend on the number of shuffle partitions or ranking buckets.
"""

from collections import defaultdict
from decimal import Decimal

import pytest
from conftest import HEADER, make_lines, make_portfolio, sale_line

from storeledger.operators import ranking
from storeledger.plans import sales as sp

N_LINES = 3000


def build(spark):
    files = defaultdict(list)
    expected_sales = []
    for i in range(N_LINES):
        name = f"f{i % 3}.csv"
        if not files[name]:
            files[name].append(HEADER)
        if i % 3 == 0:
            customer, store, amount = "42", "1", Decimal("7.00")
        else:
            customer, store, amount = str(100 + i % 97), str(1 + i % 5), Decimal(i % 211) / 4
        files[name].append(sale_line(f'"{int(customer):010d}"', f'"{int(store):04d}"', f"{amount:.2f}"))
        expected_sales.append((name, len(files[name]), store, customer, amount.quantize(Decimal("0.01"))))
    portfolio = [("1", "42", "HOT"), ("1", "42", "HOT"), ("1", "42", "ALSO")]
    portfolio += [(str(s), str(100 + c), f"B{c % 3}") for s in range(1, 6) for c in range(97)]
    return make_lines(spark, dict(files)), make_portfolio(spark, portfolio), expected_sales, portfolio


def brute_totals(sales_rows, portfolio):
    by_key = defaultdict(list)
    for s, c, b in portfolio:
        by_key[(s, c)].append(b)
    totals = defaultdict(Decimal)
    for f, _, s, c, a in sales_rows:
        for b in by_key.get((s, c), []):
            totals[(f, s, b)] += a
    return totals


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_hot_customer_totals_and_medians(spark, partitions):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        lines, portfolio, sales_rows, portfolio_rows = build(spark)
        mapping = sp.branch_mapping(portfolio)
        got = {(r.extract_file, r.store_number, r.branch): r.total_amount for r in sp.store_branch_totals_from_lines(lines, mapping).collect()}
        want = brute_totals(sales_rows, portfolio_rows)
        assert got == want
        medians = {r.extract_file: (r.total_amount, r.store_number, r.branch) for r in sp.median_store_branch_sales(sp.store_branch_totals(sp.import_sales(lines), mapping)).collect()}
        for f in {k[0] for k in want}:
            ordered = sorted((t, s, b) for (ff, s, b), t in want.items() if ff == f)
            assert medians[f] == ordered[len(ordered) // 2]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


@pytest.mark.parametrize("buckets", [1, 4, 9])
def test_hot_amount_global_rank(spark, buckets):
    lines, _, sales_rows, _ = build(spark)
    sales = sp.import_sales(lines).select("extract_file", "line_no", "amount")
    ordered = sorted(((a, f, n) for f, n, _, _, a in sales_rows))
    median = ranking.upper_median_row(sales, ["amount", "extract_file", "line_no"], buckets=buckets).first()
    a, f, n = ordered[len(ordered) // 2]
    assert (median.extract_file, median.line_no, median.amount) == (f, n, a)
    indexed = ranking.with_global_index(sales, ["amount", "extract_file", "line_no"], buckets=buckets)
    got = sorted((r.idx, r.amount, r.extract_file, r.line_no) for r in indexed.collect())
    assert got == [(i, *row) for i, row in enumerate(ordered)]
