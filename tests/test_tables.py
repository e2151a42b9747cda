"""Every table-level job against its reference SQL on DuckDB."""

import os

import pytest

from storeledger.plans import on_tables


def test_sort_by_total_returns_rows_in_order(spark, data_dir):
    rows = on_tables.sort_by_total(spark, os.path.join(data_dir, "sf0.001")).collect()
    keys = [(r.extract_file, r.total_amount, r.store_number or "", r.branch or "") for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_median_within_rank_bound(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    amounts = sorted(r.amount for r in on_tables.sales_extract_import(spark, path).collect())
    row = on_tables.approx_median_sale_amount(spark, path).first()
    n = len(amounts)
    assert row.sales == n
    slack = -(-n // 100)
    below = sum(a < row.median_amount for a in amounts)
    at_or_below = sum(a <= row.median_amount for a in amounts)
    assert row.median_amount in amounts
    assert below <= n // 2 + slack and at_or_below >= n // 2 + 1 - slack
