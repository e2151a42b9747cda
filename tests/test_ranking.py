"""Exact distributed ranking: positions, row lookup and upper median."""

from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storeledger.operators import ranking

ORDER = ["amount", "extract_file", "line_no"]
SCHEMA = "extract_file string, line_no bigint, amount decimal(18,2)"

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a.csv", "b.csv", "c.csv"]),
        st.integers(min_value=1, max_value=10_000),
        st.sampled_from([Decimal("-1.00"), Decimal("0.00"), Decimal("5.50"), Decimal("5.50"), Decimal("99.99")]),
    ),
    max_size=40,
    unique_by=lambda t: (t[0], t[1]),
)


def expected_order(rows):
    return sorted(rows, key=lambda r: (r[2], r[0], r[1]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, buckets=st.integers(min_value=1, max_value=7))
def test_global_index_is_gapless_sorted_order(spark, rows, buckets):
    df = spark.createDataFrame(rows, SCHEMA)
    indexed = ranking.with_global_index(df, ORDER, buckets=buckets).collect()
    got = sorted(((r.extract_file, r.line_no, r.amount), r.idx) for r in indexed)
    want = sorted((r, i) for i, r in enumerate(expected_order(rows)))
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, buckets=st.integers(min_value=1, max_value=5))
def test_upper_median_row_matches_sorted_middle(spark, rows, buckets):
    df = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in ranking.upper_median_row(df, ORDER, buckets=buckets).collect()]
    ordered = expected_order(rows)
    assert got == ([ordered[len(ordered) // 2]] if ordered else [])


def test_row_at_index_in_and_out_of_range(spark):
    rows = [("a.csv", i, Decimal(i % 7)) for i in range(1, 101)]
    df = spark.createDataFrame(rows, SCHEMA)
    ordered = expected_order(rows)
    for k in (0, 37, 99):
        got = ranking.row_at_index(df, ORDER, k, buckets=6).collect()
        assert [tuple(r) for r in got] == [(*ordered[k], k)]
    assert ranking.row_at_index(df, ORDER, 100, buckets=6).count() == 0
    quartile = ranking.row_at_index(df, ORDER, lambda n: n // 4, buckets=3).first()
    assert quartile.idx == 25 and tuple(quartile)[:3] == ordered[25]


def test_median_of_four_is_upper_middle(spark):
    df = spark.createDataFrame([("f", i, Decimal(v)) for i, v in enumerate([10, 20, 30, 40])], SCHEMA)
    assert ranking.upper_median_row(df, ORDER, buckets=2).first().amount == Decimal(30)


def test_index_plan_has_no_single_partition_exchange(spark):
    df = spark.range(1000).select(
        F.lit("f").alias("extract_file"), F.col("id").alias("line_no"), (F.col("id") % 13).cast("decimal(18,2)").alias("amount")
    )
    indexed = ranking.with_global_index(df, ORDER, buckets=4)
    plan = indexed._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    idx = sorted(r.idx for r in indexed.collect())
    assert idx == list(range(1000))


def test_window_ranking_within_groups(spark):
    df = spark.createDataFrame(
        [("f", "1", "A", Decimal(3)), ("f", "1", None, Decimal(3)), ("f", "2", "B", Decimal(1)), ("g", "1", "A", Decimal(9))],
        "extract_file string, store_number string, branch string, total_amount decimal(28,2)",
    )
    ranked = ranking.rank_within(df, ["extract_file"], ["total_amount", "store_number", "branch"]).collect()
    got = sorted((r.idx, r.store_number, r.branch, r.n) for r in ranked if r.extract_file == "f")
    # Equal totals: store "1" with a null branch sorts before branch "A".
    assert got == [(0, "2", "B", 3), (1, "1", None, 3), (2, "1", "A", 3)]


def test_missing_rows_of_a_ranked_table_are_an_error():
    ranking.check_complete(5, 5, "folder")
    with pytest.raises(RuntimeError, match="4 of 5 rows"):
        ranking.check_complete(5, 4, "folder")
