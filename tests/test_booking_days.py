"""Coverage of booking days, activity spells, key repairs and exact quantiles on hand-written rows."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from conftest import  tab

from storeledger.operators import quantiles
from storeledger.operators.quantiles import exact_quantiles

D = Decimal


def booked(day: str, amount: str = "1.00", customer: str = "10") -> str:
    return tab("r", customer, "7", day, *([""] * 9), amount)


def files_table(spark, periods: dict[str, tuple]):
    rows = [(name, start, end, datetime(2025, 3, 1)) for name, (start, end) in periods.items()]
    return spark.createDataFrame(rows, "extract_file string, period_start date, period_end date, created_at timestamp")


def one_edit(a: str, b: str) -> bool:
    """Whether a single inserted, removed or replaced character turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("ranges", [2, 7, 1 << 14])
def test_quantiles_equal_sorted_positions(spark, monkeypatch, ranges):
    monkeypatch.setattr(quantiles, "RANGES", ranges)
    rng = random.Random(ranges)
    values = [rng.choice([0, 5, -7, rng.randrange(-(10**6), 10**6), 4 * 10**18]) for _ in range(300)]
    wanted = [0, 0.001, 0.29, 0.5, 0.5, 0.9, 1]
    found = exact_quantiles(spark.createDataFrame([(v,) for v in [*values, None]], "v bigint"), "v", wanted)
    places = [0, 0, 87, 150, 150, 270, 299]
    assert found == [(q, p, sorted(values)[p], 300) for q, p in zip(wanted, places)]


def test_quantiles_of_nothing_and_of_one_value(spark):
    values = spark.createDataFrame([(3,), (3,), (None,)], "v int")
    assert exact_quantiles(values, "v", [0.5]) == [(0.5, 1, 3, 2)]
    assert exact_quantiles(values.where("v is null"), "v", [0.5]) == []
    with pytest.raises(ValueError):
        exact_quantiles(values, "v", [50])
