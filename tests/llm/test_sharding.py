"""The shuffled deal of rows into shards."""

from __future__ import annotations

import numpy as np
import pytest

from storeledger.llm.sharding import assign_shards, permuted, row_number_at


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_reversible(size):
    numbers = np.arange(size)
    moved = permuted(numbers, size, seed=5)
    assert sorted(moved) == list(range(size))
    assert (permuted(moved, size, seed=5, inverse=True) == numbers).all()
    assert size < 16 or (moved != permuted(numbers, size, seed=6)).any()


def test_neighbours_are_spread_evenly():
    shards = permuted(np.arange(40_000), 40_000, seed=1)[:4000] % 40
    counts = np.bincount(shards, minlength=40)
    assert 60 < counts.min() and counts.max() < 140


def test_numbers_outside_are_refused():
    with pytest.raises(ValueError):
        permuted(np.array([3]), 3, seed=0)
    with pytest.raises(ValueError):
        permuted(np.array([0]), 0, seed=0)


def test_shards_are_even_gapless_and_independent_of_storage(spark):
    # Repeated rows, null ids and a column that the result names too.
    rows = [(i % 150 if i % 50 else None, "same" if i % 3 else str(i), "old") for i in range(203)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, shard string")
    dealt = assign_shards(table, ["doc_id", "text"], shards=8, seed=3)
    assert dealt.columns == ["doc_id", "text", "row_number", "shard", "slot"]
    found = dealt.collect()
    slots = [sorted(r.slot for r in found if r.shard == s) for s in range(8)]
    assert sorted(map(len, slots)) == [25] * 5 + [26] * 3
    assert all(s == list(range(len(s))) for s in slots)
    assert all(row_number_at(r.shard, r.slot, 203, 8, 3) == r.row_number for r in found[:20])
    again = assign_shards(table.repartition(7, "text"), ["doc_id", "text"], shards=8, seed=3)
    assert sorted(map(str, again.collect())) == sorted(map(str, found))


def test_fewer_rows_than_shards_and_none(spark):
    table = spark.createDataFrame([(1,), (2,)], "doc_id bigint")
    assert len({r.shard for r in assign_shards(table, ["doc_id"], 5).collect()}) == 2
    assert assign_shards(table.limit(0), ["doc_id"], 5).collect() == []
