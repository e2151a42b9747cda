"""Deal rows into shards by a reproducible shuffle that can be computed row by row.

Rows get gapless numbers in a stated order. A keyed Feistel network permutes the
numbers: it halves a number's bits and mixes one half into the other, several
times, which any key leaves reversible. The network works on a power of four, so
a number that leaves the range of rows goes through it again until it is back
(cycle walking). The permuted number gives the shard and the slot within it, so
nothing but a row's number, the number of rows and the seed is needed to tell
where a row went, or which row a slot holds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.llm.words import mix
from storeledger.operators.ranking import with_global_index

# Times that each half is mixed into the other; small ranges need more than the usual four.
FEISTEL_ROUNDS = 8


def permuted(numbers: np.ndarray, size: int, seed: int, inverse: bool = False) -> np.ndarray:
    """Where a seeded permutation of ``0 .. size - 1`` sends each of ``numbers``, or with ``inverse`` what it sends there."""
    half = max(1, -(-(max(size, 1) - 1).bit_length() // 2))
    shift, mask = np.uint64(half), np.uint64((1 << half) - 1)
    keys = mix(np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64) + mix(np.array([seed % (1 << 64)], np.uint64)))
    result = np.asarray(numbers).astype(np.uint64)
    if len(result) and int(result.max()) >= size:
        raise ValueError(f"numbers must be below {size}")
    rows, values = np.arange(len(result)), result
    while len(rows):
        left, right = values >> shift, values & mask
        for key in keys[::-1] if inverse else keys:
            if inverse:
                left, right = right ^ (mix(left ^ key) & mask), left
            else:
                left, right = right, left ^ (mix(right ^ key) & mask)
        values = (left << shift) | right
        result[rows] = values
        outside = values >= np.uint64(size)
        rows, values = rows[outside], values[outside]
    return result.astype(np.int64)


def row_number_at(shard: int, slot: int, size: int, shards: int, seed: int) -> int:
    """The number of the row that ``assign_shards`` puts in a slot of a shard."""
    return int(permuted(np.array([slot * shards + shard]), size, seed, inverse=True)[0])


def assign_shards(rows: DataFrame, order: Sequence[str | Column], shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``row_number, shard, slot``: a shuffled deal into ``shards`` of nearly equal row counts.

    Row numbers follow ``order``, nulls first. Shards differ by one row at most,
    and the slots of a shard run from 0 without gaps. The deal depends on the
    order, the number of rows and the seed alone, not on how the table is stored.
    Rows that the order cannot tell apart share out their numbers in any way, so
    the order should name enough columns to make such rows equal. An empty table
    gives an empty result; existing columns of these three names are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    plain = rows.drop("row_number", "shard", "slot")
    # The row's place in the scan parts equal rows, so that a row repeated very often is spread over tasks.
    numbered = with_global_index(plain, [*order, F.monotonically_increasing_id()], "row_number")
    size = numbered.count()

    @F.pandas_udf("bigint")
    def position(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), size, seed))

    placed = numbered.withColumn("position", position("row_number"))
    shard, slot = F.col("position") % shards, F.floor(F.col("position") / shards)
    return placed.select(*plain.columns, "row_number", shard.cast("int").alias("shard"), slot.cast("bigint").alias("slot"))
