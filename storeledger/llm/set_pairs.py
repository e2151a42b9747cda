"""Which pairs of sets may be similar, judged by short rows of bits.

Every set has a row of bits that tells whether an odd number of its members falls
on each. Two sets differ in at least as many members as their rows differ in bits,
so pairs that differ too much are ruled out without a look at the sets, and no
similar pair ever is.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARITY_BITS = 1024
PARITY_WORDS = PARITY_BITS // 64
# Sets whose bits are counted at once.
BLOCK = 2_000
# Parts before the present one in which a pair may have met already.
EARLIER_PARTS = 8


def parities(offsets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The rows of bits of the sets ``hashes[offsets[i]:offsets[i + 1]]``, ``PARITY_WORDS`` integers each."""
    rows = [np.zeros(0, np.int64)]
    for start in range(0, len(offsets) - 1, BLOCK):
        ends = offsets[start : start + BLOCK + 1]
        row, own = np.repeat(np.arange(len(ends) - 1), np.diff(ends)), hashes[ends[0] : ends[-1]]
        counts = np.bincount(row * PARITY_BITS + (own % np.uint64(PARITY_BITS)).astype(np.int64), minlength=(len(ends) - 1) * PARITY_BITS)
        rows.append(np.packbits((counts & 1).astype(bool)).view(np.int64))
    return np.concatenate(rows)


def may_be_similar(percent: int) -> Column:
    """Whether sizes and bits of two sets, ``a`` and ``b``, allow the similarity.

    At most a share of the sets' summed sizes may lie outside the intersection.
    """
    unlike = reduce(add, (F.bit_count(F.get("parity_a", F.lit(k)).bitwiseXOR(F.get("parity_b", F.lit(k)))) for k in range(PARITY_WORDS)))
    return (100 + percent) * unlike <= (100 - percent) * (F.col("n_shingles_a") + F.col("n_shingles_b"))


def remaining_pairs(found: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """``a, b``: members that share a part, are in different components and may be similar by their bits.

    ``found`` holds ``part, id, component``, each part of a member once, and
    ``members`` ``id, n_shingles, parity``. A pair that shares many parts is made
    in the first of them, and again only where no part shortly before is shared.
    """
    before = Window.partitionBy("id").orderBy("part").rowsBetween(-EARLIER_PARTS, -1)
    rows = found.select("part", "id", "component", F.collect_list("part").over(before).alias("earlier"))
    columns = ("id", "component", "earlier", "n_shingles", "parity")
    left, right = (rows.join(members, "id").select("part", *(F.col(c).alias(f"{c}_{end}") for c in columns)) for end in ("a", "b"))
    new = (F.col("component_a") < F.col("component_b")) & ~F.arrays_overlap("earlier_a", "earlier_b")
    return left.join(right, "part").where(new & may_be_similar(percent)).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
