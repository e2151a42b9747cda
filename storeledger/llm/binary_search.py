"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into four segments of 16 bits, each with an index of its
own. Codes within distance d of a query differ in at most d // 4 bits of some
segment, so looking up all segment values within a small radius finds them.
Radii grow by one bit in one segment at a time: after step s every code within
distance s has been seen, and a query ends as soon as its k-th verified
distance is no larger. Until then that distance bounds what look-ups return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.llm.storage import stored

BITS = 64
SEGMENTS = 4
WIDTH = BITS // SEGMENTS
# Steps taken together at first, while radii are small and look-ups few.
FIRST_STEPS = 8


def binary_codes(dimensions: int, seed: int = 0) -> Callable[[Column | str], Column]:
    """A column function from vectors to 64-bit codes: the sides of 64 fixed random planes they lie on.

    Null vectors, and those with another length or a value that is not finite,
    have no code.
    """

    @F.arrow_udf(T.LongType())
    def code(vectors: pa.Array) -> pa.Array:
        planes = np.random.default_rng(seed).standard_normal((dimensions, BITS))
        rows = [v if v is not None and len(v) == dimensions and None not in v else None for v in vectors.to_pylist()]
        values = np.array([v or [np.nan] * dimensions for v in rows], np.float64).reshape(len(rows), dimensions)
        sides = np.packbits(values @ planes > 0, axis=1).view(">i8").astype(np.int64).ravel()
        return pa.array(sides, mask=~np.isfinite(values).all(axis=1))

    return code


def _segment(code: Column, segment: int) -> Column:
    return F.shiftright(code, WIDTH * segment).bitwiseAND((1 << WIDTH) - 1).cast("int")


def _lookups(queries: DataFrame, steps: range) -> DataFrame:
    """``query, code, bound, segment, value``: the segment values that the ``steps`` add for each query."""
    schema = T.StructType([queries.schema["query"], *T.StructType.fromDDL("code bigint, bound int, segment int, value int")])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.arange(1 << WIDTH)
        flipped = np.array([v.bit_count() for v in values.tolist()])
        for batch in batches:
            codes = batch.column("code").to_numpy()
            for step in steps:
                radius, segment = divmod(step, SEGMENTS)
                masks = values[flipped == radius]
                for k in range(batch.num_rows):
                    own = np.full(len(masks), k)
                    near = (codes[k] >> (WIDTH * segment) & ((1 << WIDTH) - 1)) ^ masks
                    columns = [batch.column(c).take(pa.array(own)) for c in ("query", "code", "bound")]
                    yield pa.record_batch([*columns, pa.array(np.full(len(masks), segment, np.int32)), pa.array(near.astype(np.int32))], names=schema.names)

    return queries.select("query", "code", "bound").mapInArrow(look, schema)


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "id", code_col: str = "code") -> DataFrame:
    """The ``k`` nearest rows of ``codes`` for each row of ``queries``, by Hamming distance.

    Both tables have ``id_col`` and a 64-bit ``code_col``. Returns ``query``,
    ``id``, ``distance`` and ``rank`` from 1. Of equally distant rows the least
    ids come first. A row is not its own neighbour; where there are fewer than
    ``k`` others, all are returned. Rows without id or code take no part, and
    rows repeated in full count once.

    Equal codes are indexed once, so groups of copies cost no more than one row.
    """
    rows = codes.select(F.col(id_col).alias("id"), F.col(code_col).alias("code")).dropna().distinct()
    order = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    grouped = rows.withColumn("place", order).where(F.col("place") <= k + 1).groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    index = stored(grouped, "codes")
    segments = reduce(
        DataFrame.union, [index.select(F.lit(s).alias("segment"), _segment(F.col("code"), s).alias("value"), F.col("code").alias("found"), "ids") for s in range(SEGMENTS)]
    )
    wanted = min(k, index.agg(F.sum(F.size("ids"))).first()[0] or 0)
    active = stored(queries.select(F.col(id_col).alias("query"), F.col(code_col).alias("code")).dropna().distinct(), "queries")
    active = active.withColumn("bound", F.lit(BITS))
    best = active.select("query", F.col("query").alias("id"), F.lit(0).alias("distance")).where("false")
    step = 0
    while step <= BITS and not active.isEmpty():
        steps = range(step, max(step + 1, FIRST_STEPS))
        step = steps.stop
        distance = F.bit_count(F.col("code").bitwiseXOR(F.col("found")))
        # Look-ups are many times the queries they are made from, which Spark's estimate misses: it would broadcast them.
        met = _lookups(active, steps).hint("merge").join(segments, ["segment", "value"]).where(distance <= F.col("bound"))
        seen = met.select("query", distance.alias("distance"), "found", "ids").distinct()
        new = seen.select("query", F.explode("ids").alias("id"), "distance").where("id <> query")
        nearest = Window.partitionBy("query").orderBy("distance", "id")
        merged = best.union(new).distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= wanted)
        best = stored(merged.drop("rank"), "nearest")
        full = best.groupBy("query").agg(F.max("distance").alias("last"), F.count(F.lit(1)).alias("n")).where(F.col("n") == wanted)
        going = active.join(full, "query", "left").where(F.coalesce(F.col("last") >= step, F.lit(True)))
        active = stored(going.select("query", "code", F.coalesce("last", "bound").alias("bound")), "queries")
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy("distance", "id")))
