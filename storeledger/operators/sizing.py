"""Broadcast only what is measured to be small.

A side of a join is broadcast only after an aggregate over it has shown that
its rows fit a byte budget; otherwise the join is left to Spark, which plans a
shuffle join (with adaptive skew splitting). Lists of keys that feed an
``isin`` filter are collected with a hard row cap for the same reason.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Budget for a broadcast side, measured as text bytes plus a per-row overhead.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
ROW_OVERHEAD_BYTES = 48
# Cap on keys collected to the driver for an ``isin`` filter.
DEFAULT_MAX_KEYS = 100_000


def _row_bytes(df: DataFrame) -> Column:
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        else:
            parts.append(F.lit(16))
    total = F.lit(ROW_OVERHEAD_BYTES)
    for p in parts:
        total = total + p
    return total.cast("long")


def measured_bytes(df: DataFrame) -> int:
    """Bytes the rows of ``df`` take as text, measured by one aggregate."""
    row = df.agg(F.sum(_row_bytes(df)).alias("b")).first()
    return int(row["b"] or 0)


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``F.broadcast(df)`` when its measured size is within ``max_bytes``."""
    if measured_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df


def collect_if_small(df: DataFrame, max_rows: int, max_bytes: int):
    """``df`` as a pandas frame when it has at most ``max_rows`` rows and ``max_bytes``.

    The frame is computed once into Spark's cache, measured there with one
    aggregate, and only then collected (as Arrow batches), so nothing over
    the budget ever reaches the driver. Returns None when it does not fit.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = cached.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(cached)).alias("b")).first()
        if stats["n"] > max_rows or (stats["b"] or 0) > max_bytes:
            return None
        return cached.toPandas()
    finally:
        cached.unpersist()


def local_broadcast(df: DataFrame, max_rows: int = 20_000, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame | None:
    """``df`` collected once and re-made as a broadcast local table, if small.

    Nothing over ``max_rows`` rows or ``max_bytes`` reaches the driver (a
    broadcast would bring the rows there anyway); None when it does not fit,
    so the caller plans a shuffle join instead.
    """
    local = collect_if_small(df, max_rows, max_bytes)
    if local is None:
        return None
    return F.broadcast(df.sparkSession.createDataFrame(local, schema=df.schema))


def collect_keys(df: DataFrame, column: str, max_keys: int = DEFAULT_MAX_KEYS) -> list | None:
    """Distinct values of one column when there are at most ``max_keys``.

    Returns None when there are more, so the caller falls back to a join.
    At most ``max_keys + 1`` values ever reach the driver.
    """
    rows = df.select(column).distinct().limit(max_keys + 1).collect()
    if len(rows) > max_keys:
        return None
    return [r[0] for r in rows]


def exclude_keys(
    df: DataFrame,
    keys_df: DataFrame,
    column: str,
    max_keys: int = DEFAULT_MAX_KEYS,
    keys: list | None = None,
) -> DataFrame:
    """Rows of ``df`` whose ``column`` is not among the values of ``keys_df``.

    A short key list becomes an in-set filter; a long one an anti-join.
    ``keys`` may pass a list already collected with ``collect_keys``.
    """
    if keys is None:
        keys = collect_keys(keys_df, column, max_keys)
    if keys is None:
        return df.join(keys_df.select(column).distinct(), column, "left_anti")
    if not keys:
        return df
    return df.where(~F.col(column).isin(keys))


def keep_keys(
    df: DataFrame,
    keys_df: DataFrame,
    column: str,
    max_keys: int = DEFAULT_MAX_KEYS,
    keys: list | None = None,
) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the values of ``keys_df``."""
    if keys is None:
        keys = collect_keys(keys_df, column, max_keys)
    if keys is None:
        return df.join(keys_df.select(column).distinct(), column, "left_semi")
    return df.where(F.col(column).isin(keys)) if keys else df.limit(0)
