"""Exact ranking that stays distributed.

``row_number().over(Window.orderBy(...))`` with no partition moves every row
into a single task, and ``orderBy().offset(k).limit(1)`` keeps k + 1 rows in
one task. Global positions are therefore built the way ``zipWithIndex`` builds
them, out of DataFrame operations:

1. range-partition the rows into B buckets on the full sort key and sort
   within each bucket, so bucket b holds a contiguous run of the order;
2. tag each row with its bucket and its place in the bucket;
3. write the tagged rows once as a Parquet table in the session's shared
   checkpoint folder, partitioned by bucket: this cuts the lineage, so every
   later pass sees the same buckets, and lets a pass read one bucket only;
4. count the rows per bucket (B numbers reach the driver) and add each
   bucket's offset to the in-bucket place.

The sort key should make rows unique (ties broken by key columns), so one
frequent value cannot make one large bucket. Ranks within groups of a small
per-group size use an ordinary partitioned window instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from storeledger.session import checkpoint_dir, shuffle_partitions

_BUCKET = "rank_bucket"
_PLACE = "rank_place"
# monotonically_increasing_id keeps the partition index above this bit.
_PARTITION_SHIFT = 33


def _sort_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def check_complete(written: int, found: int, path: str) -> None:
    """Raise if a table in the checkpoint folder gives back fewer or more rows than were written."""
    if written != found:
        raise RuntimeError(f"{path} holds {found} of {written} rows; is spark.checkpoint.dir shared by all executors?")


def _bucketed(df: DataFrame, order: Sequence[str | Column], buckets: int | None) -> tuple[DataFrame, list[int], list[int]]:
    """Range-bucket, tag and write ``df``; return it with bucket offsets and sizes."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_buckets = max(1, buckets or shuffle_partitions(spark))
    sort_cols = _sort_columns(order)
    tagged = (
        df.repartitionByRange(n_buckets, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(_BUCKET, F.spark_partition_id())
        .withColumn(
            _PLACE,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_BUCKET).cast("long"), _PARTITION_SHIFT),
        )
    )
    # Each task holds one bucket, so each bucket folder gets one file.
    path = f"{checkpoint_dir(spark).rstrip('/')}/ranked-{uuid.uuid4().hex}"
    written = Observation()
    tagged = tagged.observe(written, F.count(F.lit(1)).alias("rows"))
    tagged.write.mode("errorifexists").partitionBy(_BUCKET).parquet(path)
    tagged = spark.read.schema(tagged.schema).parquet(path)
    counts = dict(tagged.groupBy(_BUCKET).count().collect())
    sizes = [int(counts.get(b, 0)) for b in range(n_buckets)]
    check_complete(written.get["rows"], sum(sizes), path)
    offsets, running = [], 0
    for size in sizes:
        offsets.append(running)
        running += size
    return tagged, offsets, sizes


def _locate(offsets: list[int], sizes: list[int], k: int) -> int | None:
    """The bucket holding position ``k``, or None past the end."""
    for b, (off, size) in enumerate(zip(offsets, sizes)):
        if off <= k < off + size:
            return b
    return None


def with_global_index(
    df: DataFrame,
    order: Sequence[str | Column],
    index_col: str = "idx",
    buckets: int | None = None,
) -> DataFrame:
    """Add a gapless 0-based position in ascending ``order`` (nulls first)."""
    tagged, offsets, _ = _bucketed(df, order, buckets)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_BUCKET) + 1)
    return tagged.select(*df.columns, (offset + F.col(_PLACE)).alias(index_col))


def _pick(tagged: DataFrame, columns: list[str], offsets: list[int], sizes: list[int], k: int) -> DataFrame | None:
    bucket = _locate(offsets, sizes, k)
    if bucket is None:
        return None
    place = k - offsets[bucket]
    return tagged.where((F.col(_BUCKET) == bucket) & (F.col(_PLACE) == place)).select(*columns)


def row_at_index(
    df: DataFrame,
    order: Sequence[str | Column],
    k: int | Callable[[int], int],
    index_col: str = "idx",
    buckets: int | None = None,
) -> DataFrame:
    """The row at 0-based position ``k`` of ``order``; empty when out of range.

    ``k`` may be a function of the row count ``n`` (for example a quartile).
    Only the bucket that holds position ``k`` is read back.
    """
    tagged, offsets, sizes = _bucketed(df, order, buckets)
    if callable(k):
        k = int(k(sum(sizes)))
    if k < 0:
        raise ValueError("k must be non-negative")
    picked = _pick(tagged, list(df.columns), offsets, sizes, k)
    if picked is None:
        picked = tagged.select(*df.columns).limit(0)
    return picked.withColumn(index_col, F.lit(k).cast("long"))


def upper_median_row(
    df: DataFrame,
    order: Sequence[str | Column],
    buckets: int | None = None,
) -> DataFrame:
    """The row at 0-based position ``n // 2`` of ``order``: the upper median.

    For values 10, 20, 30, 40 that is 30, never an average or the lower
    middle. Empty input gives no row.
    """
    tagged, offsets, sizes = _bucketed(df, order, buckets)
    n = sum(sizes)
    picked = _pick(tagged, list(df.columns), offsets, sizes, n // 2) if n else None
    return picked if picked is not None else tagged.select(*df.columns).limit(0)


def rank_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[str | Column],
    index_col: str = "idx",
    count_col: str = "n",
) -> DataFrame:
    """Add a 0-based position and the group size within each partition group.

    For groups whose size is bounded by the data model (for example the
    store-branch totals of one file), where one group fits one task.
    """
    w = Window.partitionBy(*partition).orderBy(*_sort_columns(order))
    return df.withColumns(
        {
            index_col: (F.row_number().over(w) - 1).cast("long"),
            count_col: F.count(F.lit(1)).over(Window.partitionBy(*partition)).cast("long"),
        }
    )


def upper_median_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[str | Column],
) -> DataFrame:
    """Per partition group, the row at position ``n // 2`` of ``order``."""
    ranked = rank_within(df, partition, order, "_idx", "_n")
    return ranked.where(F.col("_idx") == F.floor(F.col("_n") / 2)).drop("_idx", "_n")
