"""Remove passages that occur more than once, found by level-wise doubling.

A passage is a window of ``size`` consecutive words. Comparing all windows
would shuffle every word of the corpus several times, so windows are first
reduced to short ones and lengthened only while they still repeat:

1. Each window is represented by one short window inside it, the one with the
   least hash. Equal windows choose the same one, and neighbouring windows
   mostly share theirs, so about one word in fourteen is shuffled for ``size``
   35. Short windows that occur once end here.
2. The short windows left are extended to twice their length, and those that
   are now alone end here.
3. The windows left are extended to their whole length. Where all neighbours
   agree about the text around a short window they are done together; the
   others are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.llm.storage import stored
from storeledger.llm.words import hash_words, join_hashes, ranges, split_words, text_slices, window_hashes, windows_per_text

SEEDS = "seed bigint, right int, left int, stretch_right bigint, stretch_left bigint, doc bigint, first int, middle int, last int"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the least of each ``width`` consecutive values, the first of equal ones."""
    def better(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(values[b] < values[a], b, a)

    best, reach = np.arange(len(values)), 1
    while 2 * reach <= width:
        best = better(best[:-reach], best[reach:])
        reach *= 2
    return better(best[: len(values) - width + 1], best[width - reach :]) if reach < width else best


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _seeds(documents: DataFrame, size: int) -> DataFrame:
    """One row per chosen short window, with the range of whole windows that chose it.

    Windows ``first`` to ``middle - 1`` hold the doubled window that ends with
    the short one (``left``), those from ``middle`` to ``last`` the one that
    starts with it (``right``). The stretch hashes cover all the text of either
    range of windows.
    """
    short = -(-size // 4)
    wide = 2 * short
    schema = T.StructType.fromDDL(SEEDS)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            offsets, split = split_words(batch.column("text"))
            words = hash_words(split)
            counts = windows_per_text(offsets, size)
            if not counts.any():
                continue
            small, double, whole = (window_hashes(words, n) for n in (short, wide, size))
            start = ranges(offsets[:-1], counts)
            text = np.repeat(np.arange(batch.num_rows), counts)
            place = _least(small, size - short + 1)[start]
            new = np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1])])
            first = start[new]
            last = np.concatenate([start[np.flatnonzero(new)[1:] - 1], start[-1:]])
            place, text = place[new], text[new]
            middle = np.clip(place + wide - size, first, last + 1)

            def stretch(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                edge = np.clip(np.stack([a, b]), 0, len(whole) - 1)
                return join_hashes(join_hashes(whole[edge[0]], whole[edge[1]]), (b - a).astype(np.uint64))

            def low(values: np.ndarray) -> pa.Array:
                return pa.array((values & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32))

            own = offsets[text]
            yield pa.record_batch(
                [
                    _signed(small[place]),
                    low(double[np.minimum(place, len(double) - 1)]),
                    low(double[np.maximum(place - short, 0)]),
                    _signed(stretch(middle, last)),
                    _signed(stretch(first, middle - 1)),
                    batch.column("doc").take(pa.array(text)),
                    *(pa.array((x - own).astype(np.int32)) for x in (first, middle, last)),
                ],
                names=schema.names,
            )

    return documents.mapInArrow(choose, schema)


def _repeating(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows whose keys occur in at least one other row."""
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select(*keys)
    return rows.join(repeated, list(keys), "left_semi")


def _window_rows(documents: DataFrame, candidates: DataFrame, size: int) -> DataFrame:
    """Every whole window of the candidates in every document that has it: ``window, doc, first, last``."""
    wanted = candidates.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("wanted"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            offsets, split = split_words(batch.column("text"))
            whole = window_hashes(hash_words(split), size)
            text, first, last = _spans(batch.column("wanted"))
            counts = last - first + 1
            text, start = np.repeat(text, counts), ranges(first, counts)
            place = pa.array(start.astype(np.int32))
            columns = [_signed(whole[start + offsets[text]]), batch.column("doc").take(pa.array(text)), place, place]
            yield pa.record_batch(columns, names=["window", "doc", "first", "last"])

    joined = documents.join(wanted, "doc").select("id", "doc", "text", "wanted")
    return joined.mapInArrow(compare, "window bigint, doc bigint, first int, last int")


def _spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last window of every entry of a list column of window ranges."""
    owner = np.repeat(np.arange(len(column)), pc.fill_null(pc.list_value_length(column), 0).to_numpy())
    entries = column.flatten()
    return owner, *(entries.field(k).to_numpy().astype(np.int64) for k in (0, 1))


def repeated_windows(documents: DataFrame, size: int) -> DataFrame:
    """Ranges of windows that also start elsewhere: ``doc, first, last``, in no order.

    ``documents`` has ``id``, ``doc``, a hash of the text, and ``text``. Ranges
    may overlap; copies of a text share theirs. The result stays unevaluated, so
    that a query which joins it with ``documents`` shuffles the texts once.
    """
    seeds = _seeds(documents.select("doc", "text"), size)
    sides = stored(_repeating(seeds, "seed"), "passage-seeds").select(
        "seed",
        "doc",
        F.inline(
            F.array(
                F.struct(F.col("right").alias("wide"), F.col("stretch_right").alias("stretch"), F.col("middle").alias("first"), "last"),
                F.struct(F.col("left").alias("wide"), F.col("stretch_left").alias("stretch"), "first", (F.col("middle") - 1).alias("last")),
            )
        ),
    )
    doubled = stored(_repeating(sides.where("first <= last"), "seed", "wide"), "passage-candidates")
    around = doubled.groupBy("seed", "wide").agg((F.min("stretch") == F.max("stretch")).alias("alike"))
    judged = doubled.join(around, ["seed", "wide"])
    windows = _window_rows(documents, judged.where("not alike"), size)
    return judged.where("alike").select("doc", "first", "last").union(_repeating(windows, "window").select("doc", "first", "last"))


def without_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 35) -> DataFrame:
    """Take out every word that lies in a window of ``size`` words which also starts elsewhere.

    Words are separated by ASCII white space and compared unchanged. Windows
    lie within one document; another start in the same document counts too.
    All copies go, and all windows are judged on the texts as given.

    Returns one row per document row: ``id_col``, ``n_words``, ``n_removed`` and
    ``text``, the kept words joined by one space. Null, empty and short texts
    lose nothing; a null text gives an empty one. Repeated rows are copies of
    each other. ``size`` must be at least 4.

    Windows are compared by 64-bit hashes of their words.
    """
    if size < 4:
        raise ValueError(f"size must be at least 4, not {size}")
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.withColumn("doc", F.xxhash64("text"))
    removed = repeated_windows(texts, size).groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("removed"))
    schema = T.StructType([texts.schema["id"], *T.StructType.fromDDL("n_words bigint, n_removed bigint, text string")])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            offsets, split = split_words(batch.column("text"))
            text, first, last = _spans(batch.column("removed"))
            edges = np.zeros(len(split) + 1, np.int64)
            np.add.at(edges, first + offsets[text], 1)
            np.add.at(edges, last + offsets[text] + size, -1)
            kept = np.cumsum(edges)[:-1] == 0
            before = np.concatenate([[0], np.cumsum(kept)])[offsets]
            lists = pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), split.filter(pa.array(kept)).cast(pa.string()))
            n_words = np.diff(offsets)
            columns = [batch.column("id"), pa.array(n_words), pa.array(n_words - np.diff(before)), pc.binary_join(lists, " ")]
            yield pa.record_batch(columns, names=schema.names)

    return texts.join(removed, "doc", "left").select("id", "doc", "text", "removed").mapInArrow(keep, schema).withColumnRenamed("id", id_col)
