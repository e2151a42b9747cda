"""Find benchmark items that leaked into documents, by a prefix-filtered join.

Every item becomes windows of consecutive words. A document can only contain a
window if it contains the window's rarest word, so that word alone is joined
with the documents. Its place in the window fixes where the window would have
to lie, the document's length rules out places that do not fit, and the words
at the remaining places are compared one by one.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.llm.storage import stored
from storeledger.llm.words import byte_table, hash_words, ranges, split_words, text_slices

WORDS = byte_table((string.digits + string.ascii_lowercase).encode(), lower=True)

# Item text sent to the executors at once. More items take further passes.
BLOCK_BYTES = 8 << 20

RESULT = "n_words bigint, n_hit bigint, item_ids array<string>, contaminated boolean"


@dataclass
class Windows:
    """Windows of one block of items, sorted by the word that documents are joined on."""

    items: list[str | None]
    item: np.ndarray
    start: np.ndarray
    length: np.ndarray
    words: np.ndarray
    rare_word: np.ndarray
    rare_place: np.ndarray


def _item_windows(rows: list, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owner, start and length of every window over the items' joined words."""
    offsets, words = split_words(pa.array([r[1] for r in rows], pa.large_string()), WORDS)
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    return np.repeat(np.arange(len(rows)), counts), ranges(offsets[:-1], counts), np.repeat(np.minimum(lengths, size), counts), hash_words(words)


def _word_counts(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of ``vocabulary`` (sorted hashes) occurs in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        totals = np.zeros(len(known), np.int64)
        for batch in text_slices(batches, "text"):
            words = hash_words(split_words(batch.column("text"), WORDS)[1])
            places = np.minimum(np.searchsorted(known, words), len(known) - 1)
            totals += np.bincount(places[known[places] == words], minlength=len(known))
        used = np.flatnonzero(totals)
        yield pa.record_batch({"word": pa.array(used, pa.int64()), "n": pa.array(totals[used], pa.int64())})

    counted = documents.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    totals = np.zeros(len(vocabulary), np.int64)
    for word, n in counted.collect():
        totals[word] = n
    return totals


def _index(documents: DataFrame, rows: list, size: int) -> Windows:
    item, start, length, words = _item_windows(rows, size)
    vocabulary, codes = np.unique(words, return_inverse=True)
    rank = _word_counts(documents, vocabulary)[codes] if len(words) else np.empty(0, np.int64)
    # The rarest word of each window; the first of several equally rare ones.
    flat = ranges(start, length)
    owner = np.repeat(np.arange(len(start)), length)
    order = np.lexsort((flat, rank[flat], owner))
    rare = flat[order][np.concatenate([[0], np.cumsum(length)[:-1]])] if len(start) else flat
    by_word = np.argsort(words[rare], kind="stable")
    return Windows(
        [r[0] for r in rows], item[by_word], start[by_word], length[by_word], words, words[rare][by_word], (rare - start)[by_word]
    )


def _occurrences(index: Windows, offsets: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(window, place)`` for every place in ``words`` where a window of the index occurs."""
    first = np.searchsorted(index.rare_word, words, side="left")
    counts = np.searchsorted(index.rare_word, words, side="right") - first
    joined = np.flatnonzero(counts)
    window = ranges(first[joined], counts[joined])
    at = np.repeat(joined, counts[joined])
    text = np.searchsorted(offsets, at, side="right") - 1
    place = at - index.rare_place[window]
    fits = (place >= offsets[text]) & (place + index.length[window] <= offsets[text + 1])
    window, place = window[fits], place[fits]
    for k in range(int(index.length.max(initial=0))):
        inside = k < index.length[window]
        same = ~inside
        same[inside] = words[place[inside] + k] == index.words[index.start[window[inside]] + k]
        window, place = window[same], place[same]
    return window, place


def _covered(spans: list[int]) -> int:
    """Words inside at least one of the spans, given as start, end, start, end, ..."""
    total, reached = 0, 0
    for start, end in sorted(zip(spans[::2], spans[1::2], strict=True)):
        total += max(0, end - max(start, reached))
        reached = max(reached, end)
    return total


def _mark(batch: pa.RecordBatch, index: Windows) -> tuple[np.ndarray, list[list[int]], list[list[str | None]]]:
    """Word count, hit spans and items found per document, with those of earlier blocks."""
    offsets, split = split_words(batch.column("text"), WORDS)
    window, place = _occurrences(index, offsets, hash_words(split))
    text = np.searchsorted(offsets, place, side="right") - 1
    order = np.argsort(text, kind="stable")
    window, place, text = window[order], place[order], text[order]
    bounds = np.searchsorted(text, np.arange(batch.num_rows + 1))
    spans, found = batch.column("spans").to_pylist(), batch.column("found").to_pylist()
    for i in np.flatnonzero(np.diff(bounds)):
        own = slice(bounds[i], bounds[i + 1])
        starts = place[own] - offsets[i]
        pairs = np.unique(np.stack([starts, starts + index.length[window[own]]], axis=1), axis=0)
        spans[i] = spans[i] + pairs.ravel().tolist()
        found[i] = found[i] + [index.items[k] for k in np.unique(index.item[window[own]])]
    return np.diff(offsets), spans, found


def _add_hits(state: DataFrame, index: Windows) -> DataFrame:
    """``state`` with the index's hits added to ``spans`` and ``found``."""
    shared = state.sparkSession.sparkContext.broadcast(index)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            _, spans, found = _mark(batch, shared.value)
            columns = [batch.column("id"), batch.column("text"), pa.array(spans, pa.list_(pa.int64())), pa.array(found, pa.list_(pa.string()))]
            yield pa.record_batch(columns, names=["id", "text", "spans", "found"])

    return state.mapInArrow(add, state.schema)


def _report(state: DataFrame, index: Windows) -> DataFrame:
    """The result rows, after the last block of items."""
    shared = state.sparkSession.sparkContext.broadcast(index)
    schema = T.StructType([state.schema["id"], *T.StructType.fromDDL(RESULT)])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            n_words, spans, found = _mark(batch, shared.value)
            hits = np.array([_covered(s) for s in spans], np.int64)
            items = [sorted({x for x in ids if x is not None}) for ids in found]
            columns = [batch.column("id"), pa.array(n_words, pa.int64()), pa.array(hits), pa.array(items, pa.list_(pa.string())), pa.array(hits > 0)]
            yield pa.record_batch(columns, names=schema.names)

    return state.mapInArrow(report, schema)


def benchmark_hits(
    documents: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    size: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Words of each document that lie inside an occurrence of a benchmark window.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower
    cased. A window is ``size`` consecutive words of one item; an item with
    fewer words is one window, an item without words has none.

    Returns one row per document row: ``id_col``, ``n_words``, ``n_hit``,
    ``item_ids`` (distinct ids of the items found, as sorted strings) and
    ``contaminated`` (``n_hit > 0``). A null or empty text has no words and no
    hits. Repeated document rows each give a row, repeated items count once,
    and an item without an id marks words but is not named.

    Items travel to the executors in blocks of about ``block_bytes`` of text,
    one pass over the documents for each.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    listed = items.select(F.col(item_id_col).cast("string").alias("item_id"), F.col(item_text_col).alias("text"))
    listed = listed.where("text is not null").distinct()
    blocks = (listed.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    state = docs.withColumns({"spans": F.expr("cast(array() as array<bigint>)"), "found": F.expr("cast(array() as array<string>)")})
    for block in range(blocks):
        rows = listed.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = _index(docs, sorted(rows, key=str), size)
        if block + 1 < blocks:
            state = stored(_add_hits(state, index), "decontamination")
    return _report(state, index).withColumnRenamed("id", id_col)
