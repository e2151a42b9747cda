"""Near-duplicate documents: a Jaccard join on word shingles by vertical partitioning.

Shingles have one global order, that of their hashes. The order is cut into
fragments, so every document is cut into parts that only meet parts of the same
fragment.

Candidates: two similar documents differ in few shingles, so with more fragments
than they can have differences, at least one part is equal in both.
Documents with the same set are one from the start. Those that share an equal part
are compared with two of them, not all with each other, and joined into components.
Only documents that share a part but are still in different components are then
compared pair by pair.

Verification: pairs that must differ too much by a count of bits are dropped.
For the others, overlaps are counted for each fragment separately and summed for
each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.llm.components import components
from storeledger.llm.set_pairs import PARITY_WORDS, may_be_similar, parities, remaining_pairs
from storeledger.llm.storage import stored
from storeledger.llm.words import byte_table, hash_words, mix, ranges, split_words, text_slices, window_hashes
from storeledger.operators.sizing import broadcast_if_small

# Every byte but ASCII white space belongs to a word.
WORDS = byte_table(bytes(b for b in range(128) if b != 32 and not 9 <= b <= 13), lower=True)
# Fragments in which the overlap of a pair is counted.
FRAGMENTS = 8
# One more fragment for every so many.
SPARE_FRAGMENTS = 16
# Text cut into shingles at once inside a task; what is made from it takes many times its size.
SHINGLED_BYTES = 1 << 20
# Rounds in which the documents of a shared part are compared with two of them.
LEADER_ROUNDS = 3


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets, hashes)``: the distinct shingles of each text, in the global order.

    A text with fewer than ``size`` words, but not none, is one shingle.
    """
    offsets, split = split_words(texts, WORDS)
    words = hash_words(split)
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - size + 1, 0)
    text = np.repeat(np.arange(len(lengths)), counts)
    grams = window_hashes(words, size)[ranges(offsets[:-1], counts)]
    for n in range(1, size):
        few = np.flatnonzero(lengths == n)
        if len(few):
            text = np.concatenate([text, few])
            grams = np.concatenate([grams, window_hashes(words, n)[offsets[few]]])
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (grams[1:] != grams[:-1])
    return np.searchsorted(text[new], np.arange(len(lengths) + 1)), grams[new]


def _size_classes(percent: int) -> np.ndarray:
    """Least set size of each class; sets two classes apart are too unequal to be similar."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array(bounds, np.int64)


def _fragment(grams: np.ndarray, fragments: np.ndarray) -> np.ndarray:
    """Which of so many equal ranges of the global order a shingle lies in."""
    return ((grams >> np.uint64(32)) * fragments.astype(np.uint64)) >> np.uint64(32)


def _parts(offsets: np.ndarray, grams: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, part)``: a hash of each text's part in every fragment.

    Sets are compared within their size class and with the one above. The number
    of fragments follows from the largest sets of that class: more than the
    differences that similar sets can have, so some fragment is equal in both.

    That one may be empty in both, but only if the differences reach all others:
    then neither set fills more fragments than there can be differences. Such
    sets, which are rare, also give the first of their shingles in the global
    order as parts, so many that similar sets have one of them in common.
    """
    bounds = _size_classes(percent)
    sizes = np.diff(offsets)
    own = np.searchsorted(bounds, sizes, side="right")
    owner = np.repeat(np.arange(len(sizes)), sizes)
    # A set's least overlap with a similar one is percent of its own size, rounded up.
    leading = np.where(sizes > 0, sizes - -(-sizes * percent // 100) + 1, 0)
    texts, parts = [], []
    for group in (own, own + 1):
        most = 2 * (bounds[np.minimum(group, len(bounds) - 1)] - 1) * (100 - percent) // (100 + percent)
        # The spare fragments make up for empty ones.
        fragments = np.where(most == 0, 1, most + 2 + most // SPARE_FRAGMENTS)
        place = _fragment(grams, fragments[owner])
        first = np.ones(len(grams), bool)
        first[1:] = (owner[1:] != owner[:-1]) | (place[1:] != place[:-1])
        starts = np.flatnonzero(first)
        if len(starts):
            label = mix((group[owner[starts]].astype(np.uint64) << np.uint64(40)) + place[starts])
            texts.append(owner[starts])
            parts.append(mix(np.add.reduceat(mix(grams), starts) + label))
            few = np.flatnonzero((np.bincount(owner[starts], minlength=len(sizes)) <= most) & (sizes > 0))
            texts.append(np.repeat(few, leading[few]))
            parts.append(mix(grams[ranges(offsets[few], leading[few])] ^ mix(group[texts[-1]].astype(np.uint64))))
    return (np.concatenate(texts), np.concatenate(parts)) if texts else (owner, grams)


def _sets(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """``id, n_shingles, content, parity, parts``: set size, hash of the whole set, bits and parts."""
    schema = T.StructType([documents.schema["id"], *T.StructType.fromDDL("n_shingles bigint, content bigint, parity array<bigint>, parts array<bigint>")])

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SHINGLED_BYTES):
            offsets, grams = shingle_sets(batch.column("text"), size)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)])
            content = mix(total[offsets[1:]] - total[offsets[:-1]])
            text, parts = _parts(offsets, grams, percent)
            order = np.argsort(text, kind="stable")
            ends = np.searchsorted(text[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            bits = np.arange(batch.num_rows + 1, dtype=np.int32) * PARITY_WORDS
            columns = [
                batch.column("id"),
                pa.array(np.diff(offsets)),
                pa.array(content.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(bits), pa.array(parities(offsets, grams))),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(parts[order].view(np.int64))),
            ]
            yield pa.record_batch(columns, names=schema.names)

    return documents.mapInArrow(summarize, schema)


def _segments(documents: DataFrame, size: int) -> DataFrame:
    """``id, fragment, grams``: the shingles of each document in each fragment."""
    schema = T.StructType([documents.schema["id"], *T.StructType.fromDDL("fragment int, grams array<bigint>")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SHINGLED_BYTES):
            offsets, grams = shingle_sets(batch.column("text"), size)
            place = np.repeat(np.arange(batch.num_rows), np.diff(offsets)) * FRAGMENTS
            place += _fragment(grams, np.array(FRAGMENTS)).astype(np.int64)
            full, starts = np.unique(place, return_index=True)
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(grams)).astype(np.int32)), pa.array(grams.view(np.int64)))
            ids = batch.column("id").take(pa.array(full // FRAGMENTS))
            yield pa.record_batch([ids, pa.array((full % FRAGMENTS).astype(np.int32)), lists], names=schema.names)

    return documents.mapInArrow(cut, schema)


def _similar(pairs: DataFrame, sets: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a, b``) whose sets reach the similarity, by overlaps per fragment."""
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in ("n_shingles", "parity"))), end)
    sizes = F.col("n_shingles_a") + F.col("n_shingles_b")
    pairs = stored(pairs.where(may_be_similar(percent)).select("a", "b", sizes.alias("sizes")), "pairs")
    ids = stored(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "pair-members")
    segments = stored(_segments(documents.join(broadcast_if_small(ids), "id", "left_semi"), size), "segments")
    left, right = (segments.select(F.col("id").alias(end), "fragment", F.col("grams").alias(f"grams_{end}")) for end in ("a", "b"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"])
    partial = partial.select("a", "b", "sizes", F.size(F.array_intersect("grams_a", "grams_b")).alias("shared"))
    summed = partial.groupBy("a", "b", "sizes").agg(F.sum("shared").alias("shared"))
    return summed.where(f"100 * shared >= {percent} * (sizes - shared)").select("a", "b")


def _copies(sets: DataFrame) -> DataFrame:
    """``id, first`` of all documents whose set others have too: the least id among them."""
    several = sets.groupBy("content").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    same = sets.select("id", "content").join(broadcast_if_small(stored(several.select("content", "low"), "copied-sets")), "content")
    return components(same.select(F.col("id").alias("a"), F.col("low").alias("b"))).toDF("id", "first")


def _shared_parts(sets: DataFrame, copies: DataFrame) -> DataFrame:
    """``part, id``: the parts that different sets share, each set under its first document."""
    same = Window.partitionBy("part")
    # One shuffle both finds the parts that occur again and keeps their rows.
    rows = sets.select("id", F.explode("parts").alias("part"))
    rows = rows.select("part", "id", F.min("id").over(same).alias("low"), F.max("id").over(same).alias("high")).where("low < high")
    rows = rows.join(broadcast_if_small(copies), "id", "left").select("part", F.coalesce("first", "id").alias("id"))
    # Dealing by both columns spreads the parts that very many documents share.
    shared = stored(rows.repartition("part", "id").distinct(), "shared-parts")
    # Parts that the same documents share lead to the same pairs, so one of them will do.
    owners = shared.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("who")).where("n > 1")
    needed = owners.groupBy("n", "who").agg(F.min("part").alias("part")).select("part")
    return stored(shared.join(needed, "part", "left_semi"), "needed-parts")


def near_duplicate_components(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Components of documents linked by similar sets of word shingles.

    Words are separated by ASCII white space, with A-Z lower cased. A document's
    set holds its distinct shingles of ``size`` words; with fewer words the whole
    text is one shingle. Two documents are linked when the sets' intersection is
    at least ``percent`` per cent of their union.

    Returns one row per document row: ``id_col``, ``n_shingles`` and
    ``component_id``, the least id that links lead to, its own included. Null,
    empty and blank texts have no shingles and no links. ``id_col`` should be
    unique: rows that share an id are taken for one document, and a row without
    an id is linked with nothing and has no component.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = stored(_sets(docs, size, percent), "shingle-sets")
    known = docs.where("id is not null")
    filled = sets.where("id is not null and n_shingles > 0")
    copies = stored(_copies(filled), "copies")
    shared = _shared_parts(filled, copies)
    members = filled.select("id", "n_shingles", "parity").dropDuplicates(["id"])
    label = stored(shared.select("id", F.col("id").alias("component")).distinct(), "linked")
    for turn in range(LEADER_ROUNDS + 1):
        found = shared.join(label, "id")
        open_parts = found.groupBy("part").agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            *(by(F.struct("id", "component"), F.xxhash64("id", F.lit(turn))) for by in (F.min_by, F.max_by)),
        )
        open_parts = open_parts.toDF("part", "low", "high", "one", "other").where("low < high").select("part", F.array("one", "other").alias("leaders"))
        if turn < LEADER_ROUNDS:
            led = found.join(open_parts, "part").select("id", "component", F.explode("leaders").alias("leader"))
            pairs = led.where("component <> leader.component").select(F.col("leader.id").alias("a"), F.col("id").alias("b"))
        else:
            pairs = remaining_pairs(found.join(open_parts, "part", "left_semi"), members, percent)
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        new = stored(_similar(pairs, members, known, size, percent), "links")
        if not new.isEmpty():
            # Only components move: those that new links join become one.
            links = new.join(label.toDF("a", "component_a"), "a").join(label.toDF("b", "component_b"), "b")
            merged = components(links.select(F.col("component_a").alias("a"), F.col("component_b").alias("b"))).toDF("component", "joined")
            label = stored(label.join(merged, "component", "left").select("id", F.coalesce("joined", "component").alias("component")), "linked")
    moved = label.where("id <> component")
    copied = copies.where("id <> first").join(moved.toDF("first", "component"), "first", "left").select("id", F.coalesce("component", "first").alias("component"))
    groups = stored(moved.union(copied), "groups")
    result = sets.select("id", "n_shingles").join(broadcast_if_small(groups), "id", "left")
    return result.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
