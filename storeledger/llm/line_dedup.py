"""Keep one of all similar lines in a corpus.

Lines get MinHash signatures over their character shingles. The range of hashes is
cut into bins, each with the least hash that falls into it, and neighbouring bins
form bands. Short lines have too few shingles to fill bins; their bands are runs
of neighbours among all their hashes in order. Lines that share a band are
candidates.

Within a band all lines are first compared with a few of them, in rounds with
other ones each time, and joined into components. Lines that share a band but are
still in different components are then compared pair by pair. Pairs that must
differ too much by a count of bits are never compared. Of each component the first
line in the corpus stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.llm.components import components
from storeledger.llm.set_pairs import PARITY_WORDS, may_be_similar, parities, remaining_pairs
from storeledger.llm.storage import stored
from storeledger.llm.words import hash_words, join_hashes, mix, ranges, text_slices, window_hashes
from storeledger.operators.sizing import broadcast_if_small

# Similarity is judged on all shingles of 5 characters; a shorter line is one shingle.
SHINGLE_LENGTH = 5
# Lines of at least so many shingles have bands of bins, those of at most so many have runs.
# Both have some in common, as similar lines may differ in number by a fifth.
BINS_FROM, RUNS_UP_TO = 64, 80
BAND_COUNT, BAND_BINS = 12, 6
# A band with fewer hashes says too little.
FEWEST_HASHES = 4
# By the number of shingles, from and to: the length of runs, and which share of them counts (one in
# so many). Similar lines have a run of that length in common: at most a fifth of their hashes differ,
# and those cannot part all others. Longer lines have several such runs.
RUNS = ((1, 5, 2, 1), (5, 19, 3, 1), (16, 40, 4, 1), (33, RUNS_UP_TO, 4, 3))
# Text signed at once inside a task: its hashes should fit a processor's cache.
SIGNED_BYTES = 256 << 10
# Rounds in which the lines of a band are compared with a few of them.
LEADER_ROUNDS = 2

_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
# An odd number with bits all over, so that different strings practically never have the same sum.
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _windows(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` characters from each one on."""
    count = max(len(codes) - length + 1, 0)
    total = np.full(count, np.uint64(length))
    for place in range(length):
        total *= _FACTOR
        total += codes[place : place + count]
    return mix(total)


def line_shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets, hashes)``: the shingles of every line in the order of its characters."""
    lines = pa.concat_arrays([lines.cast(pa.large_string())])
    codes = np.frombuffer("".join(lines.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    counts = np.maximum(lengths - SHINGLE_LENGTH + 1, np.minimum(lengths, 1))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    windows = _windows(codes, SHINGLE_LENGTH)
    short = np.flatnonzero(lengths < SHINGLE_LENGTH)
    places = ranges(starts, counts)
    # The windows of short lines reach into the next one, or past the end; they are replaced.
    hashes = windows[np.minimum(places, len(windows) - 1)] if len(windows) else np.zeros(len(places), np.uint64)
    for length in range(1, SHINGLE_LENGTH):
        some = short[lengths[short] == length]
        if len(some):
            hashes[offsets[some]] = _windows(codes, length)[starts[some]]
    return offsets, hashes


def _bin_bands(line: np.ndarray, hashes: np.ndarray, lines: int) -> tuple[np.ndarray, np.ndarray]:
    """``(line, band)`` from the least hash of every bin."""
    bins = BAND_COUNT * BAND_BINS
    place = ((hashes >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    least = np.full(lines * bins, _NONE)
    np.minimum.at(least, line * bins + place.astype(np.int64), hashes)
    least = least.reshape(lines, BAND_COUNT, BAND_BINS)
    bands = mix(np.full((lines, BAND_COUNT), np.uint64(BAND_BINS)))
    for place in range(BAND_BINS):
        bands = join_hashes(bands, least[:, :, place])
    owner, band = np.nonzero((least != _NONE).sum(axis=2) >= FEWEST_HASHES)
    return owner, bands[owner, band]


def _distinct(line: np.ndarray, hashes: np.ndarray, lines: int) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets, hashes)``: the distinct hashes of every line in order."""
    order = np.lexsort((hashes, line))
    line, hashes = line[order], hashes[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (hashes[1:] != hashes[:-1])
    return np.searchsorted(line[new], np.arange(lines + 1)), hashes[new]


def _run_bands(line: np.ndarray, hashes: np.ndarray, lines: int) -> tuple[np.ndarray, np.ndarray]:
    """``(line, band)`` from runs of neighbours among the distinct hashes of every line."""
    offsets, hashes = _distinct(line, hashes, lines)
    sizes = np.diff(offsets)
    owners, bands = [], []
    for low, high, usual, one_in in RUNS:
        for length in range(1, usual + 1):
            # A line with fewer hashes than a run is one run.
            some = np.flatnonzero((sizes >= low) & (sizes <= high) & (np.minimum(sizes, usual) == length))
            if len(some):
                counts = sizes[some] - length + 1
                found = window_hashes(hashes, length)[ranges(offsets[some], counts)]
                chosen = found % np.uint64(one_in) == 0
                owners.append(np.repeat(some, counts)[chosen])
                bands.append(found[chosen])
    return (np.concatenate(owners), np.concatenate(bands)) if owners else (np.repeat(np.arange(lines), sizes), hashes)


def line_bands(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(line, band)``: hashes that similar lines have in common."""
    offsets, hashes = line_shingles(lines)
    counts = np.diff(offsets)
    found = []
    for chosen, bands in ((counts >= BINS_FROM, _bin_bands), (counts <= RUNS_UP_TO, _run_bands)):
        some = np.flatnonzero(chosen)
        owner, band = bands(np.repeat(np.arange(len(some)), counts[some]), hashes[ranges(offsets[some], counts[some])], len(some))
        found.append((some[owner], band))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _lines(documents: DataFrame, detail: str) -> DataFrame:
    """``id, place, key`` of every line that is not blank, and its ``line`` (lower-cased and trimmed) or its ``bands``."""
    kind = {"line": "string", "bands": "array<bigint>"}[detail]
    schema = T.StructType([documents.schema["id"], *T.StructType.fromDDL(f"place int, key bigint, {detail} {kind}")])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SIGNED_BYTES):
            parts = pc.split_pattern(batch.column("text").cast(pa.large_string()), "\n")
            counts = pc.list_value_length(parts).to_numpy()
            lines = pc.utf8_lower(pc.utf8_trim(parts.flatten(), " \t\r\f\v"))
            kept = np.flatnonzero(pc.not_equal(lines, "").to_numpy(zero_copy_only=False))
            lines = lines.take(pa.array(kept))
            owner, place = np.repeat(np.arange(len(counts)), counts), ranges(np.zeros(len(counts), np.int64), counts)
            columns = [batch.column("id").take(pa.array(owner[kept])), pa.array(place[kept].astype(np.int32)), pa.array(hash_words(lines).view(np.int64))]
            if detail == "bands":
                line, bands = line_bands(lines)
                order = np.argsort(line, kind="stable")
                ends = np.searchsorted(line[order], np.arange(len(lines) + 1)).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(bands[order].view(np.int64))))
            else:
                columns.append(lines.cast(pa.string()))
            yield pa.record_batch(columns, names=schema.names)

    return documents.select("id", "text").mapInArrow(split, schema)


def _marked(texts: DataFrame) -> DataFrame:
    """``key, line`` with ``n_shingles``, the number of distinct ones, and ``parity``, the bits that rule out unlike lines."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "line", SIGNED_BYTES):
            offsets, hashes = line_shingles(batch.column("line"))
            offsets, hashes = _distinct(np.repeat(np.arange(batch.num_rows), np.diff(offsets)), hashes, batch.num_rows)
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * PARITY_WORDS)
            bits = pa.ListArray.from_arrays(ends, pa.array(parities(offsets, hashes)))
            yield pa.record_batch([*batch.columns, pa.array(np.diff(offsets)), bits], names=["key", "line", "n_shingles", "parity"])

    return texts.select("key", "line").mapInArrow(mark, "key bigint, line string, n_shingles bigint, parity array<bigint>")


def _plausible(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` that may be similar by their bits."""
    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("key").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in ("n_shingles", "parity"))), end)
    return pairs.where(may_be_similar(percent)).select("a", "b")


def _similar(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``a, b, similar`` for ``pairs`` (``a, b``) of line keys."""
    left, right = (texts.select(F.col("key").alias(end), F.col("line").alias(f"line_{end}")) for end in ("a", "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "line_a", SIGNED_BYTES):
            (at_a, a), (at_b, b) = (line_shingles(batch.column(f"line_{end}")) for end in ("a", "b"))
            similar = []
            for row in range(batch.num_rows):
                one, other = np.unique(a[at_a[row] : at_a[row + 1]]), np.unique(b[at_b[row] : at_b[row + 1]])
                shared = len(np.intersect1d(one, other, assume_unique=True))
                similar.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(similar)], names=["a", "b", "similar"])

    return stored(pairs.join(left, "a").join(right, "b").mapInArrow(compare, "a bigint, b bigint, similar boolean"), "compared-lines")


def _shared_bands(signed: DataFrame) -> DataFrame:
    """``band, key``: the lines of every band that holds several."""
    rows = signed.select("key", F.explode("bands").alias("band"))
    repeated = rows.groupBy("band").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high").select("band")
    repeated = broadcast_if_small(stored(repeated, "repeated-bands"))
    shared = stored(rows.join(repeated, "band", "left_semi").distinct(), "shared-bands")
    # Bands that the same lines share lead to the same pairs, so one of them will do.
    owners = shared.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.bit_xor("key").alias("who"))
    needed = owners.groupBy("n", "who").agg(F.min("band").alias("band")).select("band")
    return stored(shared.join(needed, "band", "left_semi"), "needed-bands")


def _line_groups(documents: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """``key, component`` of all lines linked to others that share a band and reach the similarity."""
    found = _shared_bands(signed).withColumn("component", F.col("key"))
    members = _lines(documents, "line").join(broadcast_if_small(found.select("key").distinct()), "key", "left_semi")
    texts = stored(_marked(members.groupBy("key").agg(F.first("line").alias("line"))), "line-texts")
    compared = None
    for turn in range(LEADER_ROUNDS + 1):
        ends = [by(F.struct("key", "component"), F.xxhash64("key", F.lit(turn))) for by in (F.min_by, F.max_by)]
        open_bands = found.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.array(*ends).alias("leaders"))
        open_bands = open_bands.where("low < high").select("band", "leaders")
        if turn < LEADER_ROUNDS:
            others = open_bands.select("band", F.inline("leaders")).toDF("band", "other", "other_component")
            pairs = found.join(others, "band").where("component <> other_component").select(F.col("key").alias("a"), F.col("other").alias("b"))
        else:
            still = found.join(open_bands, "band", "left_semi").select(F.col("band").alias("part"), F.col("key").alias("id"), "component")
            pairs = remaining_pairs(still, texts.select(F.col("key").alias("id"), "n_shingles", "parity"), percent)
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        if turn < LEADER_ROUNDS:
            pairs = _plausible(pairs, texts, percent)
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        new = _similar(pairs, texts, percent)
        compared = new if compared is None else compared.union(new)
        similar = new.where("similar")
        if not similar.isEmpty():
            # Only components move: those that new links join become one.
            label = found.select("key", "component").distinct()
            links = similar.join(label.toDF("a", "component_a"), "a").join(label.toDF("b", "component_b"), "b")
            merged = components(links.select(F.col("component_a").alias("a"), F.col("component_b").alias("b")))
            moved = found.join(merged.toDF("component", "joined"), "component", "left")
            found = stored(moved.select("band", "key", F.coalesce("joined", "component").alias("component")), "line-components")
    return found.select("key", "component").distinct()


def without_similar_lines(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, carried: tuple[str, ...] = ()
) -> DataFrame:
    """Texts with one line left of every group of similar lines.

    Lines are separated by line feeds and compared lower-cased and trimmed. Two
    lines are similar when the Jaccard similarity of their shingles of five
    characters is at least ``percent`` per cent, or when they are equal. Of
    each component of similar lines the first one stays: that with the least id,
    and within a document the first from the top. Blank lines stay.

    Returns one row per document row: ``id_col``, ``n_lines``, ``n_removed``,
    ``text`` and the ``carried`` columns as they were. A null text has no lines
    and stays null; an empty one has one, blank. Documents should have distinct
    ids: rows that share an id lose the same places, so repeated rows lose what
    one of them would, and rows without an id keep all their lines.

    At 80 per cent and above the signatures find all similar pairs of short lines,
    over 95 in 100 pairs of long lines at the threshold and practically all well
    above.
    """
    rest = F.struct(*carried) if carried else F.lit(None)
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), rest.alias("rest"))
    known = docs.where("id is not null and text is not null")
    signed = stored(_lines(known, "bands"), "signed-lines")
    groups = _line_groups(known, signed, percent)
    places = signed.select("key", "id", "place")
    copied = places.groupBy("key").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select("key")
    named = copied.join(groups, "key", "full").select("key", F.coalesce("component", "key").alias("component"))
    found = stored(places.join(broadcast_if_small(stored(named, "line-groups")), "key"), "repeated-lines").select("component", F.struct("id", "place").alias("at"))
    kept = found.groupBy("component").agg(F.min("at").alias("kept"))
    extra = found.join(kept, "component").where("at <> kept").select("at.id", "at.place")
    removed = stored(extra.groupBy("id").agg(F.collect_set("place").alias("removed")), "removed-lines")

    places = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), F.col("removed"))
    left = F.array_join(F.transform(places, lambda place: F.get("parts", place)), "\n")
    # A column of its own, so that a text is split once and not anew for each of its lines.
    split = docs.join(broadcast_if_small(removed), "id", "left").withColumn("parts", F.split("text", "\n"))
    return split.select(
        F.col("id").alias(id_col),
        F.coalesce(F.size("parts"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("bigint").alias("n_removed"),
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(left).alias("text"),
        *(F.col("rest")[c].alias(c) for c in carried),
    )
