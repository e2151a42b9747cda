"""Words and word windows of whole Arrow text columns as 64-bit hashes.

Texts stay in Arrow buffers: words are split by Arrow's own kernels, each
distinct word of a batch is hashed once, and windows of words are combined
with NumPy. Nothing here loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once inside a task. A single longer text is one slice.
SLICE_BYTES = 6 << 20

_LEFT = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def bounded_runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut rows of these sizes into runs ``start, stop`` of ``limit`` at most; a larger row is one run."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``limit`` bytes at most."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        for start, stop in bounded_runs(sizes, limit):
            yield batch.slice(start, stop - start)


def byte_table(word_bytes: bytes, lower: bool = False) -> bytes:
    """A translation table that keeps ``word_bytes`` and all non-ASCII bytes and blanks the rest.

    ``lower`` lower-cases the letters A-Z first.
    """
    kept = set(word_bytes) | set(range(128, 256))
    lowered = [b + 32 if lower and 65 <= b <= 90 else b for b in range(256)]
    return bytes(b if b in kept else 32 for b in lowered)


def split_words(texts: pa.Array, table: bytes | None = None) -> tuple[np.ndarray, pa.Array]:
    """Words of every text: ``(offsets, words)`` with text i owning words offsets[i]:offsets[i+1].

    ASCII white space separates words. ``table`` translates the texts' bytes
    first, so it can turn other characters into separators. A null text has no
    words.
    """
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    if table is not None:
        _, offsets, data = texts.buffers()
        translated = pa.py_buffer(data.to_pybytes().translate(table)) if data else data
        texts = pa.LargeStringArray.from_buffers(len(texts), offsets, translated, offset=texts.offset)
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    kept = pc.greater(pc.binary_length(words), 0)
    # A text that starts or ends with a separator yields an empty part there.
    before = np.concatenate([[0], np.cumsum(kept.to_numpy(zero_copy_only=False), dtype=np.int64)])
    bounds = parts.offsets.to_numpy().astype(np.int64)
    return before[bounds - bounds[0]], words.filter(kept)


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word, equal in every task and run."""
    if not len(words):
        return np.empty(0, np.uint64)
    coded = words.dictionary_encode()
    distinct = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return distinct[coded.indices.to_numpy()]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * _MIX_1
    values = values ^ (values >> np.uint64(27))
    values = values * _MIX_2
    return values ^ (values >> np.uint64(31))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two adjacent stretches from the hashes of each, order kept."""
    return mix(left * _LEFT + right)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words starting at each position, built by doubling.

    The last ``length - 1`` positions have no window, so the result is shorter.
    Texts are not told apart: callers drop windows that cross a text's end.
    """
    if len(words) < length:
        return np.empty(0, np.uint64)
    done, result = 0, None
    power, width = words, 1
    while True:
        if length & width:
            part = power[done:]
            result = part if result is None else join_hashes(result[: len(part)], part)
            done += width
        if done == length:
            return result
        power = join_hashes(power[:-width], power[width:])
        width *= 2


def windows_per_text(offsets: np.ndarray, length: int) -> np.ndarray:
    """Number of whole windows of ``length`` words in each text."""
    return np.maximum(np.diff(offsets) - length + 1, 0)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``starts[i], starts[i] + 1, ...`` with ``counts[i]`` numbers each."""
    total = int(counts.sum())
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(counts) else starts, counts)
    return np.arange(total, dtype=np.int64) + shift
