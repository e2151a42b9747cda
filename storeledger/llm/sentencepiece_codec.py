"""SentencePiece encoding with merge-dropout, and decoding that restores every text.

Pairs of neighbouring symbols wait in an agenda and merge in the order of the
vocabulary. With dropout, each candidate taken from the agenda is skipped when
a hash keyed by seed, text and word says so. Segmentations so vary from seed to
seed and from place to place, but are the same whenever a task is repeated, and
always decode to the text.

Words of equal length are segmented together: their agendas are the rows of a
matrix of merge ranks, and one NumPy step takes the next candidate of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.llm.words import bounded_runs, mix, text_slices

SPACE = "▁"
GAP = -1
NEVER = np.iinfo(np.int32).max
# Text segmented at once, ids decoded at once, and the word length beyond which an agenda is a heap.
SLICE = 1 << 20
SLICE_IDS = 1 << 19
LONG_WORD = 200


@dataclass(frozen=True)
class Vocabulary:
    """A merge vocabulary: what each id stands for, and which neighbours merge to what.

    ``pairs`` holds ``left * size + right`` in ascending order and ``ranks`` the
    rank of the merged piece; ``by_rank`` leads from ranks to ids. ``characters``
    has the id of each Unicode character, or a value below ``GAP`` for one that
    is spelled in bytes.
    """

    contents: list[bytes]
    byte_ids: np.ndarray
    characters: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    by_rank: np.ndarray

    @cached_property
    def known(self) -> dict[int, int]:
        """``pairs`` and ``ranks`` as a dictionary."""
        return dict(zip(self.pairs.tolist(), self.ranks.tolist()))

    def merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pieces that neighbours merge to, ``NEVER`` where they do not."""
        wanted = left.astype(np.int64) * len(self.contents) + right
        place = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[place] == wanted) & (left >= 0) & (right >= 0), self.ranks[place], NEVER)


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece merge vocabulary with byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids, contents = {}, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            contents.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            contents.append(b"")
        else:
            ids[piece] = i
            contents.append(piece.replace(SPACE, " ").encode())
            if SPACE in piece.lstrip(SPACE) or "\n" in piece:
                raise ValueError(f"piece {piece!r} crosses a word boundary")
    by_rank = np.array(sorted(ids.values(), key=lambda i: -model.get_score(i)), np.int32)
    rank = {int(i): r for r, i in enumerate(by_rank)}
    splits = ((ids[p[:k]] * len(contents) + ids[p[k:]], rank[i]) for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
    table = np.array(sorted(splits), np.int64).reshape(-1, 2)
    characters = -2 - np.arange(0x110000, dtype=np.int32)
    for piece, i in ids.items():
        if len(piece) == 1:
            characters[ord(" " if piece == SPACE else piece)] = i
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    return Vocabulary(contents, byte_ids, characters, table[:, 0], table[:, 1].astype(np.int32), by_rank)


def _skipped(keys: np.ndarray, numbers: np.ndarray, threshold: int) -> np.ndarray:
    """The keyed draws for the candidate with this number in each agenda."""
    numbers = numbers.astype(np.uint64)
    block = mix(keys + (numbers // np.uint64(8) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    return (block >> (numbers % np.uint64(8) * np.uint64(8))) & np.uint64(255) < threshold


def _agenda(vocabulary: Vocabulary, symbols: np.ndarray) -> np.ndarray:
    """Ranks of the merges of each symbol with the next one, one word a row."""
    agenda = np.full(symbols.shape, NEVER, np.int32)
    agenda[:, :-1] = vocabulary.merges(symbols[:, :-1], symbols[:, 1:])
    return agenda


def _segment_rows(
    vocabulary: Vocabulary, symbols: np.ndarray, agenda: np.ndarray, keys: np.ndarray, numbers: np.ndarray, ends: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Take candidates ``numbers`` to ``ends`` from the agendas of words of equal length, one word a row.

    Returns the rows, with ``GAP`` in the places freed at their ends, what is
    left of their agendas, and the number of candidates taken from each.
    """
    result, rest, taken = symbols.copy(), agenda.copy(), numbers.copy()
    rows, width = np.arange(len(symbols)), symbols.shape[1]
    columns = np.arange(width)
    while len(rows):
        best = agenda.argmin(axis=1)
        rank = agenda[np.arange(len(rows)), best]
        open_rows = (rank < NEVER) & (numbers < ends)
        if not open_rows.all():
            done = rows[~open_rows]
            result[done], rest[done], taken[done] = symbols[~open_rows], agenda[~open_rows], numbers[~open_rows]
            rows, symbols, agenda, keys, numbers, ends, best, rank = (x[open_rows] for x in (rows, symbols, agenda, keys, numbers, ends, best, rank))
        skip = _skipped(keys, numbers, threshold) if threshold else np.zeros(len(rows), bool)
        agenda[skip, best[skip]] = NEVER
        at = np.flatnonzero(~skip)
        place = best[at]
        moved = np.minimum(columns + (columns > place[:, None]), width - 1)
        merged = np.take_along_axis(symbols[at], moved, axis=1)
        merged[:, -1] = GAP
        later = np.take_along_axis(agenda[at], moved, axis=1)
        later[:, -1] = NEVER
        own = np.arange(len(at))
        merged[own, place] = vocabulary.by_rank[rank[at]]
        follows = np.minimum(place + 1, width - 1)
        later[own, place] = np.where(follows > place, vocabulary.merges(merged[own, place], merged[own, follows]), NEVER)
        before = place > 0
        left = place[before] - 1
        later[own[before], left] = vocabulary.merges(merged[own[before], left], merged[own[before], left + 1])
        symbols[at], agenda[at] = merged, later
        numbers = numbers + 1
    return result, rest, taken


def _segment_words(vocabulary: Vocabulary, symbols: np.ndarray, keys: np.ndarray, threshold: int) -> np.ndarray:
    """Segment words of equal length; equal words share the work while their draws are equal.

    A word without a skip among as many draws as it takes without dropout is
    segmented as without it. The others share what equal draws up to there lead
    to, and go on with draws of their own until their agendas are empty.
    """
    content = np.zeros(len(symbols), np.uint64)
    for column in symbols.T:
        content = mix(content + column.astype(np.uint64))
    _, one, word = np.unique(content, return_index=True, return_inverse=True)
    start, agenda = np.zeros(len(one), np.int64), _agenda(vocabulary, symbols[one])
    plain, _, taken = _segment_rows(vocabulary, symbols[one], agenda.copy(), keys[one], start, np.full(len(one), NEVER), 0)
    result, taken = plain[word], taken[word]
    drawn = content.copy()
    for number in range(int(taken.max(initial=0)) if threshold else 0):
        skipped = np.flatnonzero(_skipped(keys, np.array([number]), threshold) & (number < taken))
        drawn[skipped] = mix(drawn[skipped] + np.uint64(number + 1))
    varied = np.flatnonzero(drawn != content)
    _, first, group = np.unique(drawn[varied], return_index=True, return_inverse=True)
    one, agenda = varied[first], agenda[word[varied[first]]]
    shared, agenda, numbers = _segment_rows(vocabulary, symbols[one], agenda, keys[one], np.zeros(len(one), np.int64), taken[one], threshold)
    result[varied] = shared[group]
    unfinished = (agenda < NEVER).any(axis=1)[group]
    own, group = varied[unfinished], group[unfinished]
    result[own] = _segment_rows(vocabulary, shared[group], agenda[group], keys[own], numbers[group], np.full(len(own), NEVER), threshold)[0]
    return result


def _segment_word(vocabulary: Vocabulary, symbols: np.ndarray, key: int, threshold: int) -> list[int]:
    """The same for one long word, with the agenda in a heap."""
    parts: list[int | None] = symbols.tolist()
    after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
    known = vocabulary.known
    own_key = np.array([key], np.uint64)

    def candidates(*pairs: tuple[int, int]) -> Iterator[tuple[int, int, int, int, int]]:
        for left, right in pairs:
            if left >= 0 and right >= 0 and parts[left] >= 0 and parts[right] >= 0:
                rank = known.get(parts[left] * len(vocabulary.contents) + parts[right])
                if rank is not None:
                    yield rank, left, right, parts[left], parts[right]

    agenda = list(candidates(*zip(range(len(parts) - 1), range(1, len(parts)))))
    heapify(agenda)
    number = 0
    while agenda:
        rank, left, right, first, second = heappop(agenda)
        if after[left] != right or parts[left] != first or parts[right] != second:
            continue
        number += 1
        if threshold and _skipped(own_key, np.array([number - 1]), threshold)[0]:
            continue
        parts[left], parts[right] = int(vocabulary.by_rank[rank]), None
        after[left] = after[right]
        if after[right] >= 0:
            before[after[right]] = left
        for found in candidates((before[left], left), (left, after[left])):
            heappush(agenda, found)
    return [p for p in parts if p is not None]


def _spelled(vocabulary: Vocabulary, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters outside the vocabulary by their byte pieces; also how many ids each token gives."""
    counts = np.ones(len(tokens), np.int64)
    unknown = np.flatnonzero(tokens < GAP)
    distinct, codes = np.unique(tokens[unknown], return_inverse=True)
    spelled = [chr(-2 - t).encode() for t in distinct.tolist()]
    counts[unknown] = np.array([len(s) for s in spelled], np.int64)[codes] if len(distinct) else 0
    ids = np.repeat(tokens, counts)
    starts = np.cumsum(counts) - counts
    for k in range(4):
        has = counts[unknown] > k
        byte = np.array([s[k] if k < len(s) else 0 for s in spelled], np.int64)
        ids[starts[unknown[has]] + k] = vocabulary.byte_ids[byte[codes[has]]] if len(distinct) else 0
    return ids, counts


def encode_texts(vocabulary: Vocabulary, texts: pa.Array, keys: np.ndarray, threshold: int) -> pa.ListArray:
    """Piece ids of each text; ``threshold`` / 256 is the share of candidates to skip."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    spaced = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
    characters = np.frombuffer("".join(spaced.to_pylist()).encode("utf-32-le"), np.uint32)
    ends = np.cumsum(pc.utf8_length(spaced).to_numpy(), dtype=np.int64)
    # A word starts with a text, at the first of its spaces, and at and after a line feed.
    first = np.zeros(len(characters) + 1, bool)
    space, feed = characters == 32, characters == 10
    first[:-1] = feed
    first[1:-1] |= space[1:] & ~space[:-1] | feed[:-1]
    first[np.concatenate([[0], ends])] = True
    starts = np.flatnonzero(first)
    lengths, starts = np.diff(starts), starts[:-1]
    text = np.searchsorted(ends, starts, side="right")
    order = starts - np.concatenate([[0], ends])[text]
    own_keys = mix(keys[text] + order.astype(np.uint64))
    symbols = vocabulary.characters[characters]
    by_length = np.argsort(lengths, kind="stable")
    bounds = np.flatnonzero(np.diff(lengths[by_length], prepend=-1, append=-1))
    for a, b in zip(bounds, bounds[1:]):
        words, length = by_length[a:b], int(lengths[by_length[a]])
        places = starts[words][:, None] + np.arange(length)
        if 1 < length <= LONG_WORD:
            symbols[places] = _segment_words(vocabulary, symbols[places], own_keys[words], threshold)
        elif length > LONG_WORD:
            for own, word in zip(places, words):
                parts = _segment_word(vocabulary, symbols[own], int(own_keys[word]), threshold)
                symbols[own] = parts + [GAP] * (length - len(parts))
    used = symbols != GAP
    ids, counts = _spelled(vocabulary, symbols[used])
    before = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(used)])[np.concatenate([[0], ends])]]
    return pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), pa.array(ids))


def encoder(spark: SparkSession, vocabulary: Vocabulary, dropout: float = 0.0, seed: int = 0) -> Callable[[Column | str], Column]:
    """A column function from texts to arrays of piece ids.

    ``dropout`` is the share of merges to skip, in steps of 1/256; without it
    the ids are SentencePiece's own. Equal texts get equal ids for one ``seed``.
    A null or empty text has no ids. Texts of any length are encoded whole. A
    space mark that stands in the text itself is spelled in bytes.
    """
    shared = spark.sparkContext.broadcast(vocabulary)
    threshold = round(256 * dropout)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in batches:
            for part in text_slices([pa.record_batch([texts, keys], names=["text", "key"])], "text", SLICE):
                yield encode_texts(shared.value, part.column("text"), part.column("key").to_numpy().view(np.uint64), threshold)

    def column(texts: Column | str) -> Column:
        text = F.col(texts) if isinstance(texts, str) else texts
        return encode(text, F.xxhash64(text, F.lit(seed)))

    return column


def decode_ids(contents: pa.Array, ids: pa.ListArray, limit: int = SLICE_IDS) -> Iterator[pa.Array]:
    """The texts that lists of piece ids stand for, without the space put before each, ``limit`` ids at once."""
    lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
    for start, stop in bounded_runs(lengths, limit):
        ends = pa.array(np.concatenate([[0], np.cumsum(lengths[start:stop])]).astype(np.int32))
        pieces = contents.take(ids.slice(start, stop - start).flatten())
        joined = pc.binary_join(pa.ListArray.from_arrays(ends, pieces), b"")
        yield pc.utf8_slice_codeunits(joined.cast(pa.string()), 1)


def decoder(spark: SparkSession, vocabulary: Vocabulary) -> Callable[[Column | str], Column]:
    """A column function from arrays of piece ids back to texts; null and empty arrays give an empty text."""
    shared = spark.sparkContext.broadcast(vocabulary.contents)

    @F.arrow_udf(T.StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        contents = pa.array(shared.value, pa.binary())
        for ids in batches:
            yield from decode_ids(contents, ids)

    return decode
