"""Token counts of texts under a unigram model, without tokenizing each text.

Distinct pre-tokens go into a trie. The best score of a prefix depends on that
prefix alone, so it is computed once for all the pre-tokens that share it. The
number of tokens is stored where a pre-token ends, and texts only add up the
stored numbers.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterator
from itertools import chain
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.llm.words import text_slices

SPACE = "▁"
# A word with the space before it, or a single other space.
PRETOKEN = re.compile(r" ?\S+|\s")
# Pre-tokens whose counts one task keeps; beyond them it starts anew.
MOST_COUNTS = 500_000
# Longer pre-tokens do not go into the trie.
LONG_PRETOKEN = 64


def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probabilities for the pieces of a SentencePiece vocabulary file.

    Unigram vocabularies state them. The pieces of a merge vocabulary have only
    ranks, from which Zipf's law gives the probabilities.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in pieces}
    ranked = all(s <= 0 and s == int(s) for s in scores.values())
    total = log(log(len(scores) + 2))
    return {p: -log(2 - s) - total for p, s in scores.items()} if ranked else scores


class PieceEndings(dict):
    """Which pieces end at a character, by the character and what counts of the text before it.

    What counts is the longest ending of that text that a piece starts with. A
    value holds the same for the text with the character, the lengths and scores
    of the pieces that end there, and the number of bytes that spell the
    character if it is no piece itself, else 0.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        super().__init__()
        self.scores = scores
        self.starts = {piece[:k] for piece in scores for k in range(len(piece) + 1)}

    def __missing__(self, text: str) -> tuple[str, list[tuple[int, float]], int]:
        rest = next(text[k:] for k in range(len(text) + 1) if text[k:] in self.starts)
        pieces = [(k, self.scores[rest[-k:]]) for k in range(1, len(rest) + 1) if rest[-k:] in self.scores]
        found = self[text] = rest, pieces, 0 if text[-1] in self.scores else len(text[-1].encode())
        return found


class TokenTrie(dict):
    """Token counts by pre-token, filled from a trie for many new pre-tokens at once.

    The trie is built level by level over the sorted pre-tokens, where equal
    prefixes are neighbours. Each node has the score and the number of tokens of
    the best segmentation of its prefix. Of equal scores the one with fewer tokens
    counts. A character outside the vocabulary costs one token for each of its
    UTF-8 bytes.
    """

    def __init__(self, scores: dict[str, float], most_counts: int = MOST_COUNTS) -> None:
        super().__init__()
        self.endings = PieceEndings(scores)
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 1.0
        self.most_counts = most_counts

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        if len(self) > self.most_counts:
            self.clear()
            self.endings.clear()
        pretokens = [PRETOKEN.findall(text) for text in texts]
        new = sorted(p for p in set(chain.from_iterable(pretokens)) - self.keys() if len(p) <= LONG_PRETOKEN)
        self.update(zip(new, self._short(new).tolist()))
        return [sum(map(self.__getitem__, found)) for found in pretokens]

    def __missing__(self, pretoken: str) -> int:
        """Tokens of one long pre-token, which is not kept; only the last few prefixes are needed."""
        way, ending = deque([(0.0, 0)], self.longest), ""
        for character in pretoken.replace(" ", SPACE):
            ending, pieces, size = self.endings[ending + character]
            reached = [(way[-length][0] + score, -way[-length][1] - 1) for length, score in pieces]
            best = max(reached, default=(-inf, 0))
            spelled = way[-1][0] + size * self.byte_score
            way.append((spelled, way[-1][1] + size) if size and spelled > best[0] else (best[0], -best[1]))
        return way[-1][1]

    def _short(self, pretokens: list[str]) -> np.ndarray:
        """Tokens of each of the sorted ``pretokens``."""
        lengths = np.array([len(p) for p in pretokens], np.int64)
        characters = np.frombuffer("".join(pretokens).replace(" ", SPACE).encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.cumsum(lengths) - lengths
        result = np.zeros(len(pretokens), np.int64)
        # Of the pre-tokens that go on: their place, and the node of each of the last levels that they pass.
        open_rows, path = np.arange(len(pretokens)), [np.zeros(len(pretokens), np.int64)]
        levels, endings = [(np.zeros(1), np.zeros(1, np.int64))], [""]
        ending = np.zeros(1, np.int64)
        for level in range(int(lengths.max(initial=0))):
            going = lengths[open_rows] > level
            open_rows, path = open_rows[going], [nodes[going] for nodes in path]
            character = characters[starts[open_rows] + level].astype(np.int64)
            step = path[-1] << 21 | character
            first = np.flatnonzero(np.diff(step, prepend=-1))
            node = np.repeat(np.arange(len(first)), np.diff(first, append=len(step)))
            keys, kind = np.unique(ending[path[-1][first]] << 21 | character[first], return_inverse=True)
            found = [self.endings[endings[key >> 21] + chr(key & 0x1FFFFF)] for key in keys.tolist()]
            score, tokens = self._best(found, kind, levels, path, first)
            endings = list(dict.fromkeys(rest for rest, _, _ in found))
            number = {rest: i for i, rest in enumerate(endings)}
            ending = np.array([number[rest] for rest, _, _ in found], np.int64)[kind]
            levels, path = [*levels, (score, tokens)][-self.longest :], [*path, node][-self.longest :]
            ends = lengths[open_rows] == level + 1
            result[open_rows[ends]] = tokens[node[ends]]
        return result

    def _best(self, found: list[tuple], kind: np.ndarray, levels: list[tuple], path: list[np.ndarray], first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best scores and their tokens for nodes of each ``kind`` in ``found``, from the ``levels`` on the ``path`` to them."""
        best, tokens = np.full(len(kind), -inf), np.zeros(len(kind), np.int64)
        for length in range(1, len(levels) + 1):
            piece = np.array([dict(pieces).get(length, -inf) for _, pieces, _ in found])
            at = np.flatnonzero((piece > -inf)[kind])
            before = path[-length][first[at]]
            reached, used = levels[-length][0][before] + piece[kind[at]], levels[-length][1][before] + 1
            better = (reached > best[at]) | (reached == best[at]) & (used < tokens[at])
            best[at[better]], tokens[at[better]] = reached[better], used[better]
        size = np.array([size for _, _, size in found], np.int64)[kind]
        at = np.flatnonzero(size)
        before = path[-1][first[at]]
        spelled, used = levels[-1][0][before] + size[at] * self.byte_score, levels[-1][1][before] + size[at]
        better = spelled > best[at]
        best[at[better]], tokens[at[better]] = spelled[better], used[better]
        return best, tokens


def token_counter(spark: SparkSession, scores: dict[str, float]) -> Callable[[Column | str], Column]:
    """A column function that counts the tokens of each text under the unigram model ``scores``.

    The model's pieces are bounded by the vocabulary and sent to the executors
    once. A null or empty text has no tokens; every other text is counted whole.
    """
    shared = spark.sparkContext.broadcast(scores)

    @F.arrow_udf(T.LongType())
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = TokenTrie(shared.value)
        for texts in batches:
            for part in text_slices([pa.record_batch([texts], names=["text"])], "text"):
                yield pa.array(counts.count([text or "" for text in part.column("text").to_pylist()]), pa.int64())

    return count
