"""Text quality by the votes of similar labelled texts.

Texts become vectors of latent-semantic space: weighted counts of hashed words
and word shapes, projected on the main directions of a labelled sample. The
sample's vectors are sent to the executors, every document is compared with all
of them in blocks of exact cosine products, and the most similar ones vote with
their labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.llm.words import hash_words, split_words, text_slices

FEATURES = 4096
DIRECTIONS = 64
# Labelled texts that vote; a larger labelled table is sampled evenly.
MOST_EXAMPLES = 5_000
NEIGHBOURS = 15
# Documents compared with the examples at once.
BLOCK = 1_000

# Letters as a or A, digits as 0; other characters stay.
SHAPES = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b for b in range(256))


def _shapes(words: pa.Array) -> pa.Array:
    """Words with runs of letters and digits reduced to one character: ``Word-12`` becomes ``Aa-0``."""
    _, offsets, data = words.buffers()
    shaped = pa.py_buffer(data.to_pybytes().translate(SHAPES)) if data else data
    result = pa.LargeStringArray.from_buffers(len(words), offsets, shaped, offset=words.offset)
    for character in "aA0":
        result = pc.replace_substring_regex(result, f"{character}+", character)
    return result


def feature_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed features, one row per text.

    A text's words and their shapes each fall into half of the columns. Words
    that repeat the one before count as a shape of their own, and so does the
    text's length in powers of two, by which empty texts resemble each other.
    """
    offsets, words = split_words(texts)
    n_texts, half = len(texts), np.uint64(FEATURES // 2)
    text = np.repeat(np.arange(n_texts), np.diff(offsets))
    coded = words.dictionary_encode()
    places = [(hash_words(coded.dictionary) % half).astype(np.int64), (hash_words(_shapes(coded.dictionary)) % half + half).astype(np.int64)]
    codes = coded.indices.to_numpy()
    again = np.flatnonzero((codes[1:] == codes[:-1]) & (text[1:] == text[:-1])) + 1
    length = np.log2(np.diff(offsets) + 1).astype(np.int64) + FEATURES // 2
    flat = np.concatenate(
        [*(text * FEATURES + p[codes] for p in places if len(p)), text[again] * FEATURES + FEATURES - 1, np.arange(n_texts) * FEATURES + length]
    )
    return np.bincount(flat, minlength=n_texts * FEATURES).reshape(n_texts, FEATURES)


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, directions of the space, and the labelled texts' vectors."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(np.log1p(counts, dtype=np.float32) * self.weights) @ self.directions)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among each text's neighbours, weighted by similarity."""
        similar = self.embed(counts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(similar, nearest, axis=1), 1e-6).astype(np.float64)
        return np.clip((votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1), 0.0, 1.0)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _main_directions(rows: np.ndarray, count: int) -> np.ndarray:
    """Leading right singular vectors, by subspace iteration from a fixed start."""
    basis = np.random.default_rng(0).standard_normal((rows.shape[1], count + 10)).astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    _, _, turned = np.linalg.svd(rows @ basis, full_matrices=False)
    return basis @ turned[:count].T


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    most_examples: int = MOST_EXAMPLES,
) -> QualityModel:
    """Learn from the documents whose ``id_col`` has a label of 0 or 1.

    At most ``most_examples`` labels are used, chosen by a hash of the id, so
    the texts they belong to are found without a shuffle. Null labels and ids
    are left out, a null text counts as empty, and a document with several
    labels votes with each. Without any labelled text every score is 0.5.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    sample = known.withColumn("place", F.xxhash64("id")).orderBy("place", "id", "label").limit(most_examples)
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    examples = texts.join(F.broadcast(sample), "id").select("place", "label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                counts = feature_counts(block.column("text"))
                row, place = np.nonzero(counts)
                ends = pa.array(np.searchsorted(row, np.arange(len(counts) + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (place, counts[row, place])]
                yield pa.record_batch([block.column("place"), block.column("label"), *lists], names=["place", "label", "places", "counts"])

    rows = examples.mapInArrow(count, "place bigint, label double, places array<int>, counts array<int>").toArrow()
    rows = rows.sort_by([("place", "ascending"), ("label", "ascending")])
    labels = rows.column("label").to_numpy()
    counts = np.zeros((len(labels), FEATURES), np.float32)
    owner = np.repeat(np.arange(len(labels)), pc.list_value_length(rows.column("places")).to_numpy())
    counts[owner, pc.list_flatten(rows.column("places")).to_numpy()] = pc.list_flatten(rows.column("counts")).to_numpy()
    if not len(labels):
        return QualityModel(np.ones(FEATURES, np.float32), np.zeros((FEATURES, 1), np.float32), np.zeros((1, 1), np.float32), np.array([0.5]))
    weights = np.log((1 + len(labels)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    directions = _main_directions(_unit(np.log1p(counts) * weights), min(DIRECTIONS, len(labels)))
    model = QualityModel(weights, directions, np.empty((0, 0)), labels)
    return QualityModel(weights, directions, model.embed(counts), labels)


def quality_scorer(documents: DataFrame, model: QualityModel) -> Callable[[Column | str], Column]:
    """A column function that scores texts from 0 to 1; higher means that label 1 is likelier.

    Every text is read whole and judged by itself; null texts score as empty ones.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [np.empty(0)]
            for part in text_slices([pa.record_batch([texts], names=["text"])], "text"):
                for start in range(0, part.num_rows, BLOCK):
                    scores.append(shared.value.score(feature_counts(part.column("text").slice(start, BLOCK))))
            yield pa.array(np.concatenate(scores))

    return score
