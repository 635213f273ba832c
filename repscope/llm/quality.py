"""Text quality by a factorisation machine over hashed words and text structure.

A text's features are its words, hashed into buckets and weighted by one over
their number, and a few figures of its structure: how much of it is upper case,
digits, punctuation or repeated words, how long words and lines are, and the
text's length. Each feature has a weight and a short vector; two features interact
by the product of their vectors. The sum over all pairs equals half the square of
the summed vectors less the summed squares, so scoring takes linear time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repscope.llm.sampling import fold, labelled_sample, small, table
from repscope.llm.text import released, runs, words

#: Buckets of hashed words and length of the features' vectors.
BUCKETS, FACTORS = 1024, 6
#: Labelled texts of each label that the model learns from.
TEXTS_PER_LABEL = 4000
EPOCHS, STEP, DECAY = 60, 0.02, 1e-4

_UPPER, _DIGIT, _SPACE, _LINE, _MARK = range(1, 6)
_KIND = np.zeros(256, np.int64)
_KIND[33:127] = _MARK
_KIND[97:123] = 0
_KIND[65:91], _KIND[48:58], _KIND[[9, 11, 12, 13, 32]], _KIND[10] = _UPPER, _DIGIT, _SPACE, _LINE
#: Common marks of prose, not counted with the others.
_KIND[[ord(c) for c in ".,;:'\"()-?"]] = 0


def features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words, each row's first word, and structure figures from 0 to about 1."""
    found = words(data, starts)
    rows, size = len(starts) - 1, np.maximum(np.diff(starts), 1)
    row = np.repeat(np.arange(rows), np.diff(starts))
    kinds = np.bincount(row * 6 + _KIND[data], minlength=rows * 6).reshape(rows, 6)
    count = np.diff(found.first)
    repeated = np.array([1 - len(np.unique(found.hashes[a:b])) / max(b - a, 1)
                         for a, b in zip(found.first[:-1], found.first[1:], strict=True)])
    letters = size - kinds[:, _SPACE] - kinds[:, _LINE]
    structure = np.c_[kinds[:, _UPPER] / size, kinds[:, _DIGIT] / size, kinds[:, _MARK] / size, repeated,
                      np.minimum(letters / np.maximum(count, 1) / 20, 2), kinds[:, _LINE] / np.maximum(count, 1),
                      np.log1p(count) / 10, count == 0]
    # Small shares matter as much as large ones.
    structure[:, :3] = np.sqrt(structure[:, :3])
    return (found.hashes % np.uint64(BUCKETS)).astype(np.int64), found.first, structure


def interactions(x: np.ndarray, squares: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sum over all pairs of features of x_i x_j <v_i, v_j>, without visiting pairs."""
    return 0.5 * ((x @ vectors) ** 2 - squares @ vectors**2).sum(axis=1)


def learn(x: np.ndarray, label: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit bias, weights and vectors by Adam on the logistic loss; labels weigh as often as they occur."""
    random = np.random.default_rng(3)
    values = [np.zeros(1), np.zeros(x.shape[1]), random.normal(0, 0.1, (x.shape[1], FACTORS))]
    first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(EPOCHS):
        for at in np.array_split(random.permutation(len(x)), max(1, len(x) // 256)):
            bias, weight, vector = values
            a = x[at]
            b, summed = a**2, a @ vector
            out = bias + a @ weight + 0.5 * (summed**2 - b @ vector**2).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - label[at]) / len(at)
            slopes = [error.sum(keepdims=True), a.T @ error + DECAY * weight,
                      a.T @ (error[:, None] * summed) - (b.T @ error)[:, None] * vector + DECAY * vector]
            step += 1
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                values[k] = values[k] - STEP * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return float(values[0][0]), values[1], values[2]


def _word_shares(buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
    count = np.diff(first)
    row = np.repeat(np.arange(len(count)), count)
    found = np.bincount(row * BUCKETS + buckets, minlength=len(count) * BUCKETS).reshape(len(count), BUCKETS)
    return found / np.maximum(count, 1)[:, None]


def scorer(labelled: DataFrame) -> Callable[[str], Column]:
    """A function of a text column that gives the probability that each whole text is good.

    ``labelled`` (text, quality 0 or 1) is a bounded sample whose features the driver
    learns from. Null texts count as empty; an empty text gets the score of its
    structure alone. Without labels every score is 0.5.
    """
    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, starts in runs(batch.column("text")):
                buckets, first, structure = features(data, starts)
                part = np.c_[_word_shares(buckets, first), structure].astype(np.float32)
                of, place = np.nonzero(part)
                bounds = np.searchsorted(of, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("quality").slice(row, len(part)), pa.ListArray.from_arrays(bounds, place.astype(np.int16)),
                     pa.ListArray.from_arrays(bounds, part[of, place])], names=["quality", "places", "values"])

    sample = (labelled.where("quality IN (0, 1)").select(F.col("quality").cast("int"), "text")
              .mapInArrow(lambda batches: released(featured(batches)), "quality int, places array<short>, values array<float>").toArrow())
    if sample.num_rows:
        # Most features of a text are zero: only the others travel, and the whole table exists once.
        x, row, label = np.zeros((sample.num_rows, BUCKETS + 8), np.float32), 0, sample["quality"].to_numpy()
        for batch in sample.to_batches():
            places, values = batch.column("places"), batch.column("values")
            of = np.repeat(np.arange(row, row + len(batch)), places.value_lengths().to_numpy())
            x[of, places.flatten().to_numpy()] = values.flatten().to_numpy()
            row += len(batch)
        learned = learn(x, label)
    else:
        learned = 0.0, np.zeros(BUCKETS + 8), np.zeros((BUCKETS + 8, FACTORS))

    def score(text: pa.Array) -> pa.Array:
        bias, weight, vector = learned
        scores = [np.zeros(0)]
        for _, data, starts in runs(text):
            buckets, first, structure = features(data, starts)
            x = np.c_[_word_shares(buckets, first), structure]
            out = bias + x @ weight + interactions(x, x**2, vector)
            scores.append(1 / (1 + np.exp(-np.clip(out, -30, 30))))
        pa.default_memory_pool().release_unused()
        return pa.array(np.concatenate(scores))

    return F.arrow_udf(score, "double")


def _labelled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of a bounded sample of the labels outside the held-out third."""
    chosen = labelled_sample(labels.where(fold("doc_id", 3) != 1), "doc_id", "quality", TEXTS_PER_LABEL)
    return documents.select("doc_id", "text").join(small(chosen), "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents; ``held_out`` marks the third whose labels are never learned."""
    documents = table(spark, data_dir, "documents")
    score = scorer(_labelled(documents, table(spark, data_dir, "labels")))
    return documents.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def good_documents(docs: DataFrame, documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, as learned from labelled ``documents``."""
    return docs.where(scorer(_labelled(documents, labels))("text") >= least)
