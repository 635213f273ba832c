"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to two bytes long, learned from a
bounded sample of labelled texts and then frozen. A byte is coded in the longest
context that has seen it; each longer context first codes an escape, with the
share of its distinct followers among its followers (method C), and bytes that
the longer context could have coded are excluded from the shorter one. So the
probabilities in every context add up to 1, and a text's code length is exact.
Since the counts are frozen, all of them fit one table of bits per context, byte
and language, and a whole text is scored by one lookup a byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repscope.llm.sampling import fold, labelled_sample, small, table
from repscope.llm.text import LOWER, runs

#: Labelled texts of each language that the model learns from.
TEXTS_PER_LANGUAGE = 1500


def _trigrams(data: np.ndarray, starts: np.ndarray, symbol: np.ndarray, size: int) -> np.ndarray:
    """Code of each byte with the two before it; a text begins after two spaces."""
    s = symbol[data]
    one, two = np.r_[s[:1], s[:-1]], np.r_[s[:2], s[:-2]][:len(s)]
    space, begin = symbol[32], starts[:-1][starts[:-1] < starts[1:]]
    one[begin] = two[begin] = space
    second = begin + 1
    two[second[second < len(s)]] = space
    return (two * size + one) * size + s


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of byte trigrams for each language."""
    plain = np.arange(256, dtype=np.int64)
    for batch in batches:
        for lang in batch.column("lang").unique().to_pylist():
            of = batch.filter(pc.equal(batch.column("lang"), lang))
            for _, data, starts in runs(of.column("text"), 1 << 22):
                codes, counts = np.unique(_trigrams(LOWER[data], starts, plain, 256), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes),
                                                  pa.array(counts)], names=["lang", "code", "n"])


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of every byte in every two-byte context, from trigram counts [a, b, byte]."""
    size = counts.shape[-1]
    shorter = np.full(size, 1 / size)
    for seen in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        total, kinds = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
        lower = np.where(seen > 0, 0, shorter)
        left = lower.sum(-1, keepdims=True)
        escapes = np.where(left > 0, kinds, 0)  # nothing to escape to if all bytes are seen
        coded = (seen + lower / np.where(left > 0, left, 1) * escapes) / np.maximum(total + escapes, 1)
        shorter = np.where(total > 0, coded, shorter).astype(np.float32)
    return -np.log2(shorter)


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, the symbol of each byte and the table [context and byte, language] of bits.

    ``labelled`` has lang and text. The counts that come to the driver are bounded by
    the number of byte trigrams, not by the texts.
    """
    rows = (labelled.select("lang", "text").mapInArrow(_counted, "lang string, code long, n long")
            .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())
    languages, codes = sorted(rows.lang.unique()), rows.code.to_numpy(np.int64)
    seen = np.unique(np.r_[32, codes & 255])
    symbol = np.full(256, len(seen), np.int64)  # the last symbol stands for all bytes never seen
    symbol[seen] = np.arange(len(seen))
    size = len(seen) + 1
    bits = np.empty((size**3, max(1, len(languages))), np.float32)
    for k, lang in enumerate(languages):
        own = (rows.lang == lang).to_numpy()
        at = (symbol[codes[own] >> 16] * size + symbol[codes[own] >> 8 & 255]) * size + symbol[codes[own] & 255]
        counts = np.bincount(at, rows.n.to_numpy()[own], size**3).astype(np.float32)
        bits[:, k] = code_lengths(counts.reshape(size, size, size)).ravel()
    return languages, symbol, bits


def identify(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language of each whole text: doc_id, lang_pred, score.

    ``labelled`` (lang, text) teaches the languages. The score is the language's
    posterior probability when all are equally likely before. Texts that are null or
    have no letter get ``und`` and 0, as do all texts if nothing is labelled. Equal
    code lengths go to the language first in order. Each row is judged for itself.
    """
    languages, symbol, bits = learn(labelled)
    model = documents.sparkSession.sparkContext.broadcast((symbol, bits))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol, bits = model.value
        size = round(len(bits) ** (1 / 3))
        for batch in batches:
            best, sure = [], []
            for _, data, starts in runs(batch.column("text")):
                lengths = np.zeros((len(starts) - 1, bits.shape[1]))
                full = np.flatnonzero(starts[:-1] < starts[1:])
                if len(full):
                    each = bits[_trigrams(LOWER[data], starts, symbol, size)]
                    lengths[full] = np.add.reduceat(each, starts[full], axis=0, dtype=np.float64)
                best.append(lengths.argmin(axis=1))
                sure.append(1 / np.exp2(np.minimum(lengths.min(axis=1, keepdims=True) - lengths, 0)).sum(axis=1))
            names = [languages[k] for k in np.concatenate(best)] if best else []
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()),
                 pa.array(np.concatenate(sure) if sure else [], pa.float64()), batch.column("letters")],
                names=["doc_id", "lang_pred", "score", "letters"])

    rows = documents.select(F.col("doc_id").cast("long"), "text",
                            F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if not languages:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(score, "doc_id long, lang_pred string, score double, letters boolean").select(
        "doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter of documents that the model never learns from.
    """
    documents = table(spark, data_dir, "documents")
    chosen = labelled_sample(documents.where(fold("doc_id", 4) != 2), "doc_id", "lang", TEXTS_PER_LANGUAGE)
    labelled = documents.select("doc_id", "text").join(small(chosen), "doc_id")
    found = identify(documents, labelled)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
