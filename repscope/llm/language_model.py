"""Scoring texts with an interpolated modified Kneser-Ney bigram model.

Counting: tasks count the words of their texts; Spark brings the counts of each hash range
together, and each range is written as sorted arrays to the shared checkpoint folder.
A word's place in them is its number. Texts are then read again to count pairs, whose key
is both words' numbers, scrambled so that pairs of a frequent word spread over all ranges.

Scoring: workers map the arrays into memory, so the model's size is not theirs,
and look up the sorted keys of many words at once. The probability of a word after
another is its discounted share of the pairs that begin with the other word, plus
the discounted mass times the word's own probability; that one counts how many
different words come before it, discounted in the same way against a uniform
distribution over all words and one unknown.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repscope.llm.sampling import fold, stored, table
from repscope.llm.text import Words, hashed, mixed, runs, unmixed, words
from repscope.session import work_path


def _mark(name: bytes) -> np.uint64:
    """Hash of a name with spaces, which no word has."""
    return hashed(np.frombuffer(name, np.uint8), np.array([0, len(name)]), np.array([0]), np.array([len(name)])).hashes[0]


#: The end of a text, counted as a word.
END = _mark(b"end of text")
_HIGH, _LOW = np.uint64(32), np.uint64(2**32 - 1)
#: Words whose counts a task sums before it passes them on.
HELD_TOKENS = 1_500_000
_BLOCK = "kind int, part int, keys binary, counts binary"
#: Of each word: its count, how many words precede it, and how many of its pairs occur once, twice and more often.
_FIGURES = 5


def _with_ends(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words, each text closed by the end, and the text each belongs to."""
    sizes = np.diff(found.first) + 1
    row = np.repeat(np.arange(len(sizes)), sizes)
    out = np.full(len(row), END, np.uint64)
    out[np.arange(len(found.hashes)) + np.repeat(np.arange(len(sizes)), sizes - 1)] = found.hashes
    return out, row


def _pairs(numbers: np.ndarray, row: np.ndarray, start: int) -> np.ndarray:
    """Key of each word with the one before it, or with the number of the start of a text."""
    before = np.r_[np.uint64(start), numbers[:-1]][:len(numbers)]
    before[np.flatnonzero(np.r_[True, row[1:] != row[:-1]][:len(row)])] = start
    return mixed(before << _HIGH | numbers)


def _slim(numbers: np.ndarray) -> bytes:
    """Numbers in as few bytes each as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def _wide(data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``_slim`` wrote."""
    return np.frombuffer(data, f"u{max(len(data) // max(n, 1), 1)}").astype(np.int64)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their rows of counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first, axis=0) if len(first) else counts[:0]


def _word_parts(parts: int) -> int:
    """Hash ranges of the words, which are fewer than pairs; every range of pairs adds to all of them."""
    return parts // 3 + 1


def _ranges(keys: np.ndarray, parts: int) -> list[tuple[int, slice]]:
    """Where each range of keys lies in sorted ones."""
    of = (keys >> _HIGH) * np.uint64(parts) >> _HIGH
    at = np.searchsorted(of, np.arange(parts + 1, dtype=np.uint64)).tolist()
    return [(part, slice(a, b)) for part, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)) if a < b]


def _cut(kind: int, parts: int, keys: np.ndarray, counts: np.ndarray) -> list[tuple]:
    """Sorted keys and counts as one row for each range of keys."""
    return [(kind, part, keys[at].tobytes(), _slim(counts[at])) for part, at in _ranges(keys, parts)]


def _cut_figures(kind: int, firsts: np.ndarray, numbers: np.ndarray, figures: np.ndarray) -> list[tuple]:
    """Figures of words in order of their numbers as one row for each range of words, with places in that range."""
    at = np.searchsorted(numbers, firsts).tolist()
    return [(kind, part, _slim(numbers[a:b] - firsts[part]), b"".join(map(_sized, figures[a:b].T)))
            for part, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)) if a < b]


def _sized(numbers: np.ndarray) -> bytes:
    data = _slim(numbers)
    return len(data).to_bytes(8) + len(numbers).to_bytes(8) + data


def _columns(data: bytes) -> list[np.ndarray]:
    """The columns that ``_sized`` wrote one after another."""
    at, out = 0, []
    while at < len(data):
        size, n = int.from_bytes(data[at:at + 8]), int.from_bytes(data[at + 8:at + 16])
        out.append(_wide(data[at + 16:at + 16 + size], n))
        at += 16 + size
    return out


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds, parts, keys, counts = zip(*rows, strict=True) if rows else ((), (), (), ())
    return pa.RecordBatch.from_arrays([pa.array(kinds, pa.int32()), pa.array(parts, pa.int32()), pa.array(keys, pa.binary()),
                                       pa.array(counts, pa.binary())], names=["kind", "part", "keys", "counts"])


def _counting(parts: int, keys_of: Callable[[np.ndarray, np.ndarray], np.ndarray]):
    """Counts the keys that ``keys_of`` makes of words and their texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for _, data, starts in runs(batch.column("text")):
                held.append(keys_of(*_with_ends(words(data, starts))))
                if sum(map(len, held)) > HELD_TOKENS:
                    yield _batch(_cut(0, parts, *np.unique(np.concatenate(held), return_counts=True)))
                    held.clear()
        if held:
            yield _batch(_cut(0, parts, *np.unique(np.concatenate(held), return_counts=True)))
    return count


def _joined(blocks: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and their summed counts."""
    keys = np.frombuffer(b"".join(blocks["keys"]), np.uint64)
    counts = [_wide(data, len(own) // 8) for own, data in zip(blocks["keys"], blocks["counts"], strict=True)]
    return _summed(keys, np.concatenate(counts))


def _write(folder: str, name: str, array: np.ndarray) -> None:
    """Write under a name of its own, then rename: a repeated task replaces the whole file."""
    own = os.path.join(folder, f".{name}-{os.getpid()}-{os.urandom(4).hex()}")
    with open(own, "wb") as file:
        array.tofile(file)
    os.replace(own, os.path.join(folder, name))


def _local(path: str) -> str:
    """The mounted path of a shared folder."""
    found = urlparse(path)
    if found.scheme not in ("", "file"):
        raise ValueError(f"workers map the model into memory: {path} must be a mounted folder (file:)")
    return unquote(found.path)


def _counts(numbers: np.ndarray) -> np.ndarray:
    """Half as large while all fit into 32 bits."""
    return numbers.astype(np.uint32 if numbers.max(initial=0) < 2**32 else np.uint64)


def _levels(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in range(1, 5)]


def _discounts(n: list[int]) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    out = [0.0] + [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else k * 0.5 for k in (1, 2, 3)]
    return np.array([min(max(d, 0.05 * (k > 0)), k) for k, d in enumerate(out)])


def learn(documents: DataFrame, folder: str | None = None, parts: int | None = None) -> dict:
    """Count the texts of ``documents`` and write the model; returns what scoring needs.

    ``folder`` is a new shared folder that all executors have mounted, by default one
    under the session's checkpoint folder. ``parts`` is the number of hash ranges, by
    default twice that of shuffle partitions; a task holds one range.
    """
    spark = documents.sparkSession
    folder = _local(folder or work_path(spark, "language-model"))
    parts = parts or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    os.makedirs(folder)
    texts, ranges = documents.select("text"), _word_parts(parts)

    def vocabulary(blocks: pd.DataFrame) -> pd.DataFrame:
        """Write one range of words."""
        keys, counts = _joined(blocks)
        part = int(blocks.part.iloc[0])
        _write(folder, f"words-{part}", keys)
        _write(folder, f"word-counts-{part}", _counts(counts))
        return pd.DataFrame([[part, len(keys), int(counts.sum())]])

    counted = texts.mapInArrow(_counting(ranges, lambda tokens, row: tokens), _BLOCK).groupBy("part")
    sizes, tokens = np.zeros(ranges, np.int64), 0
    for part, size, n in stored(counted.applyInPandas(vocabulary, "part int, size long, n long"), "vocabulary").collect():
        sizes[part] = size
        tokens += n
    # The start of a text is a range of its own, with the number after all words.
    firsts = np.r_[0, np.cumsum(sizes), sizes.sum() + 1]
    if firsts[-1] >= 2**32:
        raise ValueError(f"{firsts[-1]} different words: pairs have room for 2**32")

    def numbered(tokens: np.ndarray, row: np.ndarray) -> np.ndarray:
        return _pairs(_vocabulary(folder, ranges).find(tokens, firsts)[0], row, int(firsts[-2]))

    def pairs(blocks: pd.DataFrame) -> pd.DataFrame:
        """Write one range of pairs; returns both words' figures of each."""
        part = int(blocks.part.iloc[0])
        keys, counts = _joined(blocks)
        _write(folder, f"pairs-{part}", keys)
        _write(folder, f"pair-counts-{part}", _counts(counts))
        both = unmixed(keys)
        context = _summed((both >> _HIGH).astype(np.int64), np.c_[counts == 1, counts == 2, counts > 2].astype(np.int64))
        word = _summed((both & _LOW).astype(np.int64), np.ones((len(keys), 1), np.int64))
        rows = [*_cut_figures(1, firsts, *word), *_cut_figures(2, firsts, *context)]
        rows.append((3, 0, b"", np.array(_levels(counts), np.int64).tobytes()))
        return pd.DataFrame(rows, columns=["kind", "part", "keys", "counts"])

    counted = texts.mapInArrow(_counting(parts, numbered), _BLOCK).groupBy("part")
    merged = stored(counted.applyInPandas(pairs, _BLOCK), "word-figures")

    def figures(blocks: pd.DataFrame) -> pd.DataFrame:
        """Write the figures of one range of words."""
        part = int(blocks.part.iloc[0])
        out = np.zeros((firsts[part + 1] - firsts[part], _FIGURES), np.int64)
        if part < ranges:
            path = os.path.join(folder, f"word-counts-{part}")
            out[:, 0] = np.fromfile(path, f"u{os.path.getsize(path) // len(out)}")
        for kind, places, data in zip(blocks.kind, blocks["keys"], blocks["counts"], strict=True):
            columns = np.stack(_columns(data), axis=1)
            out[_wide(places, len(columns)), kind:kind + columns.shape[1]] += columns
        _write(folder, f"word-figures-{part}", _counts(out))
        return pd.DataFrame([[int(out[:, 1].sum()), *_levels(out[:, 1])]])

    sums = (merged.where("kind < 3").groupBy("part").applyInPandas(figures, "pairs long, n1 long, n2 long, n3 long, n4 long")
            .groupBy().sum().first())
    total, v = [int(x or 0) for x in sums], int(firsts[-2])
    levels = sum((np.frombuffer(r.counts, np.int64) for r in merged.where("kind = 3").select("counts").toLocalIterator()),
                 np.zeros(4, np.int64))
    return {"folder": folder, "parts": parts, "firsts": firsts, "words": v, "tokens": tokens, "pairs": max(total[0], 1),
            "word_discounts": _discounts(total[1:]), "pair_discounts": _discounts(levels.tolist()),
            "word_mass": float(_discounts(total[1:])[1:] @ [total[1], total[2], v - total[1] - total[2]])}


class _Arrays:
    """Sorted keys with values, in one mapped file for each range of keys."""

    def __init__(self, folder: str, keys: str, values: str, width: int, parts: int):
        self.names, self.width, self.parts, self.open = (folder, keys, values), width, parts, {}

    def _part(self, part: int) -> tuple[np.ndarray, np.ndarray]:
        if part not in self.open:
            folder, *names = self.names
            paths = [os.path.join(folder, f"{name}-{part}") for name in names]
            if os.path.exists(paths[0]):
                keys = np.memmap(paths[0], np.uint64, "r")
                size = os.path.getsize(paths[1]) // len(keys) // self.width
                self.open[part] = keys, np.memmap(paths[1], f"u{size}", "r")
            else:
                self.open[part] = np.zeros(0, np.uint64), np.zeros(0)
        return self.open[part]

    def find(self, keys: np.ndarray, firsts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Each key's number, if ranges start at ``firsts``, and its values; absent keys have the last number and zeros."""
        unique, where = np.unique(keys, return_inverse=True)
        out = np.zeros((len(unique), self.width))
        numbers = np.full(len(unique), 0 if firsts is None else firsts[-1], np.uint64)
        for part, at in _ranges(unique, self.parts):
            stored, values = self._part(part)
            if len(stored):
                place = np.minimum(np.searchsorted(stored, unique[at]), len(stored) - 1)
                hit = np.flatnonzero(stored[place] == unique[at])
                out[at.start + hit] = values.reshape(-1, self.width)[place[hit]]
                if firsts is not None:
                    numbers[at.start + hit] = firsts[part] + place[hit]
        return numbers[where], out[where]


@lru_cache(1)
def _vocabulary(folder: str, ranges: int) -> _Arrays:
    """All words, mapped once in each process."""
    return _Arrays(folder, "words", "word-counts", 1, ranges)


def score(documents: DataFrame, model: dict) -> DataFrame:
    """Score whole texts; null texts are empty, which is the end alone.

    Returns for each row doc_id, n_tokens, n_known (words that the model has counted),
    train_tokens, base_score (a count of single words with 0.5 added) and score, both
    log10 probabilities of the text. With an empty model all words are equally unlikely.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = model["firsts"]
        known = _Arrays(model["folder"], "words", "word-figures", _FIGURES, len(firsts) - 2)
        seen = _Arrays(model["folder"], "pairs", "pair-counts", 1, model["parts"])
        uniform, single, double = 1 / (model["words"] + 1), model["word_discounts"], model["pair_discounts"]
        start, path = np.zeros((1, _FIGURES)), os.path.join(model["folder"], f"word-figures-{len(firsts) - 2}")
        if os.path.exists(path):
            start[0] = np.fromfile(path, f"u{os.path.getsize(path) // _FIGURES}")
            # As many texts begin as end.
            start[0, 0] = known.find(np.array([END]))[1][0, 0]
        for batch in batches:
            out = [np.zeros((0, 4))]
            for _, data, starts in runs(batch.column("text")):
                tokens, row = _with_ends(words(data, starts))
                numbers, figures = known.find(tokens, firsts)
                pairs = seen.find(_pairs(numbers, row, int(firsts[-2])))[1][:, 0]
                before = np.r_[start, figures[:-1]]
                before[np.r_[True, row[1:] != row[:-1]]] = start[0]
                count, after = figures[:, 0], figures[:, 1]
                own = (after - single[np.minimum(after, 3).astype(int)] + model["word_mass"] * uniform) / model["pairs"]
                own = own if model["tokens"] else np.full(len(tokens), uniform)
                # A word is followed as often as it occurs; an end never is a context.
                rest = before[:, 2:] @ double[1:]
                total = np.maximum(before[:, 0], 1)
                pairs = np.where(count > 0, pairs, 0)
                chance = np.where(before[:, 0] > 0, (pairs - double[np.minimum(pairs, 3).astype(int)] + rest * own) / total, own)
                base = np.log10((count + 0.5) / (model["tokens"] + 0.5 * (model["words"] + 1)))
                first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
                out.append(np.add.reduceat(np.c_[np.ones(len(row)), count > 0, base, np.log10(chance)], first, axis=0))
            n, hits, base, chance = np.concatenate(out).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n.astype(np.int64)), pa.array(hits.astype(np.int64)),
                 pa.array(np.full(len(n), model["tokens"], np.int64)), pa.array(base), pa.array(chance)],
                names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scored, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of four fifths of them; ``held_out`` marks the others."""
    documents = table(spark, data_dir, "documents")
    found = score(documents, learn(documents.where(fold("doc_id", 5) != 1)))
    return found.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")
