"""Best-fit packing of tokenized documents into sequences of fixed length.

Packing needs only how many pieces there are of each length, a table no larger than
the sequence length whatever the corpus. The plan starts a sequence with the
longest piece left and looks up one, two or three lengths that fill the gap exactly;
where there are none, it adds the longest piece that fits and looks again. The
finished pattern is used as often as the counts allow, which uses up one of its
lengths, so a plan has few patterns. Every task numbers its own pieces of each length
as it makes them; with the counts of the tasks before it, the number tells a piece its
place, so packing neither sorts nor moves them.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repscope.llm.sampling import small, stored, table
from repscope.llm.text import released
from repscope.llm.tokens import encoder

#: Documents whose token ids a task holds at once.
ROWS = 1000
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, own long"


def _few_rows(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, without copies."""
    for batch in batches:
        yield from (batch.slice(k, rows) for k in range(0, len(batch), rows))


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end: int = 0, ids: bool = False) -> DataFrame:
    """Cut each document's token ids, closed by ``end``, into pieces of at most ``capacity``.

    ``tokens`` says what the tokenizer must be like. Null texts are empty: they have the end
    alone. With ``ids`` a piece also holds its token ids. ``own`` counts the pieces of the
    same length from the same task, ``part``, from 0.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part_id, made = encoder(model.value), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in _few_rows(batches):
            out, parts = [], []
            for row, found in enumerate(encode(batch.column("text"))):
                own = np.append(found, np.uint32(end)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start:start + capacity]
                    out.append((row, piece, start, len(part), zlib.crc32(part.tobytes()), made[len(part)]))
                    made[len(part)] += 1
                    if ids:
                        parts.append(part)
            out = np.array(out, np.int64).reshape(-1, 6)
            columns = {"doc_id": batch.column("doc_id").take(pa.array(out[:, 0])), "piece": pa.array(out[:, 1].astype(np.int32)),
                       **{name: pa.array(out[:, k]) for k, name in enumerate(("start", "length", "ids_crc32"), 2)},
                       "part": np.full(len(out), part_id, np.int32), "own": pa.array(out[:, 5])}
            if ids:
                every = np.concatenate([np.zeros(0, "<u4"), *parts]).astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(np.r_[0, np.cumsum(out[:, 3])].astype(np.int32), every)
            yield pa.RecordBatch.from_pydict(columns)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: released(cut(batches)), _PIECES + ", ids array<int>" * ids)


def _exact(gap: int, left: np.ndarray) -> list[int]:
    """One, two or three available lengths that add up to ``gap``, or none."""
    if left[gap]:
        return [gap]

    def pair(total: int, left: np.ndarray) -> list[int]:
        a = np.arange(total // 2, 0, -1)
        fits = a[(left[a] > 0) & (left[total - a] > (a == total - a))]
        return [int(total - fits[0]), int(fits[0])] if len(fits) else []

    if found := pair(gap, left):
        return found
    for a in np.flatnonzero(left[:gap - 1])[::-1].tolist():
        left[a] -= 1
        found = pair(gap - a, left)
        left[a] += 1
        if found:
            return [a, *found]
    return []


def plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how many sequences follow each; ``counts[n]`` pieces have length n."""
    counts, capacity, patterns = counts.copy(), len(counts) - 1, []
    while counts.any():
        pattern, left = [], counts.copy()
        gap = capacity
        while gap and (fits := np.flatnonzero(left[:gap + 1])).size:
            added = (_exact(gap, left) if pattern else []) or [int(fits[-1])]
            for length in added:
                left[length] -= 1
            pattern, gap = pattern + added, gap - sum(added)
        uses = Counter(pattern)
        times = min(int(counts[length]) // n for length, n in uses.items())
        for length, n in uses.items():
            counts[length] -= n * times
        patterns.append((pattern, times))
    return patterns


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place pieces in sequences: adds sequence_id and offset, and drops part and own.

    ``pieces`` must read the same again, as a stored table does. They are 1 to ``capacity``
    long, and ``own`` counts those of each length and part from 0. Equal texts are pieces of
    their own.
    """
    counted = stored(pieces.groupBy("length", "part").count(), "lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in counted.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = n
    rows, sequence, used = [], 0, Counter()
    for pattern, times in plan(counts):
        offset = 0
        for length in pattern:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    rows = np.array(sorted(rows), np.int64).reshape(-1, 4)

    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        keys = rows[:, 0] * 2**48 + rows[:, 1]
        row = rows[np.searchsorted(keys, length.to_numpy() * 2**48 + number.to_numpy(), "right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + number.to_numpy() - row[:, 1], "offset": row[:, 3]})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    placed = F.pandas_udf(place, "sequence_id long, offset long")("length", F.col("before") + F.col("own"))
    return pieces.join(small(before), ["length", "part"]).withColumn("place", placed).select(
        *[c for c in pieces.columns if c not in ("part", "own")], "place.sequence_id", "place.offset")


def packed(documents: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048, ids: bool = False) -> DataFrame:
    """Tokenize and pack whole documents; the tokenizer defaults to a file in TOKENIZER_DIR.

    Returns a row for each piece: doc_id, piece, start, length, ids_crc32, sequence_id
    and offset, and with ``ids`` the piece's token ids. Documents without an id or text
    are packed like all others.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(token_pieces(documents, file, capacity, ids=ids), "pieces"), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packed(table(spark, data_dir, "documents"))
