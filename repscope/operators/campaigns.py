"""Campaigns: near-identical comments that several authors posted.

Comments with equal texts count as one text. Two texts are near-copies if enough of their
pieces (runs of characters) are shared; groups are what near-copies connect. They are found
in two steps that together miss none:

* Texts with the same smallest hashes of pieces are compared with the first of them. This
  connects most members of a large group at a cost that grows with its size only.
* All other texts of similar size are compared by their marks, in blocks of bounded size. A
  mark has a bit for each remainder of a piece's hash, turned by every piece that has it. So two
  marks differ in no more bits than the texts do in pieces, and what differs in more is
  no near-copy. The few pairs left are compared piece by piece.

The second step's time grows with the square of the number of texts, at about a nanosecond
for 64 bits of a pair; what it keeps and moves grows with their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repscope.llm.sampling import small, stored
from repscope.operators.components import connected
from repscope.session import materialized

#: Pairs of hash functions of the first step.
HASHES = 4
#: Texts of a block of the second step, at most.
BLOCK = 300_000


def plain_text(text: Column) -> Column:
    """Lower-cased, with single spaces and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)[\s\p{Z}]+", " "))


def _pieces(size: int) -> Column:
    """Hashes of the distinct runs of ``size`` characters of ``text``."""
    letters = ", ".join(f"letters[i + {k}]" for k in range(size))
    return F.expr(f"""transform(array(split(text, '')), letters ->
        array_distinct(transform(sequence(0, char_length(text) - {size}), i -> xxhash64({letters}))))[0]""")


def _close(pairs: DataFrame, texts: DataFrame, share: float) -> DataFrame:
    """The ``pairs`` (a, b) of texts that share enough pieces."""
    pairs = stored(pairs, "pairs")
    wanted = stored(texts.join(small(pairs.select(F.explode(F.array("a", "b")).alias("text_id")).distinct()), "text_id", "left_semi"), "paired")
    side = lambda name: wanted.select(F.col("text_id").alias(name), F.col("pieces").alias(f"{name}_pieces"))
    shared = F.size(F.array_intersect("a_pieces", "b_pieces"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(shared >= share * (F.size("a_pieces") + F.size("b_pieces") - shared)).select("a", "b"))


def _grouped(texts: DataFrame, links: DataFrame) -> DataFrame:
    """All texts' ids with their component, at first their own."""
    return texts.select("text_id").join(connected(links).withColumnRenamed("id", "text_id"), "text_id", "left") \
        .select("text_id", F.coalesce("component", "text_id").alias("component"))


def _level(sizes: np.ndarray) -> np.ndarray:
    """Texts of a level have marks of ``256 << level`` bits, at least four for each piece."""
    return np.maximum(np.log2(np.maximum(sizes, 1)).astype(np.int64) - 5, 0)


def _marks(texts: DataFrame, share: float) -> DataFrame:
    """Each text's marks at its own level and at those of larger texts that may be near-copies."""
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("pieces")).to_numpy()
            pieces, row = batch.column("pieces").flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(sizes)), sizes)
            lowest, highest = _level(sizes), _level(sizes / share)
            for level in np.unique(np.r_[lowest, highest]).tolist():
                chosen, words = (lowest <= level) & (level <= highest), 4 << level
                used = chosen[row]
                bits, place = pieces[used] & np.uint64(64 * words - 1), (np.cumsum(chosen) - 1)[row[used]]
                marks = np.zeros((chosen.sum(), words), np.uint64)
                np.bitwise_xor.at(marks.reshape(-1), place * words + (bits >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bits & np.uint64(63)))
                rows = pa.array(np.flatnonzero(chosen))
                yield pa.RecordBatch.from_pydict({
                    "text_id": batch.column("text_id").take(rows), "component": batch.column("component").take(rows),
                    "size": pa.array(sizes[chosen].astype(np.int64)), "level": np.full(len(rows), level, np.int32),
                    "own": pa.array(lowest[chosen] == level), "marks": pa.array([m.tobytes() for m in marks], pa.binary())})

    return texts.select("text_id", "component", "pieces").mapInArrow(
        marked, "text_id long, component long, size long, level int, own boolean, marks binary")


def _alike(marked: DataFrame, blocks: int, share: float) -> DataFrame:
    """Pairs (a, b) from different components that may be near-copies by their sizes and marks."""
    most = (1 - share) / (1 + share)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows, found = rows.sort_values("size", kind="stable"), []
        sides = []
        for _, side in rows.groupby("block"):
            marks = np.frombuffer(b"".join(side.marks), np.uint64).reshape(len(side), -1).T.copy()
            half = len(marks) // 2
            sides.append((*(side[c].to_numpy() for c in ("text_id", "component", "size", "own")), marks, marks[:half] ^ marks[half:]))
        if rows["i"].iloc[0] != rows["j"].iloc[0] and len(sides) < 2:
            return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
        for k, (ids, labels, sizes, own, marks, folded) in enumerate(sides):
            other = sides[len(sides) - 1 - k]
            first = np.searchsorted(other[2], share * sizes)
            # Of two texts the larger one looks for the other; among equals, the one that comes later.
            last = np.arange(len(ids)) if len(sides) == 1 else np.searchsorted(other[2], sizes, "right" if k else "left")
            for n in np.flatnonzero(own & (first < last)).tolist():
                near = slice(first[n], last[n])
                bound = most * (other[2][near] + sizes[n]) + 1e-6
                differ = np.zeros(last[n] - first[n], np.uint16)
                for word, its in zip(folded[:, n], other[5], strict=True):
                    differ += np.bitwise_count(its[near] ^ word)
                left = np.flatnonzero(differ <= bound)
                left = left[other[1][near][left] != labels[n]]
                if len(left):
                    exact = np.bitwise_count(other[4][:, near][:, left] ^ marks[:, n, None]).sum(axis=0, dtype=np.int64)
                    left = left[exact <= bound[left]]
                    found.append(np.c_[np.full(len(left), ids[n]), other[0][near][left]])
        return pd.DataFrame(np.concatenate([np.zeros((0, 2), np.int64), *found]), columns=["a", "b"])

    met = (marked.withColumn("block", F.pmod(F.xxhash64("text_id"), F.lit(blocks)))
           .withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
           .withColumn("i", F.least("block", "with")).withColumn("j", F.greatest("block", "with")).drop("with"))
    return met.repartition(2 * blocks * (blocks + 1), "level", "i", "j").groupBy("level", "i", "j").applyInPandas(compare, "a long, b long")


def near_copies(texts: DataFrame, share: float = 0.5) -> DataFrame:
    """Links between near-copies that connect each group of them. ``texts`` has text_id (a number) and pieces."""
    firsts = []
    for k in range(HASHES):
        smallest = [F.array_min(F.transform("pieces", lambda p, n=n: F.xxhash64(p, F.lit(n)))) for n in (2 * k, 2 * k + 1)]
        least = texts.select("text_id", F.struct(*smallest).alias("least"))
        first = least.groupBy("least").agg(F.min("text_id").alias("b"))
        firsts.append(least.join(first, "least").where("text_id <> b").select(F.col("text_id").alias("a"), "b"))
    early = stored(_close(reduce(DataFrame.union, firsts).distinct(), texts, share), "links")

    # Enough blocks to keep all cores busy, and more only where these would be too large.
    blocks = max(int((6 * texts.sparkSession.sparkContext.defaultParallelism) ** 0.5), texts.count() // BLOCK + 1)
    marked = _marks(texts.join(_grouped(texts, early), "text_id"), share)
    return early.union(_close(_alike(marked, blocks, share), texts, share))


def comment_campaigns(comments: DataFrame, share: float = 0.5, size: int = 8, shortest: int = 20, authors: int = 3) -> DataFrame:
    """Comments in groups of near-copies by at least ``authors`` different authors.

    ``comments`` has comment_id, video_id, text and author. Texts under ``shortest`` characters, and
    null ones, are left out; pieces have ``size`` characters. Returns comment_id, campaign_id (the
    group's smallest comment_id), video_id, and the group's numbers of comments and authors.
    """
    plain = comments.select("comment_id", "video_id", "author", plain_text(F.col("text")).alias("text")).where(F.char_length("text") >= shortest)
    plain = materialized(plain.withColumn("digest", F.unhex(F.sha2("text", 256))))
    texts = materialized(plain.groupBy("digest").agg(F.any_value("text").alias("text"))
                         .select("digest", F.monotonically_increasing_id().alias("text_id"), _pieces(size).alias("pieces")))
    groups = texts.select("digest", "text_id").join(_grouped(texts, near_copies(texts, share)), "text_id")
    found = materialized(plain.drop("text").join(groups.select("digest", "component"), "digest"))
    large = found.groupBy("component").agg(F.min("comment_id").alias("campaign_id"), F.count(F.lit(1)).alias("comments"),
                                           F.countDistinct("author").alias("authors")).where(F.col("authors") >= authors)
    return found.join(large, "component").select("comment_id", "campaign_id", "video_id", "comments", "authors")
