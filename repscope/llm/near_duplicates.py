"""Near duplicates by MinHash: signatures, bands, exact confirmation, components.

Two texts are linked if their sets of five-word shingles have a Jaccard
similarity of at least 0.75. A document's class is everything that links reach.

1. One pass reads each whole text and keeps 200 minima of universal hashes, as
   40 bands of 5, with one byte of each minimum for estimates. A linked pair
   shares no band with a probability below 3 in 100,000 at exactly 0.75, and
   far below that above it. Texts with equal sets continue as one.
2. Texts of a band are compared with the band's smallest id, so a group of n
   texts gives n pairs. Those confirmed on full sets are joined to components.
3. Bands that still hold several components are compared across them, in blocks
   of bounded size. So every pair that shares a band is either in one component
   or has been compared, however large its group is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repscope.llm.components import components
from repscope.llm.sampling import small, stored, table
from repscope.llm.text import mixed, released, runs, shingles, words

BANDS, ROWS = 40, 5
#: Pairs whose estimated similarity is this far below the wanted one are not confirmed: five deviations.
MARGIN = 0.15
#: Texts compared with each other in one block.
BLOCK = 500

_SKETCH = "id long, n_shingles long, set_a long, set_b long, bands array<long>, bytes binary"


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(7)
    factor = (random.integers(0, 2**31, (BANDS * ROWS, 1)) * 2 + 1).astype(np.uint32)
    shift = random.integers(0, 2**32, (BANDS * ROWS, 1)).astype(np.uint32)
    for batch in batches:
        sizes, sets, minima = [], [], []
        for _, data, starts in runs(batch.column("text")):
            for found in shingles(words(data, starts)):
                sizes.append(len(found))
                sets.append((found.sum(dtype=np.uint64), mixed(found + np.uint64(1)).sum(dtype=np.uint64)))
                least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
                short = found.astype(np.uint32)
                for k in range(0, len(short), 512):
                    np.minimum(least, (short[k:k + 512] * factor + shift).min(axis=1), out=least)
                minima.append(least)
        minima = np.array(minima, np.uint32).reshape(-1, BANDS, ROWS)
        keys = np.zeros(minima.shape[:2], np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
        for k in range(ROWS):
            keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + minima[:, :, k])
        sets = np.array(sets, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array(sizes, pa.int64()), pa.array(sets[:, 0]), pa.array(sets[:, 1]),
            pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * BANDS, keys.view(np.int64).ravel()),
            pa.array([x.astype(np.uint8).tobytes() for x in minima], pa.binary()),
        ], names=["id", "n_shingles", "set_a", "set_b", "bands", "bytes"])


def _estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity from the share of equal bytes, of which one in 256 is equal by chance."""
    return ((a == b).mean(axis=-1) - 1 / 256) / (1 - 1 / 256)


def _alike(least: float):
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (a, b))
        return pd.Series(_estimate(a, b) >= least - MARGIN)
    return F.pandas_udf(alike, "boolean")


def _confirmed(docs: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets are at least ``least`` similar."""
    percent = round(100 * least)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [[s for _, data, starts in runs(batch.column(c)) for s in shingles(words(data, starts))]
                    for c in ("text_a", "text_b")]
            both = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets, strict=True)]
            linked = [100 * n >= percent * (len(x) + len(y) - n) for n, x, y in zip(both, *sets, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = docs.join(small(ids), "id", "left_semi")
    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(lambda batches: released(keep(batches)), "a long, b long"))


def _across(bands: DataFrame, sketches: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """Confirmed links (a, b) between texts that share a band but lie in different components.

    Texts of a band meet in blocks of bounded size, with their full texts. A block gives
    at most one link for each text, since what has become connected is not compared again;
    texts like most others come first, so a group around a common origin connects at once.
    """
    opened = stored(bands.groupBy("band").agg(F.count("*").alias("n"), F.min("component").alias("x"),
                                              F.max("component").alias("y"))
                    .where("x <> y").select("band", F.ceil(F.col("n") / BLOCK).alias("blocks")), "open-bands")
    parts = opened.agg(F.sum(F.col("blocks") * F.col("blocks"))).first()[0] or 0
    members = stored(bands.join(small(opened), "band"), "open-members")
    texts = stored(docs.join(small(members.select("id").distinct()), "id", "left_semi").join(
        sketches.select("id", "bytes"), "id"), "open-texts")
    met = (members.withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("band", "id", "component", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
           .join(texts, "id").withColumn("part", F.pmod(F.xxhash64("band", "i", "j"), F.lit(parts // 100 + 1))))
    percent = round(100 * least)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out, sets = [], {}

        def shingled(id: int, text: str) -> np.ndarray:
            if id not in sets:
                sets[id] = next(s for _, data, starts in runs(pa.array([text])) for s in shingles(words(data, starts)))
            return sets[id]

        for (_, i, j), block in rows.groupby(["band", "i", "j"]):
            ids, texts, own, label = (block[c].to_numpy() for c in ("id", "text", "own", "component"))
            label, waits = label.copy(), np.ones(len(block), bool)
            marks = np.frombuffer(b"".join(block.bytes), np.uint8).reshape(len(block), -1)
            usual = sum((marks == marks[k]).sum(axis=1) for k in range(0, len(block), len(block) // 32 + 1))
            for k in np.argsort(-usual, kind="stable").tolist():
                waits[k] = False
                apart = np.flatnonzero(waits & (label != label[k]) & ((i == j) | (own != own[k])))
                for m in apart[_estimate(marks[apart], marks[k]) >= least - MARGIN].tolist():
                    if label[m] != label[k]:
                        x, y = shingled(ids[k], texts[k]), shingled(ids[m], texts[m])
                        both = len(np.intersect1d(x, y, assume_unique=True))
                        if 100 * both >= percent * (len(x) + len(y) - both):
                            out.append((ids[k], ids[m]))
                            label[label == label[m]] = label[k]
        return pd.DataFrame(np.array(out, np.int64).reshape(-1, 2), columns=["a", "b"])

    return met.groupBy("part").applyInPandas(compare, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, least: float = 0.75) -> DataFrame:
    """Each document's class of near duplicates.

    ``documents`` has doc_id and text; other columns are ignored. Returns a row for
    each row: doc_id, n_shingles, component_id (the smallest doc_id that links
    reach) and kept (doc_id is component_id). Texts that are null or have no words
    have no shingles and are linked with nothing. Rows that share a
    doc_id count as one document in links. A row without an id is linked with nothing, has no component
    and is kept.
    """
    docs = documents.select(F.col("doc_id").alias("id"), "text")
    sketches = stored(docs.mapInArrow(lambda batches: released(_sketches(batches)), _SKETCH), "sketches")
    # Equal sets: one text, that of the smallest id, stands for all.
    named = sketches.where("n_shingles > 0 AND id IS NOT NULL")
    sets = stored(named.groupBy("n_shingles", "set_a", "set_b").agg(F.min("id").alias("first")), "sets")
    chosen = named.join(small(sets.select(F.col("first").alias("id")).distinct()), "id", "left_semi")
    bands = chosen.select("id", F.explode("bands").alias("band"))
    centres = bands.groupBy("band").agg(F.min("id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    stars = bands.join(centres, "band").where("id <> centre").select("id", "centre").distinct()
    sketched = chosen.select("id", "bytes")
    pairs = (stars.join(sketched, "id")
             .join(sketched.select(F.col("id").alias("centre"), F.col("bytes").alias("its")), "centre")
             .where(_alike(least)("bytes", "its"))
             .groupBy(F.col("id").alias("b")).agg(F.min("centre").alias("a")).select("a", "b"))
    confirmed = _confirmed(docs, stored(pairs, "pairs"), least)
    found = stored(components(confirmed, "a", "b"), "components")
    few = small(found)
    label = F.coalesce("component", "id").alias("component")
    placed = bands.join(few, "id", "left").select("band", "id", label)
    more = stored(_across(placed, sketched, docs, least), "more-links")
    if not more.isEmpty():
        ends = more
        for c in ("a", "b"):
            ends = (ends.join(few.select(F.col("id").alias(c), F.col("component").alias(f"of_{c}")), c, "left")
                    .withColumn(f"of_{c}", F.coalesce(f"of_{c}", c)))
        joined = stored(components(ends, "of_a", "of_b"), "joined-components")
        found = stored(found.select("id", "component").union(more.selectExpr("a", "a")).union(more.selectExpr("b", "b"))
                       .groupBy("id").agg(F.min("component").alias("component"))
                       .join(small(joined).select(F.col("id").alias("component"), F.col("component").alias("whole")),
                             "component", "left")
                       .select("id", F.coalesce("whole", "component").alias("component")), "components")
        few = small(found)
    classes = stored(sets.join(few, sets["first"] == few["id"], "left")
                     .select("n_shingles", "set_a", "set_b", F.coalesce("component", "first").alias("component_id")), "classes")
    return (sketches.join(classes, ["n_shingles", "set_a", "set_b"], "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near duplicates of all documents."""
    return near_duplicates(table(spark, data_dir, "documents"))


def without_near_duplicates(documents: DataFrame, least: float = 0.75) -> DataFrame:
    """The documents, with one row of each class of near duplicates."""
    found = stored(near_duplicates(documents, least).where("kept").groupBy("doc_id").count(), "kept")
    once = documents.join(small(found.where("count = 1")), "doc_id", "left_semi")
    again = documents.join(small(found.where("count > 1")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.union(again).union(documents.where("doc_id IS NULL"))
