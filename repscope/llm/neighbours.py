"""Approximate nearest neighbours by learned partitions of the vector space.

A bounded sample is linked to its nearest neighbours, and this graph is cut into
equal parts with few links between them. A small linear classifier learns where a
vector's neighbours lie. Every vector is stored in its most probable part; a query
visits parts in order of probability until they hold a given share of all vectors,
and these are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repscope.llm.sampling import stored, table

#: Vectors from which the parts are learned, the number of parts, and links of a vector.
SAMPLE, PARTS, LINKS = 4096, 32, 10
#: Vectors and queries that meet in one task's group.
BLOCK = 1024


def balanced_parts(vectors: np.ndarray, parts: int = PARTS) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's part, of equal sizes up to a twentieth, and its neighbours.

    Halving along the direction of greatest spread gives a first cut; vectors then move
    to the part with most of their neighbours while it has room.
    """
    near = vectors @ vectors.T
    np.fill_diagonal(near, -np.inf)
    links = np.argpartition(-near, min(LINKS, len(vectors) - 1), axis=1)[:, :min(LINKS, len(vectors) - 1)]
    part = np.zeros(len(vectors), int)
    groups = [(np.arange(len(vectors)), 0, parts)]
    while groups:
        own, first, n = groups.pop()
        if n == 1:
            part[own] = first
            continue
        spread = vectors[own] - vectors[own].mean(axis=0) if len(own) else vectors[own]
        order = np.argsort(spread @ np.linalg.eigh(spread.T @ spread)[1][:, -1], kind="stable")
        cut = len(own) * (n // 2) // n
        groups += [(own[order[:cut]], first, n // 2), (own[order[cut:]], first + n // 2, n - n // 2)]
    size, room = np.bincount(part, minlength=parts), int(np.ceil(len(vectors) / parts * 1.05))
    for _ in range(10):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (np.arange(len(vectors))[:, None], part[links]), 1)
        np.add.at(votes, (links, part[:, None]), 1)
        gain = votes.max(axis=1) - votes[np.arange(len(vectors)), part]
        for k in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            to = int(np.where(size < room, votes[k], -1).argmax())
            if votes[k, to] > votes[k, part[k]]:
                size[part[k]] -= 1
                size[to] += 1
                part[k] = to
    return part, links


def classifier(vectors: np.ndarray, part: np.ndarray, links: np.ndarray, parts: int = PARTS) -> np.ndarray:
    """Weights [dimension + 1, part] of a softmax regression on where the neighbours lie."""
    x = np.c_[vectors / max(np.abs(vectors).max(), 1e-300), np.ones(len(vectors))]
    wanted = np.zeros((len(x), parts))
    np.add.at(wanted, (np.arange(len(x))[:, None], np.c_[part, part[links]]), 1 / (links.shape[1] + 1))
    weight, speed = np.zeros((x.shape[1], parts)), 0.0
    for _ in range(300):
        out = np.exp(x @ weight - (x @ weight).max(axis=1, keepdims=True))
        speed = 0.9 * speed - x.T @ (out / out.sum(axis=1, keepdims=True) - wanted) / len(x)
        weight = weight + 5.0 * speed
    weight[:-1] /= max(np.abs(vectors).max(), 1e-300)
    return weight


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: str, k: int = 20, share: float = 0.75) -> DataFrame:
    """The ``k`` vectors found with the largest inner product for each query.

    ``vectors`` has vec_id and embedding; ``queries`` is an SQL condition on vec_id.
    ``share`` of all vectors, and ten times ``k`` at least, are compared with a query, so
    small tables are searched whole. Returns query_id, rank, vec_id and score, equal scores
    in order of vec_id. Left out are vectors that are null or zero, hold null or non-finite
    components, or are of another length than most; of rows with the same vec_id the
    smallest vector counts. A query is never its own neighbour.
    """
    spark = vectors.sparkSession
    usable = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v")).dropna()
              .where("size(v) > 0 AND exists(v, x -> x <> 0) AND forall(v, x -> x IS NOT NULL AND abs(x) < double('infinity') "
                     "AND NOT isnan(x))").groupBy("vec_id").agg(F.min("v").alias("v")))
    usable = stored(usable.withColumn("v", F.col("v").cast("array<float>")) if dict(vectors.dtypes)["embedding"] == "array<float>"
                    else usable, "vectors")
    common = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("v") == (common.n if common else 0))
    sample = np.array([r.v for r in usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()], np.float64)
    sample = np.unique(sample.reshape(-1, common.n if common else 1), axis=0)  # copies of a vector count once
    part, links = balanced_parts(sample)
    weight = classifier(sample, part, links)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector's parts, the most probable first."""
        for batch in batches:
            x = _matrix(batch.column("v"))
            order = np.argsort(-(x @ weight[:-1] + weight[-1]), axis=1, kind="stable").astype(np.int32)
            parts = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * PARTS, order.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, parts], names=["vec_id", "v", "parts"])

    kind = dict(usable.dtypes)["v"]
    placed = stored(usable.mapInArrow(place, f"vec_id long, v {kind}, parts array<int>"), "placed-vectors")
    sizes = dict(placed.groupBy(F.col("parts")[0]).count().collect())
    held = np.array([sizes.get(p, 0) for p in range(PARTS)])
    enough = max(share * held.sum(), 10 * k)

    def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = batch.column("parts").flatten().to_numpy().reshape(-1, PARTS)
            before = np.cumsum(held[order], axis=1) - held[order]
            visits = [o[b < enough] for o, b in zip(order, before, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("v"), pa.array(visits, pa.list_(pa.int32()))],
                                             names=["query_id", "q", "visits"])

    asked = placed.where(queries).mapInArrow(visited, f"query_id long, q {kind}, visits array<int>") \
        .select("query_id", "q", F.explode("visits").alias("part"))
    n_asked = dict(asked.groupBy("part").count().collect())
    # Rows of a part and its queries are cut into blocks; each pair of blocks is a group.
    blocks = spark.createDataFrame([(p, -(-int(held[p]) // BLOCK), -(-n_asked.get(p, 0) // BLOCK)) for p in range(PARTS)],
                                   "part int, rows int, asks int").where("rows > 0 AND asks > 0")

    def dealt(df: DataFrame, key: str, own: str, other: str) -> DataFrame:
        return (df.join(F.broadcast(blocks), "part").withColumn("own", F.pmod(F.xxhash64(key), own).cast("int"))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select(*df.columns, F.col("own").alias(own), F.col("other").alias(other)))

    stock = dealt(placed.select("vec_id", "v", F.col("parts")[0].alias("part")), "vec_id", "rows", "asks")
    asks = dealt(asked, "query_id", "asks", "rows")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [np.zeros((3, 0))]
        if left.num_rows and right.num_rows:
            x, q, ids = _matrix(left["v"]), _matrix(right["q"]), left["vec_id"].to_numpy()
            for query, one, near in zip(right["query_id"].to_pylist(), q, q @ x.T, strict=True):
                near[ids == query] = -np.inf
                last = np.partition(near, -k)[-k] if len(near) > k else -np.inf
                some = np.flatnonzero((near >= last - 1e-9 * max(1, abs(last))) & (near > -np.inf)) if last > -np.inf \
                    else np.flatnonzero(near > -np.inf)
                exact = (x[some] * one).sum(axis=1)  # in the same order for every vector, so that copies tie
                best = np.lexsort((ids[some], -exact))[:k]
                out.append(np.stack([np.full(len(best), query), ids[some][best], exact[best].view(np.int64)]))
        found = np.concatenate([o.astype(np.int64) for o in out], axis=1)
        return pa.table({"query_id": found[0], "vec_id": found[1], "score": found[2].view(np.float64)})

    found = stock.groupBy("part", "rows", "asks").cogroup(asks.groupBy("part", "rows", "asks")).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest(table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")
