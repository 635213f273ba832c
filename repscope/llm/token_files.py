"""Token ids of a corpus as binary files, stored in compressed planes.

Ids of common words are small numbers, so the upper bytes of most ids are alike. A
block of ids is therefore turned on its side: its first plane holds the lowest byte (or
bit) of every id, the next plane the next one, and so on. Zstandard shrinks each plane
by itself, and the upper planes to almost nothing.

Blocks have a fixed number of ids. A chunk is a row of whole documents with a byte string
of blocks and an index of where each plane ends, so any chunk can be decoded alone, and any
block of it without the others. Chunks are written by Spark, which moves files to their
place only when a task has succeeded, on every file system. The index beside them holds
each chunk's place in the corpus; a reader looks up a range of ids or documents there.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repscope.llm.sampling import table
from repscope.llm.tokens import encoder
from repscope.session import work_path

#: Ids in a block, and ids after which a chunk ends with the document that it holds.
BLOCK, CHUNK = 1 << 16, 1 << 18
_CHUNKS = "shard int, chunk int, n_ids long, plane_bits int, doc_ids array<long>, lengths array<long>, ends array<long>, data binary"


def to_planes(ids: np.ndarray, bits: int = 8) -> list[bytes]:
    """The planes of 32-bit ids, the lowest first: 4 of bytes or 32 of single bits."""
    octets = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4).T
    if bits == 8:
        return [plane.tobytes() for plane in octets]
    return [np.packbits(plane >> k & 1).tobytes() for plane in octets for k in range(8)]


def from_planes(planes: list[bytes], n: int, bits: int = 8) -> np.ndarray:
    """The ``n`` ids whose planes these are."""
    if bits == 8:
        octets = np.stack([np.frombuffer(plane, np.uint8) for plane in planes])
    else:
        single = np.stack([np.unpackbits(np.frombuffer(plane, np.uint8), count=n) for plane in planes]).reshape(4, 8, n)
        octets = (single << np.arange(8, dtype=np.uint8)[:, None]).sum(axis=1, dtype=np.uint8)
    return np.ascontiguousarray(octets.T).view("<u4").ravel()


def _packed(ids: np.ndarray, bits: int, press: zstandard.ZstdCompressor) -> tuple[list[int], bytes]:
    """All blocks' compressed planes in one string, and the end of each plane in it."""
    parts = [press.compress(plane) for start in range(0, len(ids), BLOCK) for plane in to_planes(ids[start:start + BLOCK], bits)]
    return np.cumsum([len(part) for part in parts]).tolist(), b"".join(parts)


def block_ids(data: bytes, ends: list[int], n_ids: int, block: int, bits: int = 8) -> np.ndarray:
    """The ids of one block of a chunk; only its planes are read."""
    planes, press = 32 // bits, zstandard.ZstdDecompressor()
    bounds = [0, *ends][block * planes:(block + 1) * planes + 1]
    return from_planes([press.decompress(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)],
                       min(BLOCK, n_ids - block * BLOCK), bits)


def write_tokens(documents: DataFrame, folder: str, tokenizer_file: str, end: int = 2, plane_bits: int = 8) -> None:
    """Write the ids of all documents, each closed by ``end``, in ascending order of doc_id.

    ``folder``, which must be new, gets ``chunks`` and ``index``. ``tokens`` says what the
    tokenizer must be like. Null texts are empty: they have the end alone. Documents without an
    id come first; rows with the same id are documents of their own, in order of their texts.
    An empty table gives empty files. A document is never split over chunks.
    """
    spark = documents.sparkSession
    if plane_bits not in (1, 8):
        raise ValueError("planes hold 1 or 8 bits of each id")
    with open(tokenizer_file, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, press = encoder(model.value), zstandard.ZstdCompressor(level=3)
        held: list[np.ndarray] = []
        docs: list[int | None] = []
        shard, chunk, size = 0, 0, 0

        def closed() -> pa.RecordBatch:
            ends, data = _packed(np.concatenate(held), plane_bits, press)
            row = {"shard": shard, "chunk": chunk, "n_ids": size, "plane_bits": plane_bits, "doc_ids": docs,
                   "lengths": [len(ids) for ids in held], "ends": ends, "data": data}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for row, ids in enumerate(encode(batch.column("text"))):
                shard = batch.column("shard")[row].as_py()
                docs.append(batch.column("doc_id")[row].as_py())
                held.append(np.append(ids, np.uint32(end)).astype("<u4"))
                size += len(held[-1])
                if size >= CHUNK:
                    yield closed()
                    held, docs, size, chunk = [], [], 0, chunk + 1
        if held:
            yield closed()

    many, whole = pa.list_(pa.int64()), pa.int64()
    schema = pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("n_ids", whole), ("plane_bits", pa.int32()),
                        ("doc_ids", many), ("lengths", many), ("ends", many), ("data", pa.binary())])
    # Texts are smaller than ids and cost less to read twice, so they are put in order before they are encoded.
    ordered = (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text").withColumn("shard", F.spark_partition_id()))
    ordered.mapInArrow(write, _CHUNKS).write.parquet(f"{folder}/chunks")
    chunks = spark.read.schema(_CHUNKS).parquet(f"{folder}/chunks")
    # Chunks count within their shard; a shard's place follows from the sizes of those before it.
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", F.coalesce(F.sum("n").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    earlier = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    (chunks.select("shard", "chunk", "n_ids", F.array_min("doc_ids").alias("first_doc"), F.array_max("doc_ids").alias("last_doc"))
     .join(F.broadcast(shards), "shard")
     .select("shard", "chunk", (F.col("before") + F.coalesce(F.sum("n_ids").over(earlier), F.lit(0))).alias("start"), "n_ids",
             "first_doc", "last_doc").write.parquet(f"{folder}/index"))


def read_tokens(spark: SparkSession, folder: str, where: str = "true", ids: bool = True) -> DataFrame:
    """Documents of the files in ``folder``: doc_id, start, n_tokens, ids_crc32 and, unless left out, ids.

    ``where`` is an SQL condition on the index (start, n_ids, first_doc, last_doc) that chooses
    chunks, such as ``first_doc <= 7 and last_doc >= 7``. ``start`` counts the ids of all
    documents before, also of those not read.
    """
    index = spark.read.schema("shard int, chunk int, start long, n_ids long, first_doc long, last_doc long").parquet(f"{folder}/index")
    chosen = spark.read.schema(_CHUNKS).parquet(f"{folder}/chunks").join(
        index.where(where).select("shard", "chunk", "start"), ["shard", "chunk"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].as_py() for name in ("n_ids", "plane_bits", "start", "lengths", "ends", "data")}
                blocks = range(-(-row["n_ids"] // BLOCK))
                every = np.concatenate([block_ids(row["data"], row["ends"], row["n_ids"], b, row["plane_bits"]) for b in blocks])
                bounds = np.r_[0, np.cumsum(row["lengths"])]
                sums = [zlib.crc32(every[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                out = [batch.column("doc_ids")[k].values, pa.array(row["start"] + bounds[:-1]), pa.array(np.diff(bounds)),
                       pa.array(sums, pa.int64())]
                if ids:
                    out.append(pa.ListArray.from_arrays(bounds.astype(np.int32), every.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(out, names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(out)])

    needed = chosen.select("start", "n_ids", "plane_bits", "doc_ids", "lengths", "ends", "data")
    return needed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * ids)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' places, lengths and checksums, read back from newly written token files."""
    folder = work_path(spark, "token-files")
    write_tokens(table(spark, data_dir, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(spark, folder, ids=False)
