"""A hash tree over a data set: one root vouches for all rows, and a short proof for each.

Every row is a leaf. Runs of neighbouring nodes are hashed into one, level by level, to
the root of their source; the roots of the sources are hashed in the same way. Changing,
adding or removing a row changes the root.

Nodes are kept in a log in the order of their completion: each follows all nodes below
it. Builders take aligned stretches of leaves, so they work side by side, and a stretch is
a log of its own whose last node is a leaf of the next tier. Within a stretch the place of
any node follows from its level and number alone: before leaf m come m leaves, m // arity
nodes of the first level, and so on. So siblings are read from the log without search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repscope.llm.sampling import stored, table
from repscope.operators.ordering import global_row_number, row_number_within

ARITY = 3
#: Levels that one builder completes, and the leaves that it takes.
LEVELS = 7
WIDTH = ARITY ** LEVELS
_LOG = "tree string, tier int, stretch long, leaves int, levels int, top boolean, size long, nodes binary"


def digest(*columns: str) -> Column:
    """The hash of a row: sha256 of its columns, each as its length in bytes, a colon and the value, or ``-`` if null."""
    parts = [F.coalesce(F.concat(F.octet_length(F.col(c).cast("string")).cast("string"), F.lit(":"), F.col(c).cast("string")),
                        F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def place(level: int, number: int, leaves: int, arity: int = ARITY) -> int:
    """Where the log of a tree of ``leaves`` has the node ``number`` of ``level``; both count from 0."""
    last = min((number + 1) * arity ** level, leaves) - 1
    at = level
    while last:
        at += last
        last //= arity
    return at


def height(leaves: int, arity: int = ARITY) -> int:
    """Levels above the leaves."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // arity), levels + 1
    return levels


def grown(leaves: list[bytes], levels: int, arity: int = ARITY) -> list[bytes]:
    """The log of all nodes over ``leaves`` up to ``levels``, each written when the last leaf below it is there."""
    log: list[bytes] = []
    open_runs: list[list[str]] = [[] for _ in range(levels + 1)]
    for n, leaf in enumerate(leaves, 1):
        node = leaf
        for level in range(levels + 1):
            log.append(node)
            open_runs[level].append(node.hex())
            if level == levels or (len(open_runs[level]) < arity and n < len(leaves)):
                break
            node = sha256("".join(open_runs[level]).encode()).digest()
            open_runs[level].clear()
    return log


def siblings(log: bytes, leaf: int, leaves: int, levels: int, arity: int = ARITY) -> str:
    """The proof of a leaf: of each level ``before.after``, the digests beside the way to the top, joined by slashes."""
    proof, number, width = [], leaf, leaves
    for level in range(levels):
        first = number - number % arity
        run = [32 * place(level, k, leaves, arity) for k in range(first, min(first + arity, width))]
        run = [log[at:at + 32].hex() for at in run]
        proof.append("".join(run[:number - first]) + "." + "".join(run[number - first + 1:]))
        number, width = number // arity, -(-width // arity)
    return "/".join(proof)


def folded(leaf: str, proof: str) -> Column:
    """The root that follows from a leaf's digest and its proof, both columns."""
    return F.expr(f"""aggregate(filter(split({proof}, '/'), level -> level <> ''), {leaf}, (node, level) ->
        sha2(concat(substring_index(level, '.', 1), node, substring_index(level, '.', -1)), 256))""")


def _last_node() -> Column:
    return F.lower(F.hex(F.expr("substr(nodes, -32)")))


def build(leaves: DataFrame) -> DataFrame:
    """The logs of all trees. ``leaves`` has tree, number (from 0 in each tree) and leaf, a hex digest.

    A row is the work of one builder: the nodes over ``leaves`` leaves, in order of completion.
    ``top`` marks the only stretch of a tree's last tier; it ends with the tree's root.
    """
    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number")
        first = rows.iloc[0]
        top = bool(first["size"] <= WIDTH)
        # Below the last tier every stretch reaches the full height, however few leaves it has.
        levels = height(len(rows)) if top else LEVELS
        nodes = b"".join(grown([bytes.fromhex(x) for x in rows.leaf], levels))
        return pd.DataFrame([[first.tree, first.tier, first.number // WIDTH, len(rows), levels, top, -(-first["size"] // WIDTH), nodes]])

    # Sizes are joined by stretch, so that no task gets all leaves of a large tree.
    below = leaves.withColumn("stretch", F.expr(f"number DIV {WIDTH}"))
    sizes = below.groupBy("tree", "stretch").count().withColumn("size", F.sum("count").over(Window.partitionBy("tree"))).drop("count")
    below, logs = below.join(sizes, ["tree", "stretch"]), []
    while not logs or not logs[-1].where("NOT top").isEmpty():
        made = below.select("tree", "stretch", F.lit(len(logs)).alias("tier"), "number", "size", "leaf") \
            .groupBy("tree", "stretch").applyInPandas(grow, _LOG)
        logs.append(stored(made, "hash-log"))
        below = logs[-1].where("NOT top").select("tree", F.expr(f"stretch DIV {WIDTH}").alias("stretch"), F.col("stretch").alias("number"),
                                                 "size", _last_node().alias("leaf"))
    return reduce(DataFrame.unionByName, logs)


def roots(log: DataFrame) -> DataFrame:
    """The root of each tree."""
    return log.where("top").select("tree", _last_node().alias("root"))


def proofs(rows: DataFrame, log: DataFrame, above: DataFrame | None = None) -> DataFrame:
    """``rows``, which have tree and number, with the ``subroot`` of their tree and the ``proof`` of each leaf, as ``siblings`` has it.

    ``above`` (tree, above) has the proof of each tree's root in a tree over the roots, if there is one.
    """
    def leaves_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield pd.DataFrame({"tree": row.tree, "stretch": row.stretch * WIDTH + np.arange(row.leaves), "subroot": row.subroot,
                                    "above": [_joined(row.nodes, k, row.leaves, row.levels, row.above) for k in range(row.leaves)]})

    def proven(own: pa.Table, stretches: pa.Table) -> pa.Table:
        numbers, found, subroot = own["number"].to_pylist(), [], None
        if stretches.num_rows:
            row = stretches.to_pylist()[0]
            subroot = row["subroot"]
            found = [_joined(row["nodes"], n % WIDTH, row["leaves"], row["levels"], row["above"]) for n in numbers]
        own = own.append_column("subroot", pa.array([subroot] * len(numbers), pa.string()))
        return own.append_column("proof", pa.array(found or [None] * len(numbers), pa.string()))

    tops = log.where("top").withColumn("subroot", _last_node())
    tops = tops.withColumn("above", F.lit("")) if above is None else tops.join(above, "tree")
    last = log.agg(F.max("tier")).first()[0] or 0
    at = tops.where(F.col("tier") == last)
    for tier in range(last - 1, -1, -1):
        # The leaves of a tier are the stretches of the one below.
        inner = log.where(F.col("tier") == tier).join(at.mapInPandas(leaves_of, "tree string, stretch long, subroot string, above string"), ["tree", "stretch"])
        at = inner.unionByName(tops.where(F.col("tier") == tier))
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
    return rows.groupBy("tree", F.expr(f"number DIV {WIDTH}")).cogroup(at.groupBy("tree", "stretch")).applyInArrow(
        proven, f"{kinds}, subroot string, proof string")


def _joined(nodes: bytes, leaf: int, leaves: int, levels: int, above: str) -> str:
    return "/".join(filter(None, (siblings(nodes, leaf, leaves, levels), above)))


def manifest(rows: DataFrame) -> tuple[DataFrame, str]:
    """Build the tree over ``rows`` and prove each: adds number, subroot and proof; also returns the root.

    ``rows`` has group, order and leaf, a digest from ``digest``, and any other columns. Each group
    is a tree in ascending order, nulls first, and then of digests, so equal rows change nothing but
    the count. The groups' roots are the leaves of the last tree, in the groups' order, null first.
    An empty table has the hash of nothing as its root.
    """
    # No tree's name is null, so that joins keep all; the null group's sorts before all others.
    named = rows.withColumn("tree", F.coalesce(F.concat(F.lit("+"), F.col("group").cast("string")), F.lit("")))
    numbered = stored(row_number_within(named, ["tree"], [F.col("order").asc_nulls_first(), F.col("leaf")], "number")
                      .withColumn("number", F.col("number") - 1), "leaves")
    log = build(numbered.select("tree", "number", "leaf"))
    groups = global_row_number(roots(log), [F.col("tree")], "number").select(
        F.lit("").alias("tree"), (F.col("number") - 1).alias("number"), F.col("root").alias("leaf"), F.col("tree").alias("name"))
    groups = stored(groups, "group-roots")
    last = build(groups.select("tree", "number", "leaf"))
    root = roots(last).first()
    above = stored(proofs(groups, last), "group-proofs").select(F.col("name").alias("tree"), F.col("proof").alias("above"))
    return proofs(numbered, log, above).drop("tree"), root.root if root else sha256().hexdigest()


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's digest, proof and roots, and whether a copy passes that lost the line breaks of every second document."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    documents = table(spark, data_dir, "documents")
    lost = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    rows = documents.select(F.col("source").alias("group"), F.col("doc_id").alias("order"), digest(*columns).alias("leaf"), lost.alias("text"),
                            *columns[:-1]).select("group", "order", "leaf", digest(*columns).alias("copy"))
    proven, root = manifest(rows)
    return proven.withColumn("folded_root", folded("copy", "proof")).select(
        F.col("order").alias("doc_id"), "leaf", "subroot", F.lit(root).alias("root"),
        F.sha2(F.translate("proof", "./", ""), 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == root).alias("verified"))
