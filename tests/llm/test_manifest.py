"""Digests, proofs and roots against a tree built plainly, on small rows made up for the test."""

from hashlib import sha256

from pyspark.sql import functions as F

from repscope.llm import manifest as M

COLUMNS = ["doc_id", "source", "text"]


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The root, and for each node the digests beside its way up."""
    beside, at = [[] for _ in nodes], {k: [k] for k in range(len(nodes))}
    while len(nodes) > 1:
        above = {}
        for first in range(0, len(nodes), 3):
            run = range(first, min(first + 3, len(nodes)))
            for k in run:
                for own in at[k]:
                    beside[own] += [nodes[j] for j in run if j != k]
            above[first // 3] = [own for k in run for own in at[k]]
        nodes, at = [h(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)], above
    return nodes[0], beside


def expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    made = {s: climb([leaf(r) for r in sorted(trees[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))]) for s in names}
    root, beside = climb([made[s][0] for s in names])
    out = []
    for s, upper in zip(names, beside, strict=True):
        for row, own in zip(sorted(trees[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))), made[s][1], strict=True):
            out.append((row[0], leaf(row), made[s][0], root, h(*own, *upper)))
    return sorted(out, key=str)


def found(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4)
    proven, root = M.manifest(df.select(F.col("source").alias("group"), F.col("doc_id").alias("order"), M.digest(*COLUMNS).alias("leaf"),
                                        F.lit("x").alias("tree")))
    proven = proven.select("*", M.folded("leaf", "proof").alias("folded")).collect()
    assert all(r.folded == root for r in proven)
    return sorted(((r.order, r.leaf, r.subroot, root, h(r.proof.replace(".", "").replace("/", ""))) for r in proven), key=str)


def test_equals_a_plain_tree(spark):
    rows = [(k, "long", f"text {k}") for k in range(2 * M.WIDTH + 5)]  # several builders and tiers
    rows += [(k, f"s{k % 7}", "é\n" * (k % 5)) for k in range(9000, 9040)]
    rows += [(1, None, None), (None, None, ""), (2, "", "a"), (3, "single", "a"), (4, "twice", "a"), (4, "twice", "a"), (None, "twice", None)]
    assert found(spark, rows) == expected(rows)


def test_a_single_row_is_its_own_root(spark):
    assert found(spark, [(1, "a", "b")]) == expected([(1, "a", "b")])


def test_an_empty_table_has_the_hash_of_nothing(spark):
    rows = spark.createDataFrame([], "group string, order long, leaf string")
    proven, root = M.manifest(rows)
    assert proven.count() == 0 and root == h()


def test_places_in_a_log_follow_from_level_and_number():
    for leaves in [1, 2, 3, 4, 9, 10, 26, 28, 80]:
        levels = M.height(leaves)
        own = [sha256(bytes([k])).digest() for k in range(leaves)]
        log, row = M.grown(own, levels), own
        for level in range(levels + 1):
            assert [log[M.place(level, k, leaves)] for k in range(len(row))] == row
            row = [bytes.fromhex(h(*(x.hex() for x in row[k:k + 3]))) for k in range(0, len(row), 3)]
