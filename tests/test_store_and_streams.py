"""The per-product store and the streaming jobs."""

import os

from pyspark.sql import functions as F

from repscope.operators import messages as M
from repscope.plans.scoring import score_products
from repscope.sources import results_store as store
from repscope.sources.tables import SCHEMAS
from repscope.streaming import jobs as S
from tests.builders import messages_df, scored_df

ODD_NAMES = ["a/b: 5%?", "007", "x" * 300]


def test_names_round_trip_and_partition_pruning(spark, scratch):
    rows = [(name, i, "France", None, "t", 1) for i, name in enumerate(ODD_NAMES)]
    root = os.path.join(scratch, "store")
    store.write_results(scored_df(spark, rows), root)
    assert sorted(r.product for r in store.read_results(spark, root).collect()) == sorted(ODD_NAMES)
    one = store.read_results(spark, root, product="007")
    assert [r.product for r in one.collect()] == ["007"]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(product_key" in plan


def test_rewrite_replaces_only_its_product(spark, scratch):
    root = os.path.join(scratch, "store")
    store.write_results(scored_df(spark, [("A", 1, "France", None, "t", 1), ("B", 1, "Japan", None, "t", 0)]), root)
    store.write_results(scored_df(spark, [("A", 7, "USA", None, "new", 0)]), root)
    got = sorted((r.product, r.seq) for r in store.read_results(spark, root).collect())
    assert got == [("A", 7), ("B", 1)]
    empty = scored_df(spark, [])
    store.write_results(empty, root, clear_products=spark.createDataFrame([("A",)], "product STRING"))
    assert sorted((r.product, r.seq) for r in store.read_results(spark, root).collect()) == [("B", 1)]


def test_many_products_share_folders(spark, scratch):
    root = os.path.join(scratch, "store")
    rows = [(f"P{i}", i, "France", None, "t", 1) for i in range(1500)] + [(None, 0, "France", None, "t", 1)]
    store.write_results(scored_df(spark, rows), root)
    store.write_results(scored_df(spark, [("P7", 9, "Japan", None, "new", 0), (None, 5, "USA", None, "new", 0)]), root)
    first = min((f for f in os.scandir(os.path.join(root, "rows")) if f.is_dir()), key=lambda f: -len(os.listdir(f)))
    assert len([name for name in os.listdir(first) if name.startswith("product_key=")]) <= store.KEYS + 1
    got = {(r.product, r.seq) for r in store.read_results(spark, root).collect()}
    assert got == {(f"P{i}", i) for i in range(1500) if i != 7} | {("P7", 9), (None, 5)}
    assert [r.seq for r in store.read_results(spark, root, product="P8").collect()] == [8]
    some = spark.createDataFrame([("P7",), ("P9",), ("other",)], "product STRING")
    assert {r.seq for r in store.read_results(spark, root, products=some).collect()} == {9}


def test_score_products_keeps_every_message(spark, scratch):
    values = ['{"product": "P", "text": "good", "country": "France"}', '{"text": "bad", "country": "Japan"}',
              '{"product": "P", "text": null}', "junk"]
    root = os.path.join(scratch, "store")
    out = score_products(messages_df(spark, values), root, default_product="Fallback")
    rows = {r.offset: (r.product, r.sentiment) for r in out.collect()}
    assert rows == {0: ("P", 1), 1: ("Fallback", 0), 2: ("P", None), 3: ("Fallback", None)}
    assert store.read_results(spark, root).count() == 4


def _append_log(spark, folder, values, start):
    df = messages_df(spark, values).withColumn("offset", F.col("offset") + start)
    df.write.mode("append").parquet(folder)


def test_score_stream_survives_restarts(spark, scratch):
    log, out, ck = (os.path.join(scratch, n) for n in ("log", "out", "ck"))
    first = ['{"product": "P", "text": "good", "country": "France"}'] * 3
    _append_log(spark, log, first, 0)
    S.score_stream(S.read_stream(spark, log, SCHEMAS["messages"]), out, ck)
    assert spark.read.parquet(out).count() == 3
    S.score_stream(S.read_stream(spark, log, SCHEMAS["messages"]), out, ck)
    assert spark.read.parquet(out).count() == 3
    _append_log(spark, log, ['{"product": "Q", "text": "bad", "country": "Japan"}'] * 3, 3)
    S.score_stream(S.read_stream(spark, log, SCHEMAS["messages"]), out, ck)
    got = spark.read.parquet(out)
    assert got.count() == 6 and got.select("partition", "offset").distinct().count() == 6


def test_counts_stream_equals_batch_over_restarts(spark, scratch):
    src, out, ck = (os.path.join(scratch, n) for n in ("scored", "out", "ck"))
    schema = SCHEMAS["scored_comments"]
    batches = [[("A", 1, "France", None, "t", 1), ("B", 1, "Japan", None, "t", 0)],
               [("A", 2, "France", None, "t", None), ("A", 3, "USA", None, "t", 0)]]
    for rows in batches:
        scored_df(spark, rows).write.mode("append").parquet(src)
        S.run_versioned(S.reputation_counts(S.read_stream(spark, src, schema)), out, ck)
    got = {r.product: (r.total, r.positive, r.negative) for r in S.read_latest(spark, out, ["product"]).collect()}
    assert got == {"A": (3, 1, 1), "B": (1, 0, 1)}


def test_new_products_emitted_once(spark, scratch):
    log, out, alerts, ck = (os.path.join(scratch, n) for n in ("log", "out", "alerts", "ck"))
    _append_log(spark, log, ['{"product": "P", "text": "a"}', '{"product": "Q", "text": "b"}'], 0)
    S.run_new_products(S.read_stream(spark, log, SCHEMAS["messages"]), out, alerts, ck)
    _append_log(spark, log, ['{"product": "P", "text": "c"}', '{"product": "R", "text": "d"}'], 2)
    S.run_new_products(S.read_stream(spark, log, SCHEMAS["messages"]), out, alerts, ck)
    emitted = sorted(r.product for r in spark.read.parquet(alerts).collect())
    assert emitted == ["P", "Q", "R"]
    latest = {r.product: (r.first_offset, r.messages) for r in S.flatten_first_seen(S.read_latest(spark, out, ["product"])).collect()}
    assert latest == {"P": (0, 2), "Q": (1, 1), "R": (3, 1)}


def test_stream_of_a_table_folder_equals_batch(spark, sf001, scratch):
    messages = spark.read.schema(SCHEMAS["messages"]).parquet(f"{sf001}/messages.parquet")
    messages.repartition(3).write.parquet(f"{scratch}/messages.parquet")
    want = S.hourly_message_counts(messages)
    S.run_versioned(S.hourly_message_counts(S.read_log_stream(spark, f"{scratch}/messages.parquet", max_files=1)),
                    f"{scratch}/out", f"{scratch}/ck")
    got = S.read_latest(spark, f"{scratch}/out", ["product", "window_start"]).select(want.columns)
    assert spark.read.parquet(f"{scratch}/out").select("batch_id").distinct().count() == 3
    assert want.count() > 0 and want.exceptAll(got).isEmpty() and got.exceptAll(want).isEmpty()
    S.score_stream(S.read_log_stream(spark, f"{sf001}/messages.parquet"), f"{scratch}/scored", f"{scratch}/scored-ck")
    assert spark.read.parquet(f"{scratch}/scored").count() == messages.where("topic = 'youtube'").count()


def test_published_offsets_are_consecutive_per_partition(spark, scratch):
    from repscope.sources.log import read_topic, write_topic

    rows = [(f"P{i % 7}", i, "France", None, f"t{i}", None) for i in range(300)]
    messages = M.encode_messages(scored_df(spark, rows))
    write_topic(messages, f"{scratch}/log", partitions=3)
    log = read_topic(spark, f"{scratch}/log").toPandas()
    assert len(log) == 300
    for _, part in log.groupby("partition"):
        assert sorted(part["offset"]) == list(range(len(part)))
    decoded = M.decode_messages(read_topic(spark, f"{scratch}/log")).toPandas()
    for _, prod in decoded.sort_values(["partition", "offset"]).groupby("product"):
        assert list(prod["seq"]) == sorted(prod["seq"])


def test_rerun_leaves_the_same_store(spark, scratch):
    values = ['{"product": "P", "text": "good", "country": "France"}', '{"product": "Q", "text": "bad"}'] * 3
    root = os.path.join(scratch, "store")
    score_products(messages_df(spark, values), root)
    first = sorted(tuple(r) for r in store.read_results(spark, root).collect())
    score_products(messages_df(spark, values), root)
    assert sorted(tuple(r) for r in store.read_results(spark, root).collect()) == first
