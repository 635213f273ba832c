"""The corpus pipeline on small tables made up for the test."""

import random
import zlib

import numpy as np
import pytest

import corpus_pipeline as P

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good and bad documents, copies, a benchmark passage, an address and odd rows."""
    folder, r = str(tmp_path_factory.mktemp("corpus")), random.Random(4)
    good = [f"{r.choice(['river', 'stone', 'garden', 'window'])}{k % 37}" for k in range(400)]
    prose = lambda: " ".join(r.choices(good, k=60)).capitalize() + "."
    junk = lambda: " ".join("$$$ click" + str(r.randrange(9)) for _ in range(30)).upper()
    passage = " ".join(f"item{k}" for k in range(40))
    texts = [prose() if k % 2 else junk() for k in range(200)]
    texts[1] = texts[3] = texts[5]
    texts[7] += f" {passage}"
    texts[9] += " Write to someone@example.org today."
    rows = [(k, t, "en", "x", len(t)) for k, t in enumerate(texts)] + [(500, None, None, None, None), (501, "", "en", "x", 0)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_a_run_goes_on_where_it_stopped(spark, tables, tmp_path, monkeypatch):
    folder = str(tmp_path)

    def breaks(*_):
        raise RuntimeError("made up for the test")

    stages = P.STAGES
    monkeypatch.setattr(P, "STAGES", [*stages[:2], (stages[2][0], breaks), *stages[3:]])
    with pytest.raises(RuntimeError):
        P.run(spark, tables, folder)
    monkeypatch.setattr(P, "STAGES", [*((name, breaks) for name, _ in stages[:2]), *stages[2:]])
    pieces = P.run(spark, tables, folder).collect()

    kept = [{r.doc_id: r.text for r in spark.read.parquet(f"{folder}/{k}-{name.replace(' ', '-')}/0").collect()}
            for k, (name, _) in enumerate(stages[:-1], 1)]
    good = set(range(1, 200, 2))
    assert good <= set(kept[0]) and len(set(kept[0]) & set(range(0, 200, 2))) < 5
    assert good - set(kept[1]) == {3, 5} and set(kept[1]) - set(kept[2]) == {7}
    assert "someone@example.org" in kept[2][9] and "someone@example.org" not in kept[3][9] and set(kept[3]) == set(kept[2])
    assert {p.doc_id for p in pieces} == set(kept[3])
    for p in pieces:
        assert len(p.ids) == p.length and zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32
    room = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == room.get(p.sequence_id, 0)
        room[p.sequence_id] = p.offset + p.length


def test_empty_tables_give_an_empty_result(spark, tmp_path):
    for name, columns in (("documents", COLUMNS), ("labels", "doc_id long, quality int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert P.run(spark, str(tmp_path), f"{tmp_path}/run").count() == 0
