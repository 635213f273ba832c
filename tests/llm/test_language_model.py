"""The language model against a plain computation, on small rows made up for the test."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from repscope.llm import language_model as L
from repscope.llm.language_model import _discounts, learn, score

TEXTS = ["the cat sat on the mat", "The cat ate the fish", "a dog sat on the log", "", None, "the the the the",
         "Über\tstraße the cat", "a dog ate a fish on the mat", "the cat sat on the mat",
         "start at the end of the start", "the end"]
ASKED = ["the cat sat", "an unseen word", "", "the fish sat on a dog", None, "the end of a start", "end", "start the cat"]


def tokens(text):
    return [*(text or "").lower().split(), "</end>"]


def expected():
    single, pairs = Counter(), Counter()
    for text in TEXTS:
        t = tokens(text)
        single.update(t)
        pairs.update(zip(["<start>", *t], t, strict=False))
    after = Counter(w for _, w in pairs)
    d1 = _discounts([sum(c == k for c in after.values()) for k in (1, 2, 3, 4)])
    d2 = _discounts([sum(c == k for c in pairs.values()) for k in (1, 2, 3, 4)])
    v = len(single)

    def own(w):
        mass = sum(d1[min(c, 3)] for c in after.values())
        return (after[w] - d1[min(after[w], 3)] + mass / (v + 1)) / len(pairs)

    def chance(before, w):
        follow = {b: c for (a, b), c in pairs.items() if a == before}
        if not follow:
            return own(w)
        c = follow.get(w, 0)
        return (c - d2[min(c, 3)] + sum(d2[min(x, 3)] for x in follow.values()) * own(w)) / sum(follow.values())

    return single, v, chance


def test_scores_equal_a_plain_computation(spark):
    single, v, chance = expected()
    train = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, score string")
    model = learn(train.repartition(3), parts=4)
    asked = spark.createDataFrame(list(enumerate(ASKED)), "doc_id long, text string")
    n = sum(single.values())
    for row in score(asked, model).collect():
        t = tokens(ASKED[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(t), sum(single[w] > 0 for w in t), n)
        assert row.base_score == pytest.approx(sum(math.log10((single[w] + 0.5) / (n + 0.5 * (v + 1))) for w in t))
        assert row.score == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip(["<start>", *t], t, strict=False)))
    for before in ("the", "<start>", "mat", "unseen"):
        assert sum(chance(before, w) for w in [*single, "unseen"]) == pytest.approx(1)


def test_an_empty_table_gives_an_empty_model(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = learn(empty)
    assert score(empty, model).count() == 0
    row = score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0.0)


def test_all_pairs_of_words_have_keys_of_their_own():
    numbers, row = np.array([5, 6, 5, 2**32 - 2, 6], np.uint64), np.array([0, 0, 1, 1, 1])
    both = L.unmixed(L._pairs(numbers, row, 9))
    assert list(zip((both >> np.uint64(32)).tolist(), (both & np.uint64(2**32 - 1)).tolist(), strict=True)) == [
        (9, 5), (5, 6), (9, 5), (5, 2**32 - 2), (2**32 - 2, 6)]


def test_sums_beyond_32_bits(tmp_path):
    keys, large = np.array([3, 5], np.uint64), 2**32 - 1
    blocks = pd.DataFrame(L._cut(0, 1, keys, np.array([large, 1])) * 3, columns=["kind", "part", "keys", "counts"])
    found, sums = L._joined(blocks)
    assert found.tolist() == [3, 5] and sums.tolist() == [3 * large, 3]
    L._write(tmp_path, "k-0", found)
    L._write(tmp_path, "v-0", L._counts(sums))
    numbers, values = L._Arrays(str(tmp_path), "k", "v", 1, 1).find(np.array([5, 4, 3], np.uint64), np.array([10, 12]))
    assert values[:, 0].tolist() == [3, 0, 3 * large] and numbers.tolist() == [11, 12, 10]


def test_rows_kept_from_learning_teach_nothing(spark, tmp_path):
    rows = spark.range(200).selectExpr("id AS doc_id", "concat('word', id % 5, ' w', id) AS text")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    for row in L.document_likelihood(spark, str(tmp_path)).collect():
        # A held-out text's own word is unknown; its common word and the end are known.
        assert row.n_tokens == 3 and row.n_known == (2 if row.held_out else 3)
