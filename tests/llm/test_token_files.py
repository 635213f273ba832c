"""Token files: exact round trips and places, on small texts made up for the test."""

import os
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from repscope.llm import token_files as T

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("bits", [1, 8])
@pytest.mark.parametrize("n", [1, 7, 70_000])
def test_blocks_of_planes_give_back_their_ids(bits, n):
    ids = np.random.default_rng(n).integers(0, 2**32, n, np.uint64).astype("<u4")
    ends, data = T._packed(ids, bits, zstandard.ZstdCompressor())
    blocks = [T.block_ids(data, ends, n, b, bits) for b in range(-(-n // T.BLOCK))]
    assert np.array_equal(np.concatenate(blocks), ids) and all(len(b) == T.BLOCK for b in blocks[:-1])


@pytest.mark.parametrize("bits", [1, 8])
def test_files_hold_all_documents_in_order(spark, scratch, bits):
    texts = ["Some words, some more.", None, "", "ÄÖ 東京 don't <|endoftext|> " * 3, "x" * 3000, "one two three " * 90_000, " \n"]
    rows = [(7 * k % 11, text, "x") for k, text in enumerate(texts)] + [(None, "no id", "x"), (20, "b", "x"), (20, "a", "x"), (20, "a", "x")]
    T.write_tokens(spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(4), f"{scratch}/files", FILE, 2, bits)
    tokenizer, start, expected = Tokenizer.from_file(FILE), 0, []
    for doc, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        start += len(ids)
    found = T.read_tokens(spark, f"{scratch}/files")
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == expected
    some = T.read_tokens(spark, f"{scratch}/files", "last_doc >= 20", ids=False).collect()
    assert {tuple(r) for r in some} >= {e[:4] for e in expected if e[0] == 20}


def test_an_empty_table_gives_empty_files(spark, scratch):
    T.write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/files", FILE)
    assert T.read_tokens(spark, f"{scratch}/files").count() == 0
