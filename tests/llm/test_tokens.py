"""Token counts equal those of the whole text, however it is cut."""

import os
import random

import pytest
from tokenizers import Tokenizer

from shoplens.llm.tokens import count_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, n_bytes string"


def expected(rows):
    encode = Tokenizer.from_file(FILE).encode
    return sorted(((i, len((t or "").encode()), len(encode(t or "", add_special_tokens=False))) for i, t, _ in rows), key=str)


@pytest.mark.parametrize("chunk, overlap", [(200, 20), (1000, 40)])
def test_chunks_count_like_the_whole_text(spark, chunk, overlap):
    # Made-up texts: parts that look like pre-tokens or special strings when cut, and words longer than the overlap.
    pick = random.Random(3)
    parts = ["the ", "Wörld", "  ", "\n\n", " 日本", "'re", "'", "12 3", "<|endoftext|>", "<|endof", "|>", "!!?", " don't", "a" * 30]
    rows = [(i, "".join(pick.choices(parts, k=pick.randrange(900))), "other") for i in range(40)]
    rows += [(7, "a" * 5000, None), (None, "<|endoftext|>" * 300, None), (3, "x" * 90 + " " * 900 + "y z" * 50, None)]
    found = count_tokens(spark.createDataFrame(rows, SCHEMA), FILE, chunk, overlap).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows)


def test_odd_rows(spark):
    rows = [(1, None, None), (1, "", None), (2, "same", "x"), (2, "same", "x"), (None, " \n", None)]
    found = count_tokens(spark.createDataFrame(rows, SCHEMA), FILE)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)
    assert count_tokens(spark.createDataFrame([], SCHEMA), FILE).collect() == []
