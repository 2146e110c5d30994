"""Token ids against an independent encoder, and the way back. All texts are made up for the test."""

import base64
import os
import random

import pytest
import tiktoken

from ledgerhouse.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_match_and_decode_to_the_text(spark, rank_file):
    draw = random.Random(3)
    letters = list("aabcst'''  \n\t\r  remvlld  ..,!1२é日本語ßΩ😀 ́\x1c\x85 ")
    texts = ["".join(draw.choices(letters, k=draw.randrange(40))) for _ in range(3000)]
    texts += [None, "", "'", "a'", "'s", "'ll've're'", " 's", "it's, they'll", "same words same words", "same words same words"]
    ranks = byte_bpe.read_ranks(rank_file)
    docs = byte_bpe.with_tokens(spark.createDataFrame(list(enumerate(texts)), "ids long, text string").withColumnRenamed("ids", "key"), ranks)
    rows = docs.select("key", "text", "ids", byte_bpe.decode(docs["ids"], spark, ranks).alias("bytes")).collect()
    other = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == other.encode_ordinary(row.text or "")
        assert bytes(row.bytes) == (row.text or "").encode()


def test_long_words_take_no_quadratic_time(spark, rank_file):
    draw = random.Random(4)
    texts = ["a" * 300_000, " " * 1_000_000 + "x", "\n" * 300_000, "-" * 300_000, "".join(draw.choices("abcdefgh", k=200_000))]
    ranks = byte_bpe.read_ranks(rank_file)
    docs = byte_bpe.with_tokens(spark.createDataFrame([(t,) for t in texts], "text string"), ranks)
    for row in docs.select("text", byte_bpe.decode(docs["ids"], spark, ranks).alias("bytes")).collect():
        assert bytes(row.bytes).decode() == row.text


def test_no_documents_and_unknown_ids(spark, tmp_path):
    small = tmp_path / "ranks"
    small.write_bytes(b"".join(base64.b64encode(bytes([b])) + b" %d\n" % b for b in range(256)) + base64.b64encode(b"ab") + b" 300\n")
    ranks = byte_bpe.read_ranks(str(small))
    none = spark.createDataFrame([], "text string, ids string")
    assert byte_bpe.with_tokens(none, ranks).count() == 0
    lists = spark.createDataFrame([([300, 97, 299, -1, 9999],), ([],), (None,), ([None, 98],)], "ids array<int>")
    assert [bytes(r[0]) for r in lists.select(byte_bpe.decode(lists["ids"], spark, ranks)).collect()] == [b"aba", b"", b"", b"b"]
