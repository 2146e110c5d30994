"""Byte-level BPE: texts to token ids and back.

A text is cut into words: letters, digits or signs, each with the blank before them, the
endings of English short forms, and white space. Each distinct word of a batch starts as
single bytes, and the two neighbours whose joined bytes have the lowest rank are joined
until no neighbours make a token. Ids are the ranks. Decoding puts the bytes of the tokens
end to end.

The vocabulary is a file of ranks, one base64 token and its rank a line. It is read once
and broadcast; its size doesn't depend on the texts.

Defined results: a null or empty text has no ids, and no ids decode to no bytes; null ids and
ids outside the vocabulary decode to nothing. Letters and digits are those of the Unicode
version of the Python in use.
"""

import base64
import unicodedata
from collections.abc import Callable
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.textbatch import TextBatch, runs

SIGN, LETTER, DIGIT, WHITE = range(4)
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings that stay together with the apostrophe before them, by length.
ENDINGS = {1: ["s", "t", "m", "d"], 2: ["re", "ve", "ll"]}

#: A task forgets the words it has encoded after so many, which bounds its memory.
REMEMBERED_WORDS = 200_000
DECODED_AT_ONCE = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file that the caller's process can open."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def kinds() -> np.ndarray:
    """SIGN, LETTER, DIGIT or WHITE for every code point."""
    table = np.fromiter(({"L": LETTER, "N": DIGIT}.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = WHITE
    return table


def word_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which code points start a word; `first` marks those that start a text."""
    # Three more texts at the end, so that every code point has followers.
    points = np.concatenate([points, np.zeros(3, np.uint32)])
    first = np.concatenate([first, np.ones(3, bool)])
    kind = kinds()[points]
    white = kind == WHITE
    change = first.copy()
    change[1:] |= kind[1:] != kind[:-1]
    after_blank = np.zeros(len(points), bool)
    after_blank[1:] = (points[:-1] == 32) & ~first[1:]
    starts = change & (first | white | ~after_blank)
    # The last of several white characters before a word leaves the others.
    starts[:-1] |= white[:-1] & ~white[1:] & ~first[1:]
    quotes = np.flatnonzero(starts[:-3] & (points[:-3] == ord("'")) & ~first[1:-2])
    for length, endings in ENDINGS.items():
        short = np.zeros(len(quotes), bool)
        for ending in endings:
            short |= np.logical_and.reduce([(points[quotes + k + 1] == ord(c)) & ~first[quotes + k + 1] for k, c in enumerate(ending)])
        starts[quotes[short] + 1] = False
        starts[quotes[short] + 1 + length] = True
    return starts[:-3]


def join_by_rank(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word. The work is n log n in its length."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Part i reaches from byte i to after[i]; a part that was joined to the one before it ends at `size`.
    after, before = list(range(1, size + 1)), list(range(-1, size))
    heap = [(ranks[word[i : i + 2]], i, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
    heapify(heap)
    while heap:
        _, i, end = heappop(heap)
        middle = after[i]
        if middle >= size or after[middle] != end:
            continue
        after[i], after[middle], before[end] = end, size, i
        for left in (before[i], i):
            if left >= 0 and after[left] < size:
                end = after[after[left]]
                rank = ranks.get(word[left:end])
                if rank is not None:
                    heappush(heap, (rank, left, end))
    ids, i = [], 0
    while i < size:
        ids.append(ranks[word[i : after[i]]])
        i = after[i]
    return ids


def _lists(values: pa.Array, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def encode_batch(batch: TextBatch, ids_of: Callable[[bytes], list[int]]) -> pa.Array:
    """The ids of each text, with each distinct word encoded once."""
    points = np.frombuffer(batch.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((batch.data & 0xC0) != 0x80)
    first = np.zeros(len(batch.data) + 1, bool)
    first[batch.offsets] = True
    starts = at[word_starts(points, first[at])]
    bounds = np.append(starts, len(batch.data))
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(batch.data)])
    distinct = words.dictionary_encode()
    encoded = pa.array([ids_of(word) for word in distinct.dictionary.to_pylist()], pa.list_(pa.int32())).take(distinct.indices)
    ends = np.append(0, np.cumsum(encoded.value_lengths().to_numpy(zero_copy_only=False)))
    return _lists(encoded.flatten(), ends[np.searchsorted(starts, batch.offsets)])


def encode(text: Column, spark: SparkSession, ranks: dict[bytes, int]) -> Column:
    """The token ids of each text."""
    shared = spark.sparkContext.broadcast(ranks)
    known: dict[bytes, list[int]] = {}

    def ids_of(word: bytes) -> list[int]:
        ids = known.get(word)
        if ids is None:
            if len(known) >= REMEMBERED_WORDS:
                known.clear()
            ids = known[word] = join_by_rank(word, shared.value)
        return ids

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        parts = [encode_batch(batch, ids_of) for batch in map(TextBatch.of, runs(texts))]
        return pa.concat_arrays(parts or [pa.array([], pa.list_(pa.int32()))])

    return ids.asNondeterministic()(text)


def decode_batch(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """The joined bytes of each list of ids, where token n has the id n."""
    flat = ids.flatten()
    ends = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
    known = np.asarray(flat.fill_null(-1))
    known = np.where((known >= 0) & (known < len(tokens)), known, len(tokens))
    pieces = pa.concat_arrays([tokens, pa.array([b""], tokens.type)]).take(pa.array(known))
    bounds = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
    offsets = bounds[ends] if len(pieces) else np.zeros(len(ids) + 1, np.int64)
    body = pieces.buffers()[2] or pa.py_buffer(b"")
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), body]).cast(pa.binary())


def decode(ids: Column, spark: SparkSession, ranks: dict[bytes, int]) -> Column:
    """The bytes behind each list of token ids."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = spark.sparkContext.broadcast(tokens)

    @F.arrow_udf("binary")
    def joined(lists: pa.Array) -> pa.Array:
        known = pa.array(shared.value, pa.large_binary())
        parts = [decode_batch(lists.slice(at, DECODED_AT_ONCE), known) for at in range(0, len(lists), DECODED_AT_ONCE)]
        return pa.concat_arrays(parts or [pa.array([], pa.binary())])

    return joined.asNondeterministic()(ids)


def with_tokens(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", into: str = "ids") -> DataFrame:
    """docs with the token ids of a text column in a column named by `into`, which replaces one of that name."""
    return docs.withColumn(into, encode(docs[text], docs.sparkSession, ranks))
