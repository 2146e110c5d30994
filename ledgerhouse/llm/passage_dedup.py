"""Removal of passages that occur earlier in the corpus, byte for byte.

Every byte covered by a stretch of LENGTH bytes that also starts earlier (in a document
with a smaller doc_id, or further up in the same one) is removed. This is what sorting all
suffixes would find, but only selected positions are grouped, by hashes of what follows. Texts that equal
an earlier one as a whole are repeats from end to end and are left out first; they can't be
the earliest place of any stretch. Then:

1. Of each stretch, the SEED bytes with the least hash represent it. Neighbouring stretches
   mostly share theirs, so one position in about 30 stands for all. Equal stretches
   have equal seeds at the same offset, so nothing is missed.
2. Positions are ranked by their seed. Those with a unique rank leave.
3. The others are ranked again by everything their stretches cover. All but the first of
   equal ones are repeats.
4. Where one seed is left with different surroundings, which is at the edges of shared
   passages, blocks of eight stretches are ranked by the core that the eight have in common, and
   again those with a unique rank leave. Of the rest, each stretch is compared by itself.

Ranks are 64-bit hashes, so that no global order has to be kept. A removal takes equality in
a second hash or in the bytes around the core too.
Groups are only aggregated and joined, so that none has to fit into a task.

Defined results: null and empty texts and those under LENGTH bytes stay as they are. Rows
with one doc_id are one document: of equal stretches at the same offset in them, none is
earlier. A null doc_id is replaced by a negative number derived from the text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.textbatch import TextBatch, runs
from ledgerhouse.llm.work import document_key, small_side, stored

LENGTH = 100
SEED = 40
PIECE_BYTES = 1 << 20
#: Low bits of a place that tell apart the texts of a repeated doc_id; the offset is above them.
TAG_BITS = 20


def seeds(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of so many hashes, the index of its least one, the first of equal ones."""
    best, size = np.arange(len(hashes)), 1
    while size < width:
        step = min(size, width - size)
        left, right = best[:-step], best[step:]
        best = np.where(hashes[right] < hashes[left], right, left)
        size += step
    return best


def groups_of_stretches(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Neighbouring stretches with the same seed: text, offset of the first, how many, distance to the seed, hash of the seed and of all they cover."""
    at = 0
    for part in runs(texts, PIECE_BYTES):
        whole = TextBatch.of(part)
        for low in range(0, len(whole.data) - LENGTH + 1, PIECE_BYTES):
            data = whole.data[low : low + PIECE_BYTES + LENGTH - 1]
            piece = TextBatch(data, np.array([0, len(data)]))
            first = np.arange(len(data) - SEED + 1)
            hashes = piece.span_hashes(first, first + SEED)
            best = seeds(hashes, LENGTH - SEED + 1)
            owner = np.searchsorted(whole.offsets, np.arange(low, low + len(best)), "right") - 1
            inside = np.flatnonzero(np.arange(low + LENGTH, low + LENGTH + len(best)) <= whole.offsets[owner + 1])
            if len(inside):
                seed = best[inside]
                new = np.flatnonzero(np.append(True, seed[1:] != seed[:-1]))
                start, n = inside[new], np.diff(np.append(new, len(inside)))
                text = owner[start]
                covered = piece.span_hashes(start, start + n - 1 + LENGTH)
                yield at + text, start + low - whole.offsets[text], n, seed[new] - start, hashes[seed[new]].view(np.int64), covered.view(np.int64)
        at += len(part)


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, tags = (batch.column(c).to_numpy() for c in ("key", "tag"))
        for text, start, n, lead, seed, covered in groups_of_stretches(batch.column("text")):
            place = (start << TAG_BITS) | tags[text]
            yield pa.record_batch([pa.array(x) for x in (keys[text], place, n, lead, seed, covered)], ["key", "place", "n", "lead", "seed", "covered"])


def blocks_of_eight(data: np.ndarray, start: np.ndarray, n: np.ndarray, lead: np.ndarray) -> tuple[np.ndarray, ...]:
    """The groups of one text cut into blocks of up to eight stretches, at fixed distances from the seed.

    Gives per block the offset of the first stretch, how many there are, the hash of the core
    that all eight have in common, and the bytes before and after it, up to seven each.
    Byte k of either is at bit 8 * k. The top byte of the first says which of the eight there are.
    """
    lowest = (lead - n + 1) // 8
    count = lead // 8 - lowest + 1
    group = np.repeat(np.arange(len(start)), count)
    block = np.arange(len(group)) - np.repeat(np.cumsum(count) - count, count) + lowest[group]
    at = (start + lead)[group] - 8 * block - 7
    low, high = np.maximum(0, start[group] - at), np.minimum(7, (start + n - 1)[group] - at)
    core = TextBatch(data, np.array([0, len(data)])).span_hashes(at + 7, at + LENGTH)
    before, after = low * 8 + high << 56, np.zeros(len(at), np.int64)
    for k in range(7):
        before |= np.where(k >= low, data[np.maximum(at + k, 0)].astype(np.int64) << 8 * k, 0)
        after |= np.where(k < high, data[np.minimum(at + LENGTH + k, len(data) - 1)].astype(np.int64) << 8 * k, 0)
    return at + low, high - low + 1, core.view(np.int64), before, after


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for key, tag, text, groups in zip(*(batch.column(c) for c in ("key", "tag", "text", "groups"))):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            start, *rest = blocks_of_eight(data, *(groups.values.field(c).to_numpy() for c in ("start", "n", "lead")))
            parts.append((np.full(len(start), key.as_py()), (start << TAG_BITS) | tag.as_py(), *rest))
        if parts:
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*parts)], ["key", "place", "n", "core", "before", "after"])


def without(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Per text the bytes outside the removed runs, and these runs, merged where they touch."""
    kept, merged = [], []
    for text, spans in zip(texts, removed):
        body = (text.as_py() or "").encode()
        if spans.as_py():
            start, end = (spans.values.field(c).to_numpy() for c in ("start", "end"))
            order = np.argsort(start, kind="stable")
            start, end = start[order], np.maximum.accumulate(end[order])
            new = np.append(True, start[1:] > end[:-1])
            start, end = start[new], end[np.append(new[1:], True)]
            merged.append([{"start": int(a), "end": int(b)} for a, b in zip(start, end)])
            kept.append(b"".join(body[a:b] for a, b in zip([0, *end], [*start, len(body)])))
        else:
            merged.append([])
            kept.append(body)
    spans = pa.array(merged, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), spans], ["kept", "removed"])


def repeats(found: DataFrame, rank: str, *same: str) -> tuple[DataFrame, DataFrame]:
    """The rows that equal an earlier one in rank and the columns `same`; and the first of each class whose rank has several."""
    rest = [c for c in found.columns if c not in (rank, *same)]
    first = found.groupBy(rank, *same).agg(F.min(F.struct(*rest)).alias("first"), F.count("*").alias("rows"))
    first = stored(first, "first-stretches")
    start = F.shiftright("place", TAG_BITS)
    later = (F.col("key") > F.col("first.key")) | (start > F.shiftright("first.place", TAG_BITS))
    repeated = found.join(first.where("rows > 1"), [rank, *same]).where(later).select("key", "place", "n")
    several = first.groupBy(rank).agg(F.count("*").alias("classes")).where("classes > 1").select(rank)
    return repeated, first.join(several, rank).select(rank, *same, "first.*")


def single_stretches(blocks: DataFrame) -> DataFrame:
    """The stretches of blocks, each with the seven bytes that it has besides the core."""
    each = blocks.selectExpr("*", "explode(sequence(shiftright(before, 59), shiftright(before, 56) & 7)) AS i", "shiftright(before, 59) AS low")
    each = each.selectExpr("*", "shiftleft(1L, CAST(8 * i AS INT)) - 1 AS mask")
    return each.selectExpr(
        "key",
        f"place + shiftleft(i - low, {TAG_BITS}) AS place",
        "1L AS n",
        "core",
        "(after & mask) | (before & (shiftleft(1L, 56) - 1 - mask)) | shiftleft(i, 56) AS others",
    )


def whole_copies(texts: DataFrame) -> DataFrame:
    """All stretches (key, place, n) of each text that equals one with a smaller key."""
    size = F.octet_length("text").cast("long")
    digests = texts.where(size >= LENGTH).select("key", F.col("tag").alias("place"), (size - (LENGTH - 1)).alias("n"), F.md5("text").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last")
    return stored(digests.join(first, "digest").where("key > first").select("key", "place", "n").distinct(), "whole-copies")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, text, kept (the remaining bytes) and removed (start and end byte of each removed run) of every document."""
    tag = F.pmod(F.xxhash64("text"), F.lit(1 << TAG_BITS))
    texts = docs.select("doc_id", document_key().alias("key"), tag.alias("tag"), "text")
    copies = whole_copies(texts)
    different = texts.join(small_side(copies.select("key", F.col("place").alias("tag"))), ["key", "tag"], "left_anti")
    grouped = different.select("key", "tag", "text").mapInArrow(_grouped, "key long, place long, n long, lead long, seed long, covered long")

    shared = stored(grouped.groupBy("seed").agg(F.count("*").alias("rows")).where("rows > 1").select("seed"), "shared-seeds")
    whole, edges = repeats(stored(grouped.join(shared, "seed"), "ranked-stretches"), "seed", "covered")

    edges = edges.groupBy("key", (F.col("place") % (1 << TAG_BITS)).alias("tag")).agg(
        F.collect_list(F.struct(F.shiftright("place", TAG_BITS).alias("start"), "n", "lead")).alias("groups")
    )
    once = texts.join(edges, ["key", "tag"]).select("key", "tag", "text", "groups")
    blocks = stored(once.mapInArrow(_blocks, "key long, place long, n long, core long, before long, after long"), "blocks")
    eights, edges = repeats(blocks, "core", "before", "after")
    single, _ = repeats(stored(single_stretches(edges), "single-stretches"), "core", "others")

    start = F.shiftright("place", TAG_BITS)
    removed = copies.union(whole).union(eights).union(single).groupBy("key", (F.col("place") % (1 << TAG_BITS)).alias("tag")).agg(
        F.collect_list(F.struct(start.alias("start"), (start + F.col("n") + (LENGTH - 1)).alias("end"))).alias("spans")
    )

    @F.arrow_udf("kept binary, removed array<struct<start:long,end:long>>")
    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        return without(texts, removed)

    joined = texts.join(removed, ["key", "tag"], "left")
    return joined.select("doc_id", "text", cut.asNondeterministic()("text", "spans").alias("c")).select("doc_id", "text", "c.*")
