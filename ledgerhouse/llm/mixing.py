"""Interleaving of sources by target weights.

The characters of each source are cut into blocks of equal size. Every slot of the mixed
order takes one block. The target is a steady flow in which each source that still has
blocks gets its exact weight's share of every slot; when one is used up, the others share
its part. A block may be placed from the slot on in which the flow starts it, and is due by
the slot in which the flow ends it; among the blocks that may be placed, the earliest due
goes first. So every source stays less than one block away from its target. No document is
dropped or repeated.

Orders of more than STRETCH_BLOCKS blocks are cut into stretches. The flow says exactly which
characters of each source belong to a stretch, so no deviation is carried into the next one,
and each is scheduled by a task of its own. The last block of a source in a stretch may be
shorter than the others. What the driver holds grows with the stretches, not with the blocks.

Within a source the order is random but fixed by the seed. Block numbers come from
character counts per bucket of documents, summed up over the buckets, so a source may hold
any share of the rows without meeting in one task.

Defined results: null is a source of its own; a null or empty text counts as one character;
repeated rows are all kept; where weights are given, the sources without one share the least.
"""

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.llm.work import document_key, stored

BLOCK_CHARS = 100_000
BUCKET_ROWS = 10_000
#: Blocks that one task schedules.
STRETCH_BLOCKS = 1_000_000
#: Blocks of a source in one row of the plan.
SPAN = 100
#: A plan of at most so many blocks, of twelve bytes each, is broadcast.
BROADCAST_BLOCKS = 5_000_000
#: Weights follow the size of a source to this power, which lifts small sources.
TEMPER = 0.7
OTHERS = "(other sources)"
RESULT = ["mix_source", "mix_block", "mix_slot", "mix_phase", "mix_offset"]


def flow(size: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(times, given): how much all sources have given together by each time at which one is used up.

    By time t, a source has given min(weight * t, size).
    """
    order = np.argsort(size / weight, kind="stable")
    ends = (size / weight)[order]
    flowing = np.cumsum(weight[order][::-1])[::-1]
    given = np.cumsum(size[order]) - size[order] + ends * flowing
    return np.append(0, ends), np.append(0, given)


def positive(weight: np.ndarray) -> np.ndarray:
    """The weights, with next to nothing in place of zero."""
    return np.where(weight > 0, weight, weight[weight > 0].min(initial=1.0) * 1e-9)


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> dict[str, np.ndarray]:
    """The slot of every block of each source; a source of weight 0 comes after the others."""
    names = sorted(s for s in blocks if blocks[s])
    if not names:
        return {}
    size, weight = np.array([blocks[s] for s in names]), np.array([weights[s] for s in names], float)
    weight = positive(weight)
    times, given = flow(size, weight)
    bounds = [np.interp(np.arange(n + 1) / w, times, given) for n, w in zip(size, weight)]
    # Rounding errors of the flow must not move a bound that is a whole slot.
    release = [np.floor(b[:-1] + 1e-6).astype(np.int64) for b in bounds]
    due = [np.ceil(b[1:] - 1e-6).astype(np.int64) for b in bounds]
    slots = [np.zeros(n, np.int64) for n in size]
    waiting, ready = [(0, i, 0) for i in range(len(names))], []
    for slot in range(int(size.sum())):
        while waiting and (waiting[0][0] <= slot or not ready):
            _, i, k = heapq.heappop(waiting)
            heapq.heappush(ready, (int(due[i][k]), i, k))
        _, i, k = heapq.heappop(ready)
        slots[i][k] = slot
        if k + 1 < size[i]:
            heapq.heappush(waiting, (int(release[i][k + 1]), i, k + 1))
    return dict(zip(names, slots))


def stretches(chars: dict[str, int], weights: dict[str, float], block_chars: int, most_blocks: int) -> tuple[np.ndarray, list[dict]]:
    """Where each source (in sorted order) is cut, and what each stretch has to schedule."""
    names = sorted(chars)
    if not names:
        return np.zeros((0, 1), np.int64), []
    size, weight = np.array([chars[s] for s in names]), positive(np.array([weights[s] for s in names], float))
    times, given = flow(size, weight)
    count = -(-int(size.sum()) // (block_chars * most_blocks))
    until = np.interp(np.arange(count + 1) * float(block_chars * most_blocks), given, times)
    flowed = np.minimum(until, (size / weight)[:, None])
    cuts = np.minimum(np.rint(flowed * weight[:, None]).astype(np.int64), size[:, None])
    cuts[:, -1] = size
    blocks = -(-np.diff(cuts) // block_chars)
    # Weights by which the blocks of a source take as long as its characters do in the flow.
    rates = blocks / np.maximum(np.diff(flowed), np.finfo(float).tiny ** 0.5)
    first = np.cumsum(blocks, axis=1) - blocks
    rows, slot = [], 0
    for k in range(count):
        here = np.flatnonzero(blocks[:, k])
        rows.append({
            "stretch": k, "first_slot": slot, "used_up": int((cuts[:, k] == size).sum()), "sources": [names[i] for i in here],
            "blocks": blocks[here, k].tolist(), "rates": rates[here, k].tolist(), "first_blocks": first[here, k].tolist(),
            "ends": (cuts[here, k + 1] == size[here]).tolist(),
        })
        slot += int(blocks[:, k].sum())
    return cuts[:, :-1], rows


STRETCH = "stretch long, first_slot long, used_up int, sources array<string>, blocks array<long>, rates array<double>, first_blocks array<long>, ends array<boolean>"
PLAN = "mix_source string, _stretch long, _span long, _first_block long, _slots array<long>, _phases array<int>"


def scheduled(batches):
    """Schedule each stretch: rows of SPAN blocks of a source, with their slots and how many sources were used up before each."""
    for batch in batches:
        for row in batch.to_pylist():
            slots = schedule(dict(zip(row["sources"], row["blocks"])), dict(zip(row["sources"], row["rates"])))
            last = np.sort([slots[s][-1] for s, ends in zip(row["sources"], row["ends"]) if ends])
            for source, first in zip(row["sources"], row["first_blocks"]):
                own = slots[source]
                spans = range(0, len(own), SPAN)
                phases = (row["used_up"] + np.searchsorted(last, own)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "mix_source": pa.array([source] * len(spans), pa.string()),
                    "_stretch": pa.array([row["stretch"]] * len(spans), pa.int64()),
                    "_span": pa.array([at // SPAN for at in spans], pa.int64()),
                    "_first_block": pa.array([first] * len(spans), pa.int64()),
                    "_slots": pa.array([own[at : at + SPAN] + row["first_slot"] for at in spans], pa.list_(pa.int64())),
                    "_phases": pa.array([phases[at : at + SPAN] for at in spans], pa.list_(pa.int32())),
                })


def interleave(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS, seed: int = 0, stretch_blocks: int = STRETCH_BLOCKS) -> DataFrame:
    """docs with RESULT: source, block, slot and phase of each, and where in its block it starts.

    Sorted by mix_slot and mix_offset the documents are in mixed order. Without weights,
    each source gets its size to the power TEMPER. Where weights are given, the sources
    without one share the least. Columns of docs that are named like a result are replaced.
    """
    # The columns of this job start with an underscore; those of docs that do so too step aside.
    free = "_" * max(map(len, docs.columns))
    aside = {c: f"{free}{c}" for c in docs.columns if c.startswith("_")}
    columns = [F.col(aside.get(c, c)).alias(c) for c in docs.columns if c not in RESULT]
    docs = docs.withColumnsRenamed(aside)
    source = F.coalesce(F.col("source").cast("string"), F.lit("(no source)"))
    chars = F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1)).cast("long")
    random = F.xxhash64(document_key(), F.lit(seed))
    buckets = docs.count() // BUCKET_ROWS + 1
    sized = docs.withColumns({"mix_source": source, "_chars": chars, "_random": random, "_bucket": F.pmod(random, F.lit(buckets))})

    totals = stored(sized.groupBy("mix_source", "_bucket").agg(F.sum("_chars").alias("n")), "sizes")
    pooled = F.col("mix_source")
    if weights is not None:
        pooled = F.when(pooled.isin(list(weights)), pooled).otherwise(OTHERS)
        totals = totals.groupBy(pooled.alias("mix_source"), "_bucket").agg(F.sum("n").alias("n"))

    sums = {r.mix_source: r.n for r in totals.groupBy("mix_source").agg(F.sum("n").alias("n")).collect()}
    if weights is None:
        shares = {s: n**TEMPER for s, n in sums.items()}
    else:
        shares = {s: weights.get(s, min(weights.values(), default=1.0)) for s in sums}
    cuts, rows = stretches(sums, shares, block_chars, stretch_blocks)
    spark = docs.sparkSession
    plan = spark.createDataFrame(rows, STRETCH).repartition(max(len(rows), 1), "stretch").mapInArrow(scheduled, PLAN)
    if sum(sum(row["blocks"]) for row in rows) <= BROADCAST_BLOCKS:
        plan = F.broadcast(plan)
    cut = spark.createDataFrame([(s, own.tolist()) for s, own in zip(sorted(sums), cuts)], "mix_source string, _cuts array<long>")

    before = Window.partitionBy("mix_source").orderBy("_bucket")
    starts = totals.select("mix_source", "_bucket", "n", (F.sum("n").over(before) - F.col("n")).alias("_start")).join(cut, "mix_source")
    # Of the cuts of its source, a bucket needs the last one before it and those within it.
    passed = F.size(F.filter("_cuts", lambda c: c <= F.col("_start")))
    within = F.filter("_cuts", lambda c: (c > F.col("_start")) & (c < F.col("_start") + F.col("n")))
    near = F.concat(F.array(F.get("_cuts", passed - 1)), within)
    starts = starts.select("mix_source", "_bucket", "_start", (passed - 1).alias("_passed"), near.alias("_near"))
    inside = Window.partitionBy("mix_source", "_bucket").orderBy("_random", "_chars").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("mix_source", pooled).withColumn("_end", F.sum("_chars").over(inside))
    placed = placed.join(starts, ["mix_source", "_bucket"])
    at = F.col("_start") + F.col("_end") - F.col("_chars")
    nth = F.size(F.filter("_near", lambda c: c <= F.col("_at"))) - 1
    placed = placed.withColumn("_at", at).withColumn("_nth", nth)
    begun = F.col("_at") - F.get("_near", F.col("_nth"))
    placed = placed.withColumns({"_stretch": (F.col("_passed") + F.col("_nth")).cast("long"), "_block": F.floor(begun / block_chars), "mix_offset": begun % block_chars})
    mixed = placed.withColumn("_span", F.floor(F.col("_block") / SPAN)).join(plan, ["mix_source", "_stretch", "_span"])
    place = (F.col("_block") % SPAN).cast("int")
    mixed = mixed.withColumns({"mix_block": F.col("_first_block") + F.col("_block"), "mix_slot": F.get("_slots", place), "mix_phase": F.get("_phases", place)})
    return mixed.select(*columns, *RESULT)


def in_mixed_order(docs: DataFrame, **options) -> DataFrame:
    """The documents of `interleave`, sorted into their mixed order."""
    return interleave(docs, **options).orderBy("mix_slot", "mix_offset")
