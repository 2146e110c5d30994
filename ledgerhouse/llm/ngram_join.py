"""Similarity join of documents on their word n-grams.

Two texts are linked when the Jaccard similarity of their sets of NGRAM-word runs reaches
THRESHOLD. Candidates come from MinHash bands: each text gets BANDS hashes, each over ROWS
MinHash values, and texts that share one meet. Rows and bands are chosen for RECALL at the
threshold. Texts connected by shared bands form a candidate group. Inside a group every
pair is compared on the full n-gram sets. Groups are cut into blocks of BLOCK_NGRAMS
n-grams or BLOCK_TEXTS texts and each pair of blocks is one unit of work, which returns counts and the edges of
a spanning forest. Pairs of documents never become rows, and no group must fit into a task.

Equal texts count as one text with several documents.

Defined results: words are compared in lower case; a text of fewer than NGRAM words has
one run with all of them; null and wordless texts have no n-grams and are linked to none,
not even to each other. doc_id is the key: rows that repeat one with another text are
in one class and add up their links. A null doc_id is replaced by a negative number derived from the text.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.textbatch import TextBatch
from ledgerhouse.llm.work import connected, document_key, stored

NGRAM = 5
THRESHOLD = 0.8
RECALL = 0.997
MOST_HASHES = 180
BLOCK_NGRAMS = 250_000
#: Most texts of a block, about: comparing two blocks takes memory for the square of their texts.
BLOCK_TEXTS = 1_000
MATRIX_CELLS = 16_000_000


def choose_bands(threshold: float, recall: float, most_hashes: int) -> tuple[int, int]:
    """The longest bands (rows, bands) that reach the recall at the threshold with so many hashes."""
    for rows in range(most_hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows))) if threshold**rows < 1 else 1
        if rows * bands <= most_hashes:
            return rows, bands
    raise ValueError(f"{most_hashes} hashes can't reach a recall of {recall} at {threshold}")


def band_hashes(texts: pa.Array, rows: int, bands: int) -> pa.Array:
    """Per text a list of its band hashes; an empty list without words."""
    seeds = np.random.default_rng(7).integers(1, 1 << 32, (rows * bands, 2), np.uint64).astype(np.uint32) | np.uint32(1)
    lists, sizes = [], []
    for batch in TextBatch.slices(texts, lower=True):
        grams, _, bounds = batch.ngrams(NGRAM, short=True)
        folded = (grams >> np.uint64(32)).astype(np.uint32)
        full = np.diff(bounds) > 0
        sizes.append(full * bands)
        if not full.any():
            continue
        starts, keys = bounds[:-1][full], np.zeros((bands, full.sum()), np.uint64)
        for k, (odd, add) in enumerate(seeds):
            least = np.minimum.reduceat(folded * odd + add, starts)
            keys[k // rows] = keys[k // rows] * np.uint64(0x9E3779B97F4A7C15) + (least ^ (least >> np.uint32(15))) + np.uint64(1)
        lists.append(keys.T.reshape(-1))
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes or [[]]))]).astype(np.int32)
    values = np.concatenate(lists or [np.zeros(0, np.uint64)]).astype(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def ngram_sets(texts: pa.Array) -> pa.Array:
    """Per text the sorted list of its distinct n-gram hashes."""
    lists, sizes = [], []
    for batch in TextBatch.slices(texts, lower=True):
        grams, _, bounds = batch.ngrams(NGRAM, short=True)
        for a, b in zip(bounds[:-1], bounds[1:]):
            lists.append(np.unique(grams[a:b]))
            sizes.append(len(lists[-1]))
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    values = np.concatenate(lists or [np.zeros(0, np.uint64)]).astype(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def similar(grams: np.ndarray, sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of n-gram sets, given end to end, reach the threshold, as a square boolean matrix."""
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    values, at, count = np.unique(grams, return_inverse=True, return_counts=True)
    # An n-gram of one set only adds nothing to an intersection.
    shared = count > 1
    column = np.cumsum(shared) - 1
    owner, at = owner[shared[at]], column[at[shared[at]]]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    common = np.zeros((n, n), np.float32)
    width = max(1, MATRIX_CELLS // n)
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(at, [low, low + width])
        part = np.zeros((n, min(width, int(shared.sum()) - low)), np.float32)
        part[owner[a:b], at[a:b] - low] = 1
        common += part @ part.T
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3


def _compare(nodes: pa.Array, sides: pa.Array, grams: pa.Array, threshold: float) -> pa.Array:
    """Per unit of work: links of each member, and the smallest member it is connected to there."""
    out = []
    for ids, side, sets in zip(nodes, sides, grams):
        ids, side, sets = ids.values.to_numpy(), side.values.to_numpy(), [s.values.to_numpy() for s in sets.values]
        # Repeated rows count once.
        first = np.unique([ids, [s.sum() for s in sets]], axis=1, return_index=True)[1]
        ids, side, sets = ids[first], side[first], [sets[k] for k in first]
        near = similar(np.concatenate(sets), np.array([len(s) for s in sets]), threshold)
        near &= ids[:, None] != ids[None, :]
        # Where two different blocks meet, the pairs within each belong to a unit of its own.
        if side.any():
            near &= side[:, None] != side[None, :]
        root, before = np.arange(len(ids)), None
        while before is None or (root != before).any():
            before = root
            root = np.minimum(root, np.where(near, root[None, :], len(ids)).min(1, initial=len(ids)))
        out.append([{"node": int(a), "links": int(k), "root": int(b)} for a, k, b in zip(ids, near.sum(1), ids[root]) if k])
    return pa.array(out, pa.list_(pa.struct([("node", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])))


def similarity_classes(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per document: doc_id, class_id, n_links, n_copies.

    class_id is the smallest doc_id among all documents connected by links or equal texts;
    n_links counts the other texts linked to this one, n_copies the other documents with
    exactly this text.
    """
    rows, bands = choose_bands(threshold, recall, MOST_HASHES)

    @F.arrow_udf("array<long>")
    def bands_of(texts: pa.Array) -> pa.Array:
        return band_hashes(texts, rows, bands)

    @F.arrow_udf("array<long>")
    def grams_of(texts: pa.Array) -> pa.Array:
        return ngram_sets(texts)

    @F.arrow_udf("array<struct<node:long,links:long,root:long>>")
    def compare(nodes: pa.Array, sides: pa.Array, grams: pa.Array) -> pa.Array:
        return _compare(nodes, sides, grams, threshold)

    texts = docs.select(document_key().alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    digest = F.struct(F.xxhash64("text").alias("h"), F.hash("text").alias("g"), F.length("text").alias("n"))
    signed = stored(texts.select("id", digest.alias("digest"), F.length("text").alias("size"), bands_of("text").alias("bands")), "bands")

    # Equal texts become one node, named by the smallest document.
    worded = signed.where(F.size("bands") > 0)
    classes = stored(worded.groupBy("digest").agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("bands").alias("bands")), "texts")
    keys = classes.select("node", F.posexplode("bands").alias("band", "hash"))
    hubs = keys.groupBy("band", "hash").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = connected(keys.join(hubs, ["band", "hash"]).where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct())

    # For the blocks, five characters count as one n-gram.
    members = groups.join(classes.select("node", "size"), "node")
    blocks = members.groupBy("root").agg(F.ceil(F.greatest(F.sum("size") / (5 * BLOCK_NGRAMS), F.count("*") / BLOCK_TEXTS)).alias("blocks"))
    members = members.join(blocks, "root").select("node", "root", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block"))
    sets = texts.join(members, texts["id"] == members["node"]).select("node", "root", "blocks", "block", grams_of("text").alias("grams"))
    met = sets.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    unit = [F.col("root"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    met = met.select(*unit, "node", F.signum(F.col("block") - F.col("other")).cast("int").alias("side"), "grams")
    units = met.groupBy("root", "low", "high").agg(F.collect_list(F.struct("node", "side", "grams")).alias("m"))
    links = stored(units.select(F.explode(compare("m.node", "m.side", "m.grams")).alias("x")).select("x.*"), "links")

    degree = links.groupBy("node").agg(F.sum("links").alias("n_links"))
    linked = connected(links.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("root", "class")
    nodes = classes.select("digest", "node", "copies").join(linked, "node", "left").join(degree, "node", "left")
    return signed.select("id", "digest").join(nodes, "digest", "left").select(
        F.col("id").alias("doc_id"),
        F.coalesce("class", "node", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.coalesce("copies", F.lit(1)) - 1).alias("n_copies"),
    )


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """The documents without near and exact copies: the smallest doc_id of each class stays, once.

    Different texts that share a doc_id are compared as documents of their own.
    """
    free = "_" * max(map(len, docs.columns))  # longer than any column's name, so that none is overwritten
    row, key = f"{free}row", f"{free}key"
    named = docs.withColumns({key: document_key(), row: F.xxhash64(document_key(), F.coalesce("text", F.lit("")))})
    classes = similarity_classes(named.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "class_id").distinct()
    first = classes.join(named.select(row, key).distinct(), row).groupBy("class_id").agg(F.min(F.struct(key, row)).alias("first"))
    return named.join(first.select(f"first.{row}"), row).dropDuplicates([row]).select(*docs.columns)
