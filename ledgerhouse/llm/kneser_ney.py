"""Interpolated Kneser-Ney models of letters, one per class of texts, in sorted hash arrays.

Texts are read as lower-case letters with single spaces between words. A run of ORDER
letters is packed into one 64-bit number, the oldest letter highest, so that its shorter
ends and its context are a mask and a shift away. Runs are counted where the texts lie;
only their counts travel. Every run and every class counts, whatever the size of the corpus.

Models of at most LOCAL_CELLS probabilities are broadcast to the texts. Larger ones stay
spread over the cluster: texts are packed in slices, and a join gives each slice the
probabilities of just the runs that occur in it. Both ways give the same measures.
"""

from collections.abc import Callable, Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerhouse.llm.textbatch import runs
from ledgerhouse.llm.work import stored

ORDER = 5
BITS = 12
#: Probabilities (runs times classes) that are broadcast at most, at four bytes each.
LOCAL_CELLS = 32_000_000
#: Bytes of text that share one table of probabilities.
SHARED_BYTES = 16 << 20
#: Parts of models that aren't broadcast.
PARTS = 1024
#: Runs of up to this length are known to every part of a model.
SHORT = 2


@cache
def letter_table() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The packed run that ends at each letter or space, and per text the range of its runs."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    offsets = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))]).astype(np.int64)
    letters = letter_table()[points]
    keep = letters.copy()
    keep[1:] |= letters[:-1]
    starts = offsets[:-1][offsets[:-1] < len(points)]
    keep[starts] = letters[starts]
    codes = np.where(letters, points % ((1 << BITS) - 1) + 1, 0)[keep].astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
    # Before each text stand ORDER - 1 spaces.
    places = np.arange(len(codes)) + np.repeat(np.arange(1, len(texts) + 1) * (ORDER - 1), np.diff(offsets))
    padded = np.zeros(len(codes) + len(texts) * (ORDER - 1), np.int64)
    padded[places] = codes
    packed = padded.copy()
    for k in range(1, ORDER):
        packed[k:] |= padded[:-k] << (BITS * k)
    return packed[places], offsets


def count_runs(labelled: DataFrame) -> DataFrame:
    """(label, gram, n) over all texts of (label, text)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").dictionary_encode()
            parts = [[] for _ in labels.dictionary]
            at = 0
            for texts in runs(batch.column("text")):
                grams, offsets = letter_runs(texts)
                owner = np.repeat(labels.indices.to_numpy()[at : at + len(texts)], np.diff(offsets))
                at += len(texts)
                for k in np.unique(owner):
                    parts[k].append(pd.Series(grams[owner == k]).value_counts(sort=False))
            for label, counts in zip(labels.dictionary, parts):
                if counts:
                    total = pd.concat(counts).groupby(level=0, sort=False).sum()
                    columns = [pa.array([label.as_py()] * len(total), pa.string()), pa.array(total.index.to_numpy()), pa.array(total.to_numpy())]
                    yield pa.record_batch(columns, ["label", "gram", "n"])

    return labelled.select("label", "text").mapInArrow(counted, "label string, gram long, n long").groupBy("label", "gram").agg(F.sum("n").alias("n"))


def ends(grams: np.ndarray, order: int) -> np.ndarray:
    """The last letters of each run."""
    return grams & ((1 << (BITS * order)) - 1)


def discount(ones: int, twos: int) -> float:
    """What is taken off each count, from the numbers of runs seen once and twice."""
    return min(0.95, max(0.1, ones / (ones + 2 * twos))) if ones else 0.1


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


class Level:
    """The sorted runs of one length with their counts, and the totals of their contexts."""

    def __init__(self, grams: np.ndarray, n: np.ndarray, taken: float | None = None):
        self.grams, self.n = grams, n
        self.discount = discount((n == 1).sum(), (n == 2).sum()) if taken is None else taken
        self.contexts, first = np.unique(grams >> BITS, return_index=True)
        self.total = np.add.reduceat(n, first) if len(n) else n
        self.types = np.diff(np.append(first, len(grams)))

    def refine(self, wanted: np.ndarray, p: np.ndarray) -> np.ndarray:
        """Probabilities of the last letters of runs, given those after one letter less."""
        if not len(self.grams):
            return p
        context, seen = _find(self.contexts, wanted >> BITS)
        at, known = _find(self.grams, wanted)
        own = np.where(known, self.n[at] - self.discount, 0)
        return np.where(seen, (own + self.discount * self.types[context] * p) / self.total[context], p)


class Basis:
    """What all parts of the models share: classes, discounts and the counts of short runs.

    Shorter runs count once for each letter that they were seen to follow. With
    `share_backoff` these counts are taken over all classes together.
    """

    def __init__(self, counts: DataFrame, share_backoff: bool):
        self.shared = share_backoff
        below = counts.select(F.lit("").alias("label") if share_backoff else F.col("label"), "gram").distinct()
        levels = {ORDER: counts}
        for order in range(ORDER - 1, SHORT - 1, -1):
            end = F.col("gram").bitwiseAND(F.lit((1 << (BITS * order)) - 1))
            levels[order] = below = below.groupBy("label", end.alias("gram")).agg(F.count("*").alias("n"))
        tallies = [
            level.groupBy("label").agg(F.lit(order).alias("order"), F.count_if(F.col("n") == 1).alias("ones"), F.count_if(F.col("n") == 2).alias("twos"), F.count("*").alias("runs"))
            for order, level in levels.items()
            if order > SHORT
        ]
        rows = reduce(DataFrame.union, tallies).collect()
        self.discounts = {(r.label, r.order): discount(r.ones, r.twos) for r in rows}
        self.labels = sorted(r.label for r in rows if r.order == ORDER)
        self.runs = sum(r.runs for r in rows if r.order == ORDER)
        # At most one row for each pair of letters and class, however large the corpus.
        pairs = levels[SHORT].orderBy("label", "gram").toPandas()
        self.short = {}
        for label, own in pairs.groupby("label"):
            grams, n = own.gram.to_numpy(), own.n.to_numpy()
            self.short[label] = [Level(*np.unique(ends(grams, 1), return_counts=True)), Level(grams, n)]


class Models:
    """The models of all classes, from all counted runs or from all that share the two letters before their last."""

    def __init__(self, basis: Basis, labels: pa.ChunkedArray, grams: np.ndarray, n: np.ndarray):
        self.labels, self.classes = basis.labels, []
        self.known, self.table = np.unique(grams), None
        for label in basis.labels:
            mine = np.flatnonzero(pc.equal(labels, label).to_numpy())
            mine = mine[np.argsort(grams[mine])]
            levels = [Level(grams[mine], n[mine], basis.discounts[label, ORDER])]
            source, below = ("", self.known) if basis.shared else (label, grams[mine])
            for order in range(ORDER - 1, SHORT, -1):
                below, types = np.unique(ends(below, order), return_counts=True)
                levels.insert(0, Level(below, types, basis.discounts[source, order]))
            self.classes.append([*basis.short[source], *levels])

    def evaluate(self, grams: np.ndarray) -> np.ndarray:
        """Log probabilities: a row for each class, a column for each run."""
        out = np.zeros((len(self.classes), len(grams)), np.float32)
        for row, levels in zip(out, self.classes):
            p = np.full(len(grams), 1 / (1 << BITS))
            for order, level in enumerate(levels, 1):
                p = level.refine(ends(grams, order), p)
            row[:] = np.log(p)
        return out

    def with_table(self) -> "Models":
        """Remembers the log probabilities of all counted runs."""
        self.table = self.evaluate(self.known)
        return self

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return self.evaluate(grams)
        at, seen = _find(self.known, grams)
        out = self.table[:, at]
        if not seen.all():
            out[:, ~seen] = self.evaluate(grams[~seen])
        return out


#: From texts and a function that gives the log probabilities of runs, a struct for each text.
Measure = Callable[[pa.Array, Callable[[np.ndarray], np.ndarray], list[str]], pa.StructArray]


def _in_parts(texts: pa.Array, measure: Measure, logs: Callable[[np.ndarray], np.ndarray], labels: list[str]) -> pa.Array:
    parts = [measure(part, logs, labels) for part in runs(texts)]
    return pa.concat_arrays(parts) if parts else measure(texts, logs, labels)


def measured(docs: DataFrame, learn: Column, measure: Measure, fields: str, share_backoff: bool = False, local_cells: int = LOCAL_CELLS) -> DataFrame:
    """docs with a struct `measures` in place of the text; the models learn from (label, text) of the rows where `learn` holds."""
    counts = stored(count_runs(docs.where(learn & F.col("label").isNotNull())), "letter-runs")
    basis = Basis(counts, share_backoff)
    if basis.runs * len(basis.labels) > local_cells:
        return _measured_by_join(docs, counts, basis, measure, fields)
    rows = counts.toArrow()
    models = docs.sparkSession.sparkContext.broadcast(Models(basis, rows["label"], rows["gram"].to_numpy(), rows["n"].to_numpy()).with_table())

    @F.arrow_udf(fields)
    def measures(texts: pa.Array) -> pa.Array:
        return _in_parts(texts, measure, models.value.log_probabilities, models.value.labels)

    return docs.withColumn("measures", measures.asNondeterministic()("text")).drop("text")


def _measured_by_join(docs: DataFrame, counts: DataFrame, basis: Basis, measure: Measure, fields: str) -> DataFrame:
    """As `measured`, with models of any size: each slice of texts gets the probabilities of its own runs."""
    shared = docs.sparkSession.sparkContext.broadcast(basis)

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in runs(batch.column("text"), SHARED_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(batch.slice(at, len(texts)))
                at += len(texts)
                grams = np.unique(np.concatenate([pd.unique(letter_runs(part)[0]) for part in runs(texts)]))
                columns = [pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary()), pa.array([grams], pa.list_(pa.int64()))]
                yield pa.record_batch(columns, ["slice", "rows", "grams"])
                number += 1

    def evaluated(part: pa.Table) -> pa.Table:
        labels, grams, n = part["label"], part["gram"].to_numpy(), part["n"].to_numpy()
        counted = n > 0
        wanted = grams[~counted]
        logs = Models(shared.value, labels.filter(pa.array(counted)), grams[counted], n[counted]).evaluate(wanted)
        lists = pa.ListArray.from_arrays(np.arange(len(wanted) + 1, dtype=np.int32) * len(logs), logs.T.ravel())
        return pa.table({"gram": wanted, "logs": lists})

    def joined(texts: pa.Table, table: pa.Table) -> pa.Table:
        order = np.argsort(table["gram"].to_numpy())
        grams = table["gram"].to_numpy()[order]
        values = table["logs"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        logs = values.reshape(len(grams), len(shared.value.labels))[order].T
        rows = pa.ipc.open_stream(texts["rows"][0].as_buffer()).read_all()
        measures = _in_parts(rows["text"].combine_chunks(), measure, lambda g: logs[:, np.searchsorted(grams, g)], shared.value.labels)
        return rows.drop_columns("text").append_column("measures", measures)

    slices = stored(docs.mapInArrow(sliced, "slice long, rows binary, grams array<long>"), "slices")
    needed = slices.select(F.col("slice").alias("reader"), F.explode("grams").alias("gram"))
    both = counts.select("label", "gram", "n").union(needed.select(F.lit(None).cast("string"), "gram", F.lit(0).cast("long")).distinct())
    before_last = F.shiftright("gram", BITS).bitwiseAND(F.lit((1 << (2 * BITS)) - 1))
    logs = both.groupBy(F.pmod(F.xxhash64(before_last), F.lit(PARTS)).alias("part")).applyInArrow(evaluated, "gram long, logs array<float>")
    tables = needed.join(logs, "gram")
    schema = StructType([*docs.drop("text").schema.fields, *StructType.fromDDL(f"measures struct<{fields}>").fields])
    return slices.select("slice", "rows").groupBy("slice").cogroup(tables.groupBy("reader")).applyInArrow(joined, schema)


def per_run(logs: Callable[[np.ndarray], np.ndarray], grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probabilities of the distinct runs, and for each run its column there."""
    codes, distinct = pd.factorize(grams)
    return logs(distinct), codes
