"""Language of texts by one Kneser-Ney letter model per language.

The language with the lowest cross-entropy per letter wins. A text that even this language
explains worse than nearly all of its own texts is marked as rejected: it is probably in a
language that was not learned, or no language at all. The limit of each language is read
off labelled texts that its model doesn't learn from, one in CALIBRATION_SHARE.

Defined results: a text that is null or has no letter is `und` with score 0 and rejected; so
is every text if nothing was learned. A language without calibration texts rejects nothing.
Columns of the input that bear the name of a result are replaced.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.kneser_ney import LOCAL_CELLS, letter_runs, measured, per_run
from ledgerhouse.llm.work import stored

UNKNOWN = "und"
#: Letters' worth of evidence behind a score; more would push every score to 1.
EVIDENCE = 20
#: One labelled text in so many, chosen by its hash, calibrates the rejection.
CALIBRATION_SHARE = 10
#: Share of a language's own texts that its limit lets through, and the slack above it for unseen texts.
ACCEPTED, SLACK = 0.999, 1.1

RESULT = ["lang_pred", "score", "cross_entropy", "rejected"]


def guess(texts: pa.Array, logs: Callable[[np.ndarray], np.ndarray], labels: list[str]) -> pa.StructArray:
    """Best language of each text, its score from 0 to 1 and its nats per letter."""
    grams, offsets = letter_runs(texts)
    size = np.diff(offsets)
    lettered = (size > 0) & (len(labels) > 0)
    entropy = np.zeros((max(1, len(labels)), len(texts)))
    if lettered.any():
        table, codes = per_run(logs, grams)
        for k, row in enumerate(table):
            entropy[k, lettered] = -np.add.reduceat(row[codes], offsets[:-1][lettered], dtype=np.float64) / size[lettered]
    best, least = entropy.argmin(0), entropy.min(0)
    share = 1 / np.exp(EVIDENCE * np.clip(least - entropy, -30, 0)).sum(0)
    names = pa.array([labels[k] if ok else UNKNOWN for k, ok in zip(best, lettered)], pa.string())
    return pa.StructArray.from_arrays([names, pa.array(np.where(lettered, share, 0.0)), pa.array(least)], RESULT[:3])


def with_language(docs: DataFrame, local_cells: int = LOCAL_CELLS) -> DataFrame:
    """docs with the columns RESULT in place of `text` and `label`, learned from the rows whose label isn't null."""
    others = [c for c in docs.columns if c not in ("text", "label", *RESULT)]
    aside = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_SHARE)) == 0
    rows = docs.select(F.struct(*others or [F.lit(0)]).alias("row"), aside.alias("aside"), "label", "text")
    guessed = stored(measured(rows, ~F.col("aside"), guess, "lang_pred string, score double, cross_entropy double", local_cells=local_cells), "languages")
    own = guessed.where("aside AND label = measures.lang_pred")
    limits = own.groupBy("label").agg((SLACK * F.percentile_approx("measures.cross_entropy", ACCEPTED)).alias("limit"))
    limits = limits.withColumnRenamed("label", "learned")
    too_far = F.coalesce(F.col("measures.cross_entropy") > F.col("limit"), F.lit(False))
    rejected = (F.col("measures.lang_pred") == UNKNOWN) | too_far
    return guessed.join(limits, F.col("measures.lang_pred") == F.col("learned"), "left").select(*[F.col("row")[c].alias(c) for c in others], "measures.*", rejected.alias("rejected"))
