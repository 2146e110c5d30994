"""Toxicity of texts by two Kneser-Ney letter models that share their backoff counts.

The evidence of a passage is its toxic minus its ordinary log-likelihood per letter, times
the root of its length up to FULL_WEIGHT letters: a short passage must differ more. Every
word, every window of a few words and the whole text are compared, and the strongest decides,
so that neither one insult in a long text nor a threat in ordinary words is diluted.

The evidence at which both classes are equally likely is fitted on labelled texts that the
models don't learn from, one in CALIBRATION_SHARE. Defined results: a text without letters
scores as an ordinary one, and so does every text if a class is missing; repeated rows score
alike. Columns of the input named `score` are replaced.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.kneser_ney import LOCAL_CELLS, letter_runs, measured, per_run
from ledgerhouse.llm.work import stored

#: Words in the compared windows.
WINDOWS = (1, 2, 4, 8)
#: Letters beyond which a passage gains no more weight by its length.
FULL_WEIGHT = 64
#: One labelled text in so many, chosen by its hash, sets the even point.
CALIBRATION_SHARE = 5
#: The even point where fewer toxic texts than this are set aside.
EVEN, LEAST_TOXIC = 5.0, 50
#: Steps of evidence in which the even point is sought.
STEP = 0.1


def strongest(texts: pa.Array, logs: Callable[[np.ndarray], np.ndarray], labels: list[str]) -> pa.StructArray:
    """The strongest evidence in each text; null without letters."""
    out = np.full(len(texts), np.nan)
    grams, offsets = letter_runs(texts)
    if len(labels) == 2 and len(grams):
        table, codes = per_run(logs, grams)
        sums = np.concatenate([[0], np.cumsum((table[1] - table[0])[codes], dtype=np.float64)])
        first = np.ones(len(grams), bool)
        first[1:] = (grams[:-1] & 4095) == 0
        first[offsets[:-1][offsets[:-1] < len(grams)]] = True
        starts = np.flatnonzero(first)
        bounds = np.searchsorted(starts, offsets)
        full = bounds[1:] > bounds[:-1]
        text_end = np.repeat(offsets[1:], np.diff(bounds))
        edges = np.append(starts, len(grams))

        def evidence(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            return (sums[end] - sums[start]) / (end - start) * np.sqrt(np.minimum(end - start, FULL_WEIGHT))

        best = evidence(offsets[:-1][full], offsets[1:][full])
        for words in WINDOWS:
            # A window at the end of a text is cut there.
            end = np.minimum(edges[np.minimum(np.arange(len(starts)) + words, len(starts))], text_end)
            best = np.maximum(best, np.maximum.reduceat(evidence(starts, end), bounds[:-1][full]))
        out[full] = best
    return pa.StructArray.from_arrays([pa.array(out, from_pandas=True)], ["evidence"])


def even_point(known: DataFrame) -> float:
    """The evidence that separates (label, evidence) with the fewest errors; the middle where several do."""
    steps = known.groupBy(F.floor(F.col("evidence") / STEP).alias("step")).agg(F.count_if(F.col("label") == "1").alias("toxic"), F.count_if(F.col("label") == "0").alias("ordinary"))
    counts = steps.where("step IS NOT NULL").orderBy("step").toPandas()
    if counts.toxic.sum() < LEAST_TOXIC or not counts.ordinary.sum():
        return EVEN
    # Errors if the even point is the lower edge of each step: toxic texts below it, ordinary ones from it on.
    errors = (counts.toxic.cumsum() - counts.toxic + counts.ordinary[::-1].cumsum()[::-1]).to_numpy()
    at = int(errors.argmin())
    lower = counts.step[at - 1] + 1 if at else counts.step[at]
    return float(STEP * (lower + counts.step[at]) / 2)


def with_toxicity(docs: DataFrame, local_cells: int = LOCAL_CELLS) -> DataFrame:
    """docs with a `score` from 0 to 1 in place of `text` and `label`, learned from the rows with label 0 or 1."""
    others = [c for c in docs.columns if c not in ("text", "label", "score")]
    aside = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_SHARE)) == 0
    label = F.when(F.col("label").isin("0", "1"), F.col("label"))
    rows = docs.select(F.struct(*others or [F.lit(0)]).alias("row"), aside.alias("aside"), label.alias("label"), "text")
    judged = stored(measured(rows, ~F.col("aside"), strongest, "evidence double", share_backoff=True, local_cells=local_cells), "toxicity")
    even = even_point(judged.where("aside AND label IS NOT NULL").select("label", "measures.evidence"))
    evidence = F.coalesce("measures.evidence", F.lit(even - EVEN))
    return judged.select(*[F.col("row")[c].alias(c) for c in others], (1 / (1 + F.exp(F.greatest(F.lit(-30.0), F.lit(even) - evidence)))).alias("score"))
