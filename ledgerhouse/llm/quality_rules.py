"""Quality rules for documents, run as a short-circuit cascade.

Every text is measured (words, symbols, repeated lines, words in repeated passages). Texts
that are too short or mostly repetition are rejected outright. The others pass through a
cascade of further rules. A rule sees only texts that no earlier rule rejected, so the
order decides what the cascade costs, never what it keeps: rules run by rejections per
second of work, as estimated on a sample.

Defined results: a null text counts as empty, has no words and is rejected; repeated rows
get equal verdicts; other columns pass through untouched, also one named like a result.
"""

import time
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.textbatch import TextBatch, segment_sum

LEAST_WORDS = 20
WINDOW_WORDS = 8
MOST_REPEATED = 0.30
SAMPLE_TEXTS = 400
SAMPLE_TEXT_CHARS = 50_000

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean"
)


def _table(chars: str) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(chars.encode())] = 1
    return table


SYMBOLS = _table("#*$%&|<>")
UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = UPPER | _table("abcdefghijklmnopqrstuvwxyz")
LETTERS[0xC3:0xF5] = 1
#: First bytes of code points that are not white space.
CHARACTERS = np.ones(256, np.uint8)
CHARACTERS[[9, 10, 11, 12, 13, 32]] = 0
CHARACTERS[0x80:0xC0] = 0


def repeated_lines(batch: TextBatch) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of it."""
    cuts = np.flatnonzero(batch.data == 10)
    starts = np.sort(np.concatenate([batch.offsets[:-1], cuts + 1]))
    text = np.searchsorted(batch.offsets, starts, "right") - 1
    ends = np.concatenate([starts[1:], batch.offsets[-1:]])
    # A line ends before its line break, or where its text ends.
    broken = np.isin(ends - 1, cuts) & (ends > starts)
    ends = ends - broken
    words = batch.words()[0]
    has_word = np.searchsorted(words, ends) > np.searchsorted(words, starts)
    text, hashes = text[has_word], batch.span_hashes(starts[has_word], ends[has_word])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    again = (text[1:] == text[:-1]) & (hashes[1:] == hashes[:-1])
    return np.bincount(text[1:][again], minlength=len(batch))


def repeated_words(batch: TextBatch) -> np.ndarray:
    """Per text, the words inside any run of WINDOW_WORDS words that it has twice or more."""
    grams, first, bounds = batch.ngrams(WINDOW_WORDS)
    ranges = batch.words()[2]
    text = np.repeat(np.arange(len(batch), dtype=np.uint64), np.diff(bounds))
    keys = grams ^ (text * np.uint64(0xC2B2AE3D27D4EB4F))
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    twice = first[order[same[1:] | same[:-1]]]
    steps = np.zeros(ranges[-1] + WINDOW_WORDS + 1, np.int64)
    steps[:-WINDOW_WORDS] += np.bincount(twice, minlength=ranges[-1] + 1)
    steps[WINDOW_WORDS:] -= np.bincount(twice, minlength=ranges[-1] + 1)
    return segment_sum(np.cumsum(steps)[: ranges[-1]] > 0, ranges)


@dataclass(frozen=True)
class Rule:
    """A named test; `rejects` tells for each text of a batch whether it fails."""

    name: str
    rejects: Callable[[TextBatch], np.ndarray]


def _word_count(batch: TextBatch) -> np.ndarray:
    return np.diff(batch.words()[2])


RULES = [
    Rule("symbols: more than one for every four words", lambda b: 4 * b.count(SYMBOLS) > _word_count(b)),
    Rule("capitals: most letters are upper case", lambda b: 2 * b.count(UPPER) > b.count(LETTERS)),
    Rule("letters: fewer than half of the characters", lambda b: 2 * b.count(LETTERS) < b.count(CHARACTERS)),
    Rule("words: mean length over 20 characters", lambda b: b.count(CHARACTERS) > 20 * _word_count(b)),
    Rule("lines: half or more repeat an earlier one", lambda b: 2 * repeated_lines(b) > b.count(_table("\n")) + 1),
]


def order_rules(docs: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The rules by rejections per second of work, measured on at most SAMPLE_TEXTS texts.

    Only texts of up to SAMPLE_TEXT_CHARS characters are sampled, which bounds what the
    driver receives. The order never changes a verdict.
    """
    sample = docs.select("text").where(F.length("text") <= SAMPLE_TEXT_CHARS).limit(SAMPLE_TEXTS).toArrow()
    if not len(sample):
        return rules
    texts = sample.column(0).combine_chunks()
    gain = {}
    for rule in rules:
        batch = TextBatch.of(texts)
        began = time.perf_counter()
        rejected = rule.rejects(batch).sum()
        gain[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda r: -gain[r.name])


def cascade(batch: TextBatch, alive: np.ndarray, rules: list[Rule]) -> np.ndarray:
    """Which texts stay; each rule works only on texts that are still alive."""
    alive = alive.copy()
    for rule in rules:
        if not alive.any():
            break
        alive[np.flatnonzero(alive)[rule.rejects(batch.take(alive))]] = False
    return alive


def _assess(texts: pa.Array, rules: list[Rule]) -> pa.Array:
    parts = []
    for batch in TextBatch.slices(texts):
        words, repeated = _word_count(batch), repeated_words(batch)
        failed = (words < LEAST_WORDS) | (100 * repeated > round(100 * MOST_REPEATED) * words)
        columns = [words, batch.count(CHARACTERS), batch.count(SYMBOLS), repeated_lines(batch), repeated, failed, cascade(batch, ~failed, rules)]
        parts.append([pa.array(c) for c in columns])
    names = [field.split()[0] for field in RESULT.split(", ")]
    types = [pa.int64()] * 5 + [pa.bool_()] * 2
    return pa.StructArray.from_arrays([pa.concat_arrays([p[k] for p in parts] or [pa.array([], t)]) for k, t in enumerate(types)], names)


def quality(docs: DataFrame, rules: list[Rule] | None = None) -> Column:
    """The measures and the verdict of each text of docs, as one struct column (RESULT)."""
    ordered = order_rules(docs, RULES if rules is None else rules)

    @F.arrow_udf(RESULT)
    def assess(texts: pa.Array) -> pa.Array:
        return _assess(texts, ordered)

    return assess.asNondeterministic()(docs["text"])


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their own columns only."""
    verdict = "_quality_verdict"
    return docs.withColumn(verdict, quality(docs)).where(F.col(f"{verdict}.kept")).select(*[docs[c] for c in docs.columns])
