"""Words, lines and n-grams of a whole Arrow column of texts, as NumPy arrays.

A TextBatch holds the UTF-8 bytes of many texts end to end. Words and lines are spans of
that buffer with 64-bit hashes, so no Python object is made for a text, word or n-gram.
Words are separated by the ASCII white space characters (space and tab to carriage return).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
#: Hashing takes several arrays of 8 bytes for each byte of a batch, in every task at once.
BATCH_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << int(n - 1).bit_length()
        both = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers = both[0], both[1]
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values of each segment; empty segments give 0."""
    out = np.zeros(len(offsets) - 1, np.int64)
    full = offsets[1:] > offsets[:-1]
    if full.any():
        out[full] = np.add.reduceat(values, offsets[:-1][full], dtype=np.int64)
    return out


def runs(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Slices of about so many bytes; a longer text is a slice of its own."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        until = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield texts.slice(at, until - at)
        at = until


class TextBatch:
    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self._words = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @staticmethod
    def of(texts: pa.Array, lower: bool = False) -> "TextBatch":
        """The texts of an Arrow array; a null counts as an empty text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if lower:
            texts = pc.utf8_lower(texts)
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        body = texts.buffers()[2]
        data = np.frombuffer(body, np.uint8) if body else np.zeros(0, np.uint8)
        return TextBatch(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @staticmethod
    def slices(texts: pa.Array, lower: bool = False) -> Iterator["TextBatch"]:
        """The texts in runs of about BATCH_BYTES, in order."""
        return (TextBatch.of(run, lower) for run in runs(texts, BATCH_BYTES))

    def take(self, keep: np.ndarray) -> "TextBatch":
        """The texts that a boolean mask keeps."""
        sizes = np.diff(self.offsets)
        return TextBatch(self.data[np.repeat(keep, sizes)], np.concatenate([[0], np.cumsum(sizes[keep])]))

    def count(self, table: np.ndarray) -> np.ndarray:
        """Per text, the sum of a 256-entry table over its bytes."""
        return segment_sum(table[self.data], self.offsets)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span's bytes, the same wherever the span lies."""
        forward, back = powers(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.add(self.data, np.uint64(1), out=sums[1:], dtype=np.uint64)
        sums[1:] *= forward[: len(self.data)]
        np.cumsum(sums[1:], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and per text the range of its words."""
        if self._words is None:
            inside = np.zeros(len(self.data) + 1, bool)
            inside[:-1] = ~_SPACE[self.data]
            first = inside.copy()
            first[1:] &= ~inside[:-1]
            first[self.offsets] |= inside[self.offsets]
            last = np.zeros(len(self.data) + 1, bool)
            last[1:] = inside[:-1]
            last &= ~inside
            cut = self.offsets[1:]
            cut = cut[cut > 0]
            last[cut] |= inside[cut - 1]
            starts, ends = np.flatnonzero(first), np.flatnonzero(last)
            self._words = starts, ends, np.searchsorted(starts, self.offsets)
        return self._words

    def ngrams(self, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all runs of n words, the first word of each, and per text the range of its runs.

        With `short`, a text of 1 to n - 1 words has one run: all its words.
        """
        starts, ends, ranges = self.words()
        words = self.span_hashes(starts, ends)
        per_text = np.diff(ranges)
        runs = np.maximum(per_text - n + 1, (per_text > 0).astype(np.int64) if short else 0)
        bounds = np.concatenate([[0], np.cumsum(runs)])
        first = np.arange(bounds[-1]) + np.repeat(ranges[:-1] - bounds[:-1], runs)
        padded = np.concatenate([words, np.zeros(n, np.uint64)])
        end = np.repeat(ranges[1:], runs) if short else None
        out = np.zeros(len(first), np.uint64)
        for k in range(n):
            part = padded[first + k]
            if short:
                part = np.where(first + k < end, part, np.uint64(0))
            out = mix(out * np.uint64(0x9FB21C651E98DF25) + part + np.uint64(k + 1))
        return out, first, bounds
