"""Spelling variants: words that differ by one letter, and the common form behind a rare one.

One inserted, deleted or replaced letter raises the count of at most one letter by one and
lowers that of at most one other: the letter counts of near words are at most two apart. So
the words of each length lie in a k-d tree over their letter counts, and a word searches the
trees of its own length and of the lengths next to it. A branch is left out if its counts are
out of reach. The words of the few leaves that remain are compared letter by letter.

The upper part of the trees is fitted on a sample of at most SAMPLE_WORDS words and deals the
words out to tasks; every word is then indexed and searched for. Tasks split their part
further. Words with the same letters in another order are parted by the counts of their first
letters, so no leaf has to hold many words. The sample affects the work, never the result.

Defined results: null and empty texts have no words; repeated texts count each time; an empty
table gives no words; words without a near word have n_near 0, no form and themselves as root.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.work import stored

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 6
LEAST_TIMES = 5
#: A near word must be so many times as common to be the form of a word.
TIMES_AS_COMMON = 5

SAMPLE_WORDS = 200_000
#: Words of one length that go to one task, about.
TASK_WORDS = 20_000
LEAF_WORDS = 24
COMPARED_AT_ONCE = 1 << 24

#: Whether a search may still raise or lower the count of a letter; otherwise the letter used, or neither.
FREE, NEVER = -1, -2

RESULT = "word string, form string, root string, n long, n_near long, form_n long"


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) of the words in a column `text` that are long and common enough; only A to Z are lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.translate("text", upper, upper.lower())
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))).alias("word"))
    counted = words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= LEAST_TIMES)


def letters(words: list[str]) -> np.ndarray:
    """The code points of equally long words, one row each."""
    return np.array(words, f"<U{len(words[0])}").view(np.uint32).reshape(len(words), -1)


def find_split(codes: np.ndarray) -> tuple[int, int, int] | None:
    """(first letters that count, letter, most of it on the left side) that halves distinct words best; None for one word."""
    some = codes[:: max(1, len(codes) // 1000)]
    width = codes.shape[1]
    for first in range(width, 0, -1):
        best = 0, None
        for letter in np.unique(some[:, :first]):
            counts = np.bincount((some[:, :first] == letter).sum(1))
            left = np.cumsum(counts)[:-1]
            if len(left):
                smaller = np.minimum(left, len(some) - left)
                most = int(np.argmax(smaller))
                if smaller[most] > best[0]:
                    best = smaller[most], (first, int(letter), most)
        if best[1]:
            return best[1]
    return None


def count_letter(codes: np.ndarray, split: tuple[int, int, int], width: int) -> np.ndarray:
    """How often the letter of a split stands in the part of each word that counts, for a tree of words of `width` letters."""
    first, letter, _ = split
    return ((codes if first == width else codes[:, :first]) == letter).sum(1)


def branches(codes: np.ndarray, search: np.ndarray, split: tuple[int, int, int], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The searches that have to look on the left and on the right side of a split.

    A search is a row (word, letter raised, letter lowered); codes are those of the searched words.
    """
    first, letter, most = split
    word, up, down = search.T
    has = count_letter(codes[word], split, width)
    if first < width:
        # An edit also moves letters into or out of the part that counts.
        apart = (up != NEVER) | (down != NEVER)
        return search[has - apart <= most], search[has + apart > most]
    fixed = (up == letter) | (down == letter)
    has = has + (up == letter) - (down == letter)
    lower = ~fixed & (has == most + 1) & (down == FREE)
    higher = ~fixed & (has == most) & (up == FREE)
    lowered, raised = search[lower], search[higher]
    lowered[:, 2] = raised[:, 1] = letter
    return np.concatenate([search[has <= most], lowered]), np.concatenate([search[has > most], raised])


def searches(words: int, up: int, down: int) -> np.ndarray:
    """One search for each of so many words."""
    return np.column_stack([np.arange(words), np.full(words, up), np.full(words, down)])


def near_searches(words: int, more: int) -> np.ndarray:
    """Searches of so many words for near words with `more` letters more (-1, 0 or 1)."""
    return searches(words, FREE if more >= 0 else NEVER, FREE if more <= 0 else NEVER)


def fit_trees(sample: list[str], share: float) -> dict:
    """A tree for each word length from a share of the words. A tree is (split, left, right) or the number of a leaf."""
    numbers = count()
    most = max(LEAF_WORDS, TASK_WORDS * share)

    def tree(codes: np.ndarray):
        split = find_split(codes) if len(codes) > most else None
        if split is None:
            return next(numbers)
        on_left = count_letter(codes, split, codes.shape[1]) <= split[2]
        return split, tree(codes[on_left]), tree(codes[~on_left])

    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    return {length: tree(letters(words)) for length, words in sorted(by_length.items())}


def _by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, places, letters) of the words of each length."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        yield int(length), places, letters(words.take(pa.array(places)).to_pylist())


def _reached(tree, codes: np.ndarray, search: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, words that search it)."""
    if not len(search):
        return
    if isinstance(tree, int):
        yield tree, np.unique(search[:, 0])
        return
    split, left, right = tree
    on_left, on_right = branches(codes, search, split, width)
    yield from _reached(left, codes, on_left, width)
    yield from _reached(right, codes, on_right, width)


def leaf_of_length(length: int) -> int:
    """The leaf of a length that the sample doesn't hold."""
    return -length


def home_leaves(words: pa.Array, trees: dict) -> pa.Array:
    """The leaf that holds each word."""
    leaf = np.zeros(len(words), np.int64)
    for length, places, codes in _by_length(words):
        for number, found in _reached(trees.get(length, leaf_of_length(length)), codes, searches(len(places), NEVER, NEVER), length):
            leaf[places[found]] = number
    return pa.array(leaf)


def searched_leaves(words: pa.Array, trees: dict) -> pa.Array:
    """The leaves that may hold near words of each word."""
    found_by, leaves = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for length, places, codes in _by_length(words):
        for more in (-1, 0, 1):
            width = length + more
            for number, found in _reached(trees.get(width, leaf_of_length(width)), codes, near_searches(len(places), more), width):
                found_by.append(places[found])
                leaves.append(np.full(len(found), number))
    word, leaf = np.concatenate(found_by), np.concatenate(leaves)
    order = np.argsort(word, kind="stable")
    ends = np.searchsorted(word[order], np.arange(len(words) + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(leaf[order]))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which words of a (rows) and b (columns) differ by one edit; all of a have one length, all of b one."""
    if a.shape[1] > b.shape[1]:
        return one_edit(b, a).T
    a, b = a[:, None, :], b[None, :, :]
    if a.shape[2] == b.shape[2]:
        return (a != b).sum(2) == 1
    front = np.logical_and.accumulate(a == b[:, :, :-1], axis=2).sum(2)
    back = np.logical_and.accumulate((a == b[:, :, 1:])[:, :, ::-1], axis=2).sum(2)
    return front + back >= a.shape[2]


def near_pairs(held: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in held, place in codes) of all near words, by splitting the held words further."""
    width = held.shape[1]
    pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    stack = [(np.arange(len(held)), near_searches(len(codes), width - codes.shape[1]))]
    while stack:
        inside, search = stack.pop()
        if not len(search) or not len(inside):
            continue
        split = find_split(held[inside]) if len(inside) > LEAF_WORDS else None
        if split is None:
            words = np.unique(search[:, 0])
            step = max(1, COMPARED_AT_ONCE // (len(inside) * width))
            for at in range(0, len(words), step):
                some = words[at : at + step]
                a, b = np.nonzero(one_edit(held[inside], codes[some]))
                pairs.append((inside[a], some[b]))
            continue
        on_left = count_letter(held[inside], split, width) <= split[2]
        left, right = branches(codes, search, split, width)
        stack += [(inside[on_left], left), (inside[~on_left], right)]
    return tuple(np.concatenate(side) for side in zip(*pairs))


def _near_words(held: pa.Table, searching: pa.Table) -> pa.Table:
    """Per searching word, the number of near words in a leaf and the commonest of them."""
    out = []
    words = held.column("word").combine_chunks() if held.num_rows else pa.array([], pa.string())
    others = searching.column("word").combine_chunks() if searching.num_rows else pa.array([], pa.string())
    n = held.column("n").to_numpy() if held.num_rows else np.zeros(0, np.int64)
    for _, places, codes in _by_length(words):
        for _, other_places, other_codes in _by_length(others):
            a, b = near_pairs(codes, other_codes)
            out.append((places[a], other_places[b]))
    a, b = (np.concatenate([pair[k] for pair in out] or [np.zeros(0, np.int64)]).astype(np.int64) for k in (0, 1))
    # Bytes of UTF-8 sort like code points.
    by_name = np.empty(len(words), np.int64)
    by_name[pc.sort_indices(words.cast(pa.binary())).to_numpy()] = np.arange(len(words))
    order = np.lexsort((by_name[a], -n[a], b))
    a, b = a[order], b[order]
    word, start, times = np.unique(b, return_index=True, return_counts=True)
    return pa.table({"word": others.take(pa.array(word)), "n_near": pa.array(times), "form": words.take(pa.array(a[start])), "form_n": pa.array(n[a[start]])})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) for each of the distinct words (word, n) that has near words: their number and the commonest."""
    total = words.count()
    share = min(1.0, SAMPLE_WORDS / max(total, 1))
    sample = words.select("word") if share == 1 else words.select("word").sample(share, seed=1)
    trees = fit_trees([word for word in sample.toArrow().column(0).to_pylist()], share)

    @F.arrow_udf("long")
    def home(word: pa.Array) -> pa.Array:
        return home_leaves(word, trees)

    @F.arrow_udf("array<long>")
    def searched(word: pa.Array) -> pa.Array:
        return searched_leaves(word, trees)

    held = words.select("word", "n", home("word").alias("leaf")).groupBy("leaf")
    searching = words.select("word", F.explode(searched("word")).alias("leaf")).groupBy("leaf")
    found = held.cogroup(searching).applyInArrow(_near_words, "word string, n_near long, form string, form_n long")
    commonest = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), commonest.alias("c")).select("word", "n_near", "c.form", (-F.col("c.n")).alias("form_n"))


def follow(links: DataFrame) -> DataFrame:
    """(word, root) for each link (word, form): the end of the chain that starts with it. Chains must not close."""
    roots = stored(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not roots.join(further, "root", "left_semi").limit(1).count():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_variants(words: DataFrame) -> DataFrame:
    """RESULT for each word of (word, n); the n of repeated words add up.

    form is the commonest near word if it is TIMES_AS_COMMON as common as the word, the first in code
    point order of equally common ones; root is the end of the chain of forms.
    """
    words = stored(words.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("n").alias("n")), "words")
    near = near_words(words)
    real = F.col("form_n") >= TIMES_AS_COMMON * F.col("n")
    joined = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(real, F.col("form")).alias("form"), F.when(real, F.col("form_n")).alias("form_n")
    )
    forms = stored(joined, "forms")
    roots = follow(forms.where(F.col("form").isNotNull()))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
