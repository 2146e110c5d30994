"""Search for test items inside training documents.

An item counts as found when the document contains at least CONTAINMENT of the item's
distinct runs of NGRAM words. Candidates come from MinHash containment search: the
minimum of an item's runs under one hash function is a random one of them, so a document
that contains a share c of the runs contains the minimum with probability c, however long
the document is. Items are partitioned by size. Larger ones get more hash functions and
must match on more of them, as many as keep RECALL for an item right at the threshold.
Candidates are then verified on all runs of the item and the document.

Words are maximal runs of letters and digits in lower case. Everything is built from
DataFrame functions.

Defined results: an item of fewer than NGRAM words can't be told from chance and is never
found; null and empty texts match nothing; repeated items and documents are reported once.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.work import document_key, small_side, stored

NGRAM = 5
CONTAINMENT = 0.8
RECALL = 0.9999
#: Most n-grams of an item in each partition, and the hash functions it gets.
PARTITIONS = {16: 12, 64: 16, 256: 20, None: 24}


def least_matches(functions: int, containment: float, recall: float) -> int:
    """The most matches that an item at the threshold still reaches with the wanted probability."""
    below, found = 0.0, 0
    for k in range(functions + 1):
        below += math.comb(functions, k) * containment**k * (1 - containment) ** (functions - k)
        if below > 1 - recall:
            break
        found = k + 1
    return max(1, found)


def with_ngrams(df: DataFrame) -> DataFrame:
    """df with the hashes of its n-grams, in order, in place of its text; null without any.

    No filter follows here: Spark would push it below and cut the text into words twice.
    """
    # A text that starts or ends with other characters would give an empty word there. The look
    # behind lets only the first character of a run start a match, so long runs take linear time.
    other = r"[^\p{L}\p{N}]"
    bare = F.regexp_replace(F.lower("text"), rf"^{other}+|{other}(?<=[\p{{L}}\p{{N}}]{other}){other}*+$", "")
    words = df.withColumn("_words", F.split(bare, r"[^\p{L}\p{N}]+"))
    run = ", ".join(f"_words[i + {k}]" for k in range(NGRAM))
    runs = F.expr(f"transform(sequence(0, size(_words) - {NGRAM}), i -> xxhash64({run}))")
    return words.withColumn("ngrams", F.when(F.size("_words") >= NGRAM, runs)).drop("_words", "text")


def item_sketches(items: DataFrame, containment: float, recall: float) -> DataFrame:
    """The minima of each item: (item, ngram, functions that chose it, matches needed)."""
    size, functions, needed = F.size("ngrams"), None, None
    for most, count in reversed(PARTITIONS.items()):
        matches = least_matches(count, containment, recall)
        inside = F.lit(True) if most is None else size <= most
        functions = F.when(inside, count).otherwise(functions)
        needed = F.when(inside, matches).otherwise(needed)
    each = items.select("item", F.explode("ngrams").alias("ngram"), functions.alias("functions"), needed.alias("needed"))
    each = each.select("*", F.explode(F.sequence(F.lit(1), "functions")).alias("function"))
    minima = each.groupBy("item", "needed", "function").agg(F.min_by("ngram", F.xxhash64("ngram", "function")).alias("ngram"))
    return minima.groupBy("item", "needed", "ngram").agg(F.count("*").alias("functions"))


def find_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, recall: float = RECALL) -> DataFrame:
    """(doc_id, item_id, containment) of each test item found in a document."""
    texts = docs.select(document_key().alias("doc_id"), "text")
    named = items.select("item_id", F.xxhash64("text").alias("item"), "text")
    listed = stored(with_ngrams(named.select("item", "text").distinct()).withColumn("ngrams", F.array_distinct("ngrams")).where("ngrams IS NOT NULL"), "items")
    sketches = small_side(stored(item_sketches(listed, containment, recall), "sketches"))

    met = with_ngrams(texts).select("doc_id", F.explode_outer("ngrams").alias("ngram")).join(sketches, "ngram").distinct()
    candidates = met.groupBy("doc_id", "item", "needed").agg(F.sum("functions").alias("matches")).where("matches >= needed")
    candidates = stored(candidates.groupBy("doc_id").agg(F.collect_set("item").alias("items")), "candidates")

    suspects = with_ngrams(texts.join(small_side(candidates), "doc_id")).select("doc_id", "ngrams", F.explode("items").alias("item"))
    both = suspects.join(small_side(listed.withColumnRenamed("ngrams", "wanted"), 10_000), "item")
    share = F.size(F.array_intersect("wanted", "ngrams")) / F.size("wanted")
    found = both.select("doc_id", "item", share.alias("containment")).where(F.col("containment") >= containment)
    return found.groupBy("doc_id", "item").agg(F.max("containment").alias("containment")).join(named.select("item", "item_id").distinct(), "item").select("doc_id", "item_id", "containment")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no test item is found."""
    key = "_document_key"
    found = stored(find_items(docs, items).select(F.col("doc_id").alias(key)).distinct(), "contaminated")
    return docs.withColumn(key, document_key()).join(small_side(found), key, "left_anti").select(*docs.columns)
