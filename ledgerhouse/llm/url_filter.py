"""Allow and block lists of URLs, by host and path.

A list entry (host, path, verdict) fits the host and all its subdomains where the path of
the URL starts with the entry's path. The longest fitting entry decides.

Each URL gives the canonical keys under which it could be listed: the ends of its host and
the starts of its path, in the sizes that occur in the list. A blocked Bloom filter of the
listed keys, one 64-bit word for each key's block, drops nearly all of them. What passes
goes to an exact hash join with the list, which removes false positives. Everything is
built from DataFrame functions.

Defined results: a null URL or one without `://` has an empty host and path; a URL that no
entry fits is allowed; each row of the table gives one row, repeated rows too; with entries
of equal length the block wins; list entries with a null are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.work import small_side

KEYS_PER_WORD = 4
MOST_WORDS = 1 << 20
BITS_PER_KEY = 4

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (A to Z only) and the path up to a query or fragment."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _UPPER.lower())
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _word_and_bits(key: Column, words: int) -> tuple[Column, Column]:
    """The filter word of a key, counted from 0, and the bits that it sets there."""
    h = F.xxhash64(key)
    bits = F.lit(0).cast("long")
    for k in range(BITS_PER_KEY):
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, 40 + 6 * k).bitwiseAND(63).cast("int")))
    return F.pmod(h, F.lit(words)).cast("int"), bits


def bloom_filter(keys: DataFrame, words: int) -> Column:
    """The filter of the column `key`: an array of so many 64-bit words, computed once."""
    word, bits = _word_and_bits(F.col("key"), words)
    filled = keys.groupBy(word.alias("id")).agg(F.bit_or(bits).alias("bits"))
    every = keys.sparkSession.range(words).join(filled, "id", "left").select(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")).alias("w"))
    return every.agg(F.array_sort(F.collect_list("w")).getField("bits")).scalar()


def judge_urls(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """page_id, url, host, path, rule and verdict of each page, by a list (host, path, verdict)."""
    listed = listed.dropna().withColumn("key", F.concat("host", "path"))
    listed = listed.groupBy("host", "path", "key").agg(F.max("verdict").alias("verdict"))
    # The sizes that occur bound the keys of a URL, whatever its length.
    sizes = listed.agg(F.count("*").alias("n"), F.collect_set(F.struct(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars"))).alias("sizes")).first()
    words = min(MOST_WORDS, max(1, sizes.n // KEYS_PER_WORD))
    bloom = bloom_filter(listed, words)

    host, path = host_and_path(F.col("url"))
    pages = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", host.alias("host"), path.alias("path"))
    labels = F.size(F.split("host", r"\."))
    keys = [
        F.when((labels >= s.labels) & (F.length("path") >= s.chars), F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.chars)))
        for s in sorted(sizes.sizes)
    ]

    def possible(key: Column) -> Column:
        word, bits = _word_and_bits(key, words)
        return F.when(F.get(bloom, word).bitwiseAND(bits) == bits, key)

    pages = pages.withColumn("keys", F.array_compact(F.array(*map(possible, keys)).cast("array<string>")))
    hits = pages.where(F.size("keys") > 0).withColumn("key", F.explode("keys"))
    hits = hits.join(small_side(listed.select("key", "verdict")), "key", "left")
    fit = F.when(F.col("verdict").isNotNull(), F.struct(F.length("key").alias("n"), "verdict", F.col("key").alias("rule")))
    judged = hits.groupBy("row", "page_id", "url", "host", "path").agg(F.max(fit).alias("best"))
    rest = pages.where(F.size("keys") == 0)
    return judged.select("page_id", "url", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit("allow")).alias("verdict")).union(
        rest.select("page_id", "url", "host", "path", F.lit(None).cast("string"), F.lit("allow"))
    )
