"""Corpus jobs over a data folder: each takes (spark, data_dir) and returns its full result."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm import (
    byte_bpe,
    decontamination,
    language_id,
    license_scan,
    mixing,
    ngram_join,
    passage_dedup,
    quality_rules,
    secret_scan,
    toxicity,
    url_filter,
    whitening,
)
from ledgerhouse.llm.work import small_side


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and quality verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select("doc_id", quality_rules.quality(docs).alias("q")).select("doc_id", "q.*")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, number of similar texts and number of exact copies of every document."""
    return ngram_join.similarity_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))


#: Hosts and sections that are left out or let through: host, start of the path, verdict.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL under URL_RULES."""
    listed = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), listed).drop("url")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in each document, with the share of the item it contains."""
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return decontamination.find_items(docs, items)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select("doc_id", secret_scan.secrets(docs["text"]).alias("s")).select("doc_id", "s.*")


def mixed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources by tempered weights."""
    mixed = mixing.in_mixed_order(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("doc_id", *mixing.RESULT)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    known = labels.where(~held_out & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("string").alias("label"))
    labelled = docs.select("doc_id", held_out.alias("held_out"), "text").join(small_side(known), "doc_id", "left")
    scored = toxicity.with_toxicity(labelled)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    label = F.when(~held_out, F.col("lang"))
    return language_id.with_language(docs.select("doc_id", held_out.alias("held_out"), "text", label.alias("label")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known licences in every document that holds any."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return license_scan.find_licenses(docs, spark.createDataFrame(license_scan.known_texts(), "license string, text string"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and the digest of what remains."""
    cut = passage_dedup.remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


#: The vocabulary that document_tokens reads from the folder TOKENIZER_DIR.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = byte_bpe.with_tokens(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), spark, ranks), 256).alias("decoded_sha256"),
    )


#: Components of the embeddings that are returned.
COMPONENTS = 8


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first whitened components of every usable embedding, on whole numbers of 1/1024.

    Each row carries the number of vectors, its vector's exact deviation from the mean (the
    squares of n * x - sum, null if it doesn't fit a long), the component's share of the
    variance and how far all whitened components are from being uncorrelated.
    """
    usable = whitening.usable_rows(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "embedding")
    rows = usable.select("vec_id", F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000).alias("x"))
    n, sums = whitening.vector_sums(rows, "x")
    fitted = whitening.first_components(whitening.fit_whitening(rows, "x", n, sums), COMPONENTS)
    total = F.lit(fitted.total_variance)
    explained = F.array(*[F.lit(float(e)) / total for e in fitted.variances]).cast("array<double>")
    gaps = F.zip_with("x", F.lit(sums.tolist()).cast("array<long>"), lambda x, s: F.lit(n) * x - s)
    return (
        rows.select("vec_id", F.aggregate(gaps, F.lit(0).cast("long"), lambda total, g: F.try_add(total, F.try_multiply(g, g))).alias("deviation"), whitening.whiten(F.col("x"), fitted).alias("w"))
        .select("vec_id", "deviation", F.posexplode("w").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("at")).alias("explained"),
            F.lit(whitening.identity_error(rows, "x", fitted)).alias("identity_error"),
        )
    )
