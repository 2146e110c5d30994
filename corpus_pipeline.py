"""From raw documents to a training mix: filter, deduplicate, decontaminate, mask secrets, mix.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written to the
shared work folder and read again for the next stage. All but the last keep the columns of
the documents.

Defined results: an empty table stays empty; repeated rows leave one copy after the
near-duplicate stage; columns that a stage doesn't know pass through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm import decontamination, mixing, ngram_join, quality_rules, secret_scan
from ledgerhouse.llm.work import stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of exact and near copies."""
    return ngram_join.keep_one_per_class(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark table."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def masked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret; n_chars follows the text."""
    text = secret_scan.without_secrets(docs["text"])
    masked = docs.withColumn("text", text)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in an order that keeps the sources at their target weights throughout."""
    return mixing.in_mixed_order(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("secret masking", masked_documents),
    ("source mixing", mixed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a data folder after all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
