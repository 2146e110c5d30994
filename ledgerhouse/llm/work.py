"""Shared steps of the corpus jobs: document keys, intermediate tables, size-checked broadcasts, connected groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.sources.store import new_work_dir

#: Rows of a few numbers and short strings; about 100 MB at most.
BROADCAST_ROWS = 1_000_000

#: Spark's option to delete the shuffle files of a query as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written to the shared work folder and read back, so that lost executors cost no recomputation.

    The written table replaces the shuffle files behind it, which are deleted after the write.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def document_key() -> Column:
    """doc_id, or a negative number from the text where it is null."""
    return F.coalesce(F.col("doc_id").cast("long"), -F.pmod(F.xxhash64("text"), F.lit(2**62)) - 1)


def small_side(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """df marked for broadcast if it has at most so many rows; a larger one is left to a shuffled join."""
    return F.broadcast(df) if df.count() <= most_rows else df


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of the edges (a, b): root is the smallest node it is connected to.

    Alternates the large-star and small-star steps: every node hands its larger, then its
    smaller neighbours to the smallest one it knows, until the edges form stars. Each step
    is an aggregation and a join, so no component has to fit into a task.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(least.where("m < a")).distinct()
        roots = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(roots, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = stored(small.where("a <> b").distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
