"""Inputs of the warehouse jobs, loaded lazily from a folder of Parquet tables.

A data folder holds the raw deliveries (txn_files: one row per delivered CSV line),
the landing table as it stood before the first delivery (landing_rows), the
data-quality assertions (dq_checks), the generated ranges (build_ranges) and the
amount tables used by the number-word reports.
"""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.operators import generators as gen
from ledgerhouse.operators import landing as ld
from ledgerhouse.operators import silver as sv
from ledgerhouse.operators.repeats import first_of_repeated
from ledgerhouse.sources.store import materialized


class Warehouse:
    """Lazily built frames shared by the reports of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, materialize: bool = False):
        """materialize: write silver once to the shared work folder and read it back, for
        jobs where many branches (checks, models) consume it; single-pass reports leave it
        lazy so Catalyst can prune and fuse the whole pipeline."""
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.materialize = materialize

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    @cached_property
    def landing_rows(self) -> DataFrame:
        return self.table("landing_rows")

    @cached_property
    def txn_files(self) -> DataFrame:
        return self.table("txn_files")

    @cached_property
    def ranges(self) -> dict:
        return gen.read_ranges(self.table("build_ranges"))

    @property
    def calendar_range(self) -> tuple[str, str]:
        return self.ranges["calendar_days"]

    @property
    def words_range(self) -> tuple[int, int]:
        lo, hi = self.ranges["number_words"]
        return int(lo), int(hi)

    @cached_property
    def vocab(self) -> DataFrame:
        """The number-word vocabulary, broadcast when its configured size allows.

        Generated once per job and kept in memory (recomputed from its range if an
        executor is lost), since every cleaning pass looks amounts up in it.
        """
        lo, hi = self.words_range
        vocab = gen.number_readings(self.spark, lo, hi).cache()
        return gen.broadcast_if_bounded(vocab, hi - lo + 1)

    @cached_property
    def date_dim(self) -> DataFrame:
        start, end = self.calendar_range
        days = (date.fromisoformat(end) - date.fromisoformat(start)).days
        return gen.broadcast_if_bounded(gen.date_dim(self.spark, start, end).cache(), days + 1)

    @property
    def calendar_bounds(self):
        """First and last calendar day (the spine excludes its end date)."""
        start, end = self.calendar_range
        return F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1)

    @cached_property
    def changes(self) -> DataFrame:
        """Change log: per (batch, id) the accepted version that batch upserted."""
        return ld.change_log(self.txn_files)

    @cached_property
    def final_landing(self) -> DataFrame:
        """landing_rows after every batch of txn_files, applied in batch_ts order."""
        return ld.apply_batches(self.landing_rows, self.txn_files, first_of_repeated if self.materialize else ld.first_of_each)

    @cached_property
    def silver(self) -> DataFrame:
        if self.materialize:
            return self._written_silver()
        # The greatest stamp over all versions, as a subquery: reports that don't use the stamp never run it.
        versions = ld.landing_versions(self.landing_rows, ld.accepted_lines(self.txn_files))
        stamp = versions.agg(F.max("load_timestamp")).scalar()
        return sv.silver_transactions(self.final_landing, self.vocab, stamp=stamp)

    def _written_silver(self) -> DataFrame:
        """Silver as a table. The stamp of the build is observed while it is written."""
        landed = Observation("landed")
        rows = self.final_landing.observe(landed, F.max("load_timestamp").alias("mark"))
        silver = materialized(sv.silver_transactions(rows, self.vocab, store=True), "silver")
        stamp = F.lit(landed.get["mark"]).cast("timestamp")
        return silver.withColumn("load_timestamp", stamp)

    @cached_property
    def fact(self) -> DataFrame:
        return sv.transaction_fact(self.silver)

    @cached_property
    def customer_dim(self) -> DataFrame:
        return sv.customer_dim(self.silver)

    @cached_property
    def product_dim(self) -> DataFrame:
        return sv.product_dim(self.silver)

    @cached_property
    def location_dim(self) -> DataFrame:
        return sv.location_dim(self.silver)
