"""Landing-table reports: upserts, stamps, marks, rejected lines and delivery audits.

Every function takes (spark, data_dir) and returns a lazy DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.dates import parse_date
from ledgerhouse.functions.keys import TRANSACTION_KEY_PARTS, surrogate_key
from ledgerhouse.functions.text import blank_to_null
from ledgerhouse.operators import landing as ld
from ledgerhouse.plans.context import Warehouse
from ledgerhouse.schemas import CLEANED_TEXT, LANDING_COLUMNS, RAW_FIELDS
from ledgerhouse.sources.store import TableStore, materialized, new_work_dir


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One upsert of all delivered lines (latest per id) into landing_rows."""
    wh = Warehouse(spark, data_dir)
    return ld.merge_upsert(wh.landing_rows.select(*LANDING_COLUMNS), ld.reduce_source(wh.txn_files), "transaction_id")


def audit_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch stamp that last inserted or updated each landing row."""
    return Warehouse(spark, data_dir).final_landing.select("transaction_id", "load_timestamp")


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest load stamp of landing_rows and of the delivered lines."""
    wh = Warehouse(spark, data_dir)
    a = wh.landing_rows.agg(ld.high_water_mark(wh.landing_rows, "load_timestamp").alias("mark"))
    b = wh.txn_files.agg(ld.high_water_mark(wh.txn_files, "batch_ts").alias("mark"))
    return a.select(F.lit("landing_rows").alias("table_name"), "mark").unionByName(
        b.select(F.lit("txn_files").alias("table_name"), "mark")
    )


def incremental_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final landing rows strictly newer than the mark of silver built from landing_rows."""
    wh = Warehouse(spark, data_dir)
    # A full build stamps every silver row with the greatest stamp of its landing rows.
    mark = ld.mark_value(wh.landing_rows)
    return ld.newer_than(wh.final_landing, mark).select("transaction_id", "load_timestamp")


def check_landing_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines the typed landing table refuses, one row per (line, reason), kept as a quarantine table."""
    return materialized(ld.landing_violations(Warehouse(spark, data_dir).txn_files), "landing_violations")


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each landed transaction with its period of validity, as a table."""
    wh = Warehouse(spark, data_dir)
    return materialized(ld.landing_history(wh.landing_rows, wh.changes), "transaction_history")


def batch_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: files, lines, rejected lines, inserted and updated ids."""
    wh = Warehouse(spark, data_dir)
    mapped = ld.map_missing(wh.txn_files)
    per_batch = mapped.groupBy("batch_ts").agg(
        F.countDistinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ld.is_rejected(mapped)).alias("rejected"),
    )
    known = wh.landing_rows.select("transaction_id", F.lit(True).alias("_known"))
    first = Window.partitionBy("transaction_id")
    ids = (
        wh.changes.select("transaction_id", F.col("load_timestamp").alias("batch_ts"))
        .withColumn("_first", F.min("batch_ts").over(first))
        .join(known, "transaction_id", "left")
    )
    new_id = F.col("_known").isNull() & (F.col("batch_ts") == F.col("_first"))
    counts = ids.groupBy("batch_ts").agg(
        F.count_if(new_id).alias("inserted"), F.count_if(~new_id).alias("updated")
    )
    return per_batch.join(counts, "batch_ts", "left").select(
        "batch_ts",
        "files",
        "lines",
        "rejected",
        F.coalesce("inserted", F.lit(0)).alias("inserted"),
        F.coalesce("updated", F.lit(0)).alias("updated"),
    )


def _null_safe_line_hash(seed_text: str):
    parts = [F.col("file_row").cast("string")] + [
        F.coalesce(F.concat(F.lit("v"), F.col(c)), F.lit("n")) for c in RAW_FIELDS
    ]
    return F.xxhash64(F.lit(seed_text), *parts)


def replayed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries identical, line for line, to an earlier delivery of the same file name.

    Deliveries are fingerprinted with order-independent hashes of their lines; within
    a (file_name, fingerprint) group every delivery is then verified exactly, line by
    line with NULL equal to NULL, against the group's earliest delivery. The work is
    linear in the lines: no delivery is compared with more than one other.
    """
    lines = Warehouse(spark, data_dir).txn_files
    h1 = _null_safe_line_hash("a")
    h2 = _null_safe_line_hash("b")
    deliveries = lines.groupBy("file_name", "batch_ts").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(h1).alias("fp1"),
        F.sum(h2.cast("decimal(38,0)")).alias("fp2"),
    )
    group = Window.partitionBy("file_name", "lines", "fp1", "fp2")
    candidates = deliveries.withColumn("first_batch_ts", F.min("batch_ts").over(group)).where(
        F.col("batch_ts") > F.col("first_batch_ts")
    )
    later = lines.join(candidates.select("file_name", "batch_ts", "first_batch_ts"), ["file_name", "batch_ts"])
    earlier = lines.select(
        "file_name",
        F.col("batch_ts").alias("first_batch_ts"),
        "file_row",
        *[F.col(c).alias(f"_e_{c}") for c in RAW_FIELDS],
    )
    same = F.lit(True)
    for c in RAW_FIELDS:
        same = same & F.col(c).eqNullSafe(F.col(f"_e_{c}"))
    matched = (
        later.join(earlier, ["file_name", "first_batch_ts", "file_row"], "left")
        .groupBy("file_name", "batch_ts", "first_batch_ts")
        .agg(F.count_if(F.coalesce(same, F.lit(False))).alias("matched"), F.count(F.lit(1)).alias("lines"))
    )
    return matched.where(F.col("matched") == F.col("lines")).select("file_name", "batch_ts", "first_batch_ts", "lines")


def duplicate_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical lines inside one delivery."""
    lines = Warehouse(spark, data_dir).txn_files
    return (
        lines.groupBy("file_name", "batch_ts", *RAW_FIELDS)
        .agg(F.min("file_row").alias("first_row"), F.count(F.lit(1)).alias("copies"))
        .where("copies >= 2")
        .select("file_name", "batch_ts", "first_row", "copies")
    )


def _transaction_key_of_landing():
    """The transaction key of a landing row, from its cleaned text and parsed date."""
    cleaned = {c: blank_to_null(F.col(c)) for c in CLEANED_TEXT}
    cleaned["transaction_date"] = parse_date(F.col("transaction_date"))
    return surrogate_key(*[cleaned[c] for c in TRANSACTION_KEY_PARTS])


def key_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions whose transaction key changed between versions."""
    wh = Warehouse(spark, data_dir)
    versions = ld.landing_versions(wh.landing_rows, wh.changes).select(
        "transaction_id",
        _transaction_key_of_landing().alias("key"),
        F.struct("_from_batch", "load_timestamp").alias("_order"),
    )
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.countDistinct("key").alias("distinct_keys"),
            F.max_by("key", "_order").alias("latest_key"),
        )
        .where("distinct_keys >= 2")
    )


def late_arrivals_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: accepted lines dated in an earlier month, outside the calendar, or undated."""
    wh = Warehouse(spark, data_dir)
    first_day, last_day = wh.calendar_bounds
    d = parse_date(F.col("transaction_date"))
    dated = wh.changes.select(F.col("load_timestamp").alias("batch_ts"), d.alias("d"))
    counts = dated.groupBy("batch_ts").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("d") < F.trunc(F.col("batch_ts").cast("date"), "month")).alias("earlier_month"),
        F.count_if((F.col("d") < first_day) | (F.col("d") > last_day)).alias("out_of_calendar"),
        F.count_if(F.col("d").isNull()).alias("undated"),
        F.countDistinct(F.when(F.col("d").isNotNull(), F.date_trunc("month", F.col("d")))).alias("months_touched"),
    )
    return wh.txn_files.select("batch_ts").distinct().join(counts, "batch_ts", "left").fillna(0)


def landing_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that ingestion refused, per batch and reason, counted from the quarantine it writes."""
    store = TableStore(spark, new_work_dir(spark, "rejects"))
    store.write("landing_rejects", ld.rejected_lines(Warehouse(spark, data_dir).txn_files))
    reasons = store.read("landing_rejects").select("batch_ts", F.explode(F.split("reasons", ";")).alias("reason"))
    return reasons.groupBy("batch_ts", "reason").agg(F.count(F.lit(1)).alias("lines"))


# SQL (DuckDB) stating what the reports above return, used to test them.
HIGH_WATER_MARK_SQL = (
    "SELECT 'landing_rows' AS table_name, max(load_timestamp) AS mark FROM landing_rows "
    "UNION ALL SELECT 'txn_files' AS table_name, max(batch_ts) AS mark FROM txn_files"
)
DUPLICATE_RAW_LINES_SQL = (
    "SELECT file_name, batch_ts, min(file_row) AS first_row, count(*) AS copies FROM txn_files "
    "GROUP BY file_name, batch_ts, " + ", ".join(RAW_FIELDS) + " HAVING count(*) >= 2"
)
