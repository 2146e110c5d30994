"""Incremental maintenance of the warehouse, batch after batch, and its reports.

State lives in a TableStore, in tables kept as changes: a base from the first build, then
for each refresh only the rows that its batches inserted or replaced, stamped with their
batch. A refresh takes the delivered batches that are later than everything the landing
table and its rejects hold:

1. ingest: the accepted lines become changes of the landing table, rejected ones are
   quarantined;
2. the landing rows stamped after silver's *own* mark are cleaned once and become changes of
   silver. The fact, the three dimensions and the missing-quantity quarantine each take what
   is newer than their own mark;
3. the failures of the 58 quality checks after each new batch are recorded (reported, not gating).

A refresh over several batches writes the changes of each of them in one job, so every table
can be read as it stood after any batch (`store.read(name, until=stamp)`). Later batches win,
a transaction whose key changed leaves its old row behind, and dimensions keep the members of
every batch. Progress is derived from the tables' own marks, so a stopped job simply runs
again: no batch is applied twice and a half-written version is rewritten.
"""

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.operators import landing as ld
from ledgerhouse.operators import running
from ledgerhouse.operators import silver as sv
from ledgerhouse.operators import star
from ledgerhouse.operators.repeats import first_of_repeated
from ledgerhouse.plans.context import Warehouse
from ledgerhouse.schemas import LANDING_COLUMNS, SILVER_COLUMNS
from ledgerhouse.sources.store import TableStore, materialized, new_work_dir

LANDING = "landing"
REJECTS = "landing_rejects"
SILVER = "silver"
FACT = "transaction_fct"
CUSTOMERS = "customer_dim"
PRODUCTS = "product_dim"
LOCATIONS = "location_dim"
QUARANTINE = "missing_quantity"
CALENDAR = "date_dim"
QUALITY = "quality_by_batch"
MONTHLY = "agg_sales_monthly"

INCREMENTAL = [SILVER, FACT, CUSTOMERS, PRODUCTS, LOCATIONS, QUARANTINE]


#: What each relation keeps from silver; a dimension's rows are the members seen in each batch.
FROM_SILVER = {FACT: sv.transaction_fact, CUSTOMERS: sv.customers_seen, PRODUCTS: sv.products_seen, LOCATIONS: sv.locations_seen}


class IncrementalWarehouse:
    """The incrementally maintained warehouse of one store."""

    def __init__(self, wh: Warehouse, store: TableStore, relations=tuple(INCREMENTAL), checks: DataFrame | None = None):
        self.wh = wh
        self.spark = wh.spark
        self.store = store
        self.relations = list(relations)
        self.checks = checks

    # -- the landing table --------------------------------------------------------------
    def start(self, landing_rows: DataFrame) -> None:
        """First run: the landing table becomes its own base; the calendar is written once."""
        if self.store.latest_version(LANDING, 0) is None:
            self.store.write_changes(LANDING, landing_rows.select(*LANDING_COLUMNS), "transaction_id", version=0)
        if not self.store.exists(CALENDAR):
            self.store.write(CALENDAR, self.wh.date_dim, version=0)

    def loaded_until(self):
        """The latest batch in the landing table or, where it was refused as a whole, in the rejects; None before the first."""
        versions = [v for v in self.store.committed_versions(LANDING) if v > 0]
        if not versions:
            return None
        rejects = self.spark.read.parquet(*[self.store.path(REJECTS, v) for v in versions])
        marks = [ld.mark_value(self.store.changes(LANDING).where("v > 0")), ld.mark_value(rejects, "batch_ts")]
        return max((m for m in marks if m is not None), default=None)

    def ingest(self, lines: DataFrame) -> None:
        """Write the accepted lines of new batches as changes of the landing table and the refused ones to the rejects."""
        version = self.store.latest_version(LANDING) + 1
        self.store.write(REJECTS, ld.rejected_lines(lines), version=version)
        self.store.write_changes(LANDING, ld.change_log(lines, first_of_repeated), "transaction_id", version=version)

    # -- relations --------------------------------------------------------------------
    def _mark(self, name: str):
        return ld.mark_value(self.store.changes(name)) if self.store.exists(name) else None

    def _new_silver(self, landed: DataFrame, mark) -> DataFrame:
        """Cleaned landing rows newer than silver's mark, one per transaction key and batch.

        The first build takes everything: the base rows, stamped with their own mark, and every batch after them.
        """
        if mark is not None:
            later = ld.newer_than(landed.where("v > 0"), mark)
            return sv.silver_transactions(later, self.wh.vocab, each_batch=True, store=True)
        base = landed.where("v = 0")
        first_mark = ld.mark_value(base)
        later = ld.newer_than(landed.where("v > 0"), first_mark)
        first = sv.silver_transactions(base, self.wh.vocab, first_mark, store=True)
        return first.unionByName(sv.silver_transactions(later, self.wh.vocab, each_batch=True))

    def refresh(self) -> None:
        """Bring every relation up to the last batch of the landing table."""
        landed = self.store.changes(LANDING)
        landing_mark = ld.mark_value(landed)
        if QUARANTINE in self.relations:
            missing = ld.newer_than(landed, self._mark(QUARANTINE)).where(F.col("quantity").isNull())
            self.store.write_changes(QUARANTINE, missing.select(*LANDING_COLUMNS), "transaction_id")
        if set(self.relations) == {QUARANTINE}:
            return
        marks = {name: self._mark(name) for name in (SILVER, *FROM_SILVER) if name == SILVER or name in self.relations}
        if marks[SILVER] is None or landing_mark is not None and marks[SILVER] < landing_mark:
            self.store.write_changes(SILVER, self._new_silver(landed, marks[SILVER]), "transaction_id")
        silver = self.store.changes(SILVER)
        silver_mark = ld.mark_value(silver)
        for name, mark in marks.items():
            if name != SILVER and (mark is None or mark < silver_mark):
                new = FROM_SILVER[name](ld.newer_than(silver, mark))
                self.store.write_changes(name, new, "transaction_id" if name == FACT else "id")

    def silver(self) -> DataFrame:
        """The merged silver table."""
        return sv.with_dimension_keys(self.store.read(SILVER))

    # -- reporting --------------------------------------------------------------------
    def tables(self) -> dict[str, DataFrame]:
        """The eleven warehouse relations as they stand (marts recomputed)."""
        s = self.store
        fact = s.read(FACT)
        cal = s.read(CALENDAR)
        customers = s.read(CUSTOMERS)
        locations = s.read(LOCATIONS)
        return {
            "bronze.customer_transactions": s.read(LANDING),
            "bronze.missing_quantity": s.read(QUARANTINE),
            "silver.transaction": s.read(SILVER),
            "gold.transaction_fct": fact,
            "gold.customer_dim": customers,
            "gold.product_dim": s.read(PRODUCTS),
            "gold.location_dim": locations,
            "gold.date_dim": cal,
            "marts.agg_sales_monthly": star.sales_monthly(fact, cal),
            "marts.agg_sales_customer": star.sales_by_customer(fact, customers),
            "marts.agg_sales_country": star.sales_by_country(fact, locations),
        }

    def failure_steps(self) -> DataFrame:
        """How the failures of the checks changed with each batch, from the changes of the tables alone."""
        spec = self.checks.collect()
        fact, calendar = self.store.changes(FACT), self.store.read(CALENDAR)
        kept = {"bronze.customer_transactions": (LANDING, "transaction_id"), "silver.transaction": (SILVER, "transaction_id"), "gold.transaction_fct": (FACT, "transaction_id"),
                "gold.customer_dim": (CUSTOMERS, "id"), "gold.product_dim": (PRODUCTS, "id"), "gold.location_dim": (LOCATIONS, "id")}
        parts = []
        for model, (name, key) in kept.items():
            changes = self.store.changes(name)
            columns = sorted({r.column_name for r in spec if (r.model, r.test) == (model, "not_null")})
            if columns:
                parts.append(running.null_steps(changes, [key], model, columns))
            for r in spec:
                if (r.model, r.test) == (model, "unique") and r.column_name != key:
                    parts.append(running.repeated_steps(changes, [key], model, r.column_name))
                if (r.model, r.test) == (model, "relationships"):
                    if r.parent_model == "gold.date_dim":
                        parents = calendar.select(F.col(r.parent_column).alias("parent"), F.lit(None).cast("timestamp").alias("since"))
                    else:
                        parents = self.store.changes(kept[r.parent_model][0]).groupBy(F.col(r.parent_column).alias("parent")).agg(F.min("load_timestamp").alias("since"))
                    parts.append(running.orphan_steps(changes, [key], model, r.column_name, parents))
        days = calendar.where(F.col("date").isNotNull()).select(F.col("date").alias("transaction_date"), F.col("year_number").alias("year"), F.col("month_of_year").alias("month"))
        places = self.store.read(LOCATIONS).select(F.col("id").alias("customer_location_id"), "country")
        marts = [
            ("marts.agg_sales_monthly", fact.join(days, "transaction_date"), {"year": "year", "month": "month"}, "monthly_revenue"),
            ("marts.agg_sales_customer", fact, {"customer_id": "customer_id"}, "revenue"),
            ("marts.agg_sales_country", fact.join(places, "customer_location_id"), {"country": "country"}, "monthly_revenue"),
        ]
        for model, facts, names, revenue in marts:
            groups = running.revenue_after_batches(facts, {c: F.col(c) for c in names.values()})
            parts.append(running.mart_steps(groups, model, names, revenue))
        return reduce(DataFrame.unionByName, parts)

    def record_quality(self, batches: DataFrame) -> None:
        """Every check after each of the batches (batch_ts), kept as a table."""
        if self.checks is not None:
            self.store.write(QUALITY, running.report_by_batch(self.failure_steps(), self.checks, batches))

    def repair(self) -> dict[str, tuple[int, int, int, int]]:
        """Replace silver, the fact and the dimensions by a full build on the landing table as it stands.

        Rows whose key the full build lacks were left behind by corrected transactions; they go to
        a table of their own (`<relation>_removed`). Returns removed, added, changed and final rows.
        """
        landing = self.store.read(LANDING)
        silver = materialized(sv.silver_transactions(landing, self.wh.vocab, ld.mark_value(landing)), SILVER)
        full = {SILVER: silver, FACT: sv.transaction_fact(silver), CUSTOMERS: sv.customer_dim(silver), PRODUCTS: sv.product_dim(silver), LOCATIONS: sv.location_dim(silver)}
        counts = {}
        for name, built in full.items():
            key = self.store.merge_key(name)
            values = [c for c in built.columns if c not in (key, "load_timestamp")]
            now = self.store.read(name)
            was = now.select(key, F.struct(*now.columns).alias("was"))
            both = was.join(built.select(key, F.struct(*values).alias("new"), F.lit(True).alias("stays")), key, "full_outer")
            gone, new = F.col("stays").isNull(), F.col("was").isNull()
            changed = ~gone & ~new & ~F.struct(*[F.col("was")[c].alias(c) for c in values]).eqNullSafe(F.col("new"))
            # The rows are counted while those to remove are written, so the tables are compared once.
            found, figures = Observation(), {"removed": gone, "added": new, "changed": changed, "rows": ~gone}
            counted = both.observe(found, *[F.count_if(c).alias(f) for f, c in figures.items()])
            self.store.write(f"{name}_removed", counted.where(gone).select("was.*"))
            counts[name] = tuple(found.get[f] for f in figures)
            if any(counts[name][:3]):
                self.store.write_base(name, built)
        return counts

    # -- driving ----------------------------------------------------------------------
    def pending(self, lines: DataFrame) -> list:
        """Stamps of the delivered batches not loaded yet, oldest first; only stamps reach the driver."""
        new = ld.newer_than(lines, self.loaded_until(), "batch_ts")
        return [r[0] for r in new.select("batch_ts").distinct().orderBy("batch_ts").collect()]

    def run(self, lines: DataFrame, batches_at_once: int | None = None) -> None:
        """First build if needed, then a refresh with the pending batches: all together or so many at a time."""
        self.start(self.wh.landing_rows)
        self.refresh()
        stamps = self.pending(lines)
        dtype = lines.schema["batch_ts"].dataType
        size = batches_at_once or len(stamps)
        for at in range(0, len(stamps), size or 1):
            first, last = (ld.stamp_literal(t, dtype) for t in (stamps[at], stamps[min(at + size, len(stamps)) - 1]))
            new = lines.where(F.col("batch_ts").between(first, last))
            self.ingest(new)
            self.refresh()
            self.record_quality(new.select("batch_ts").distinct())


def _incremental(spark: SparkSession, data_dir: str, relations, checks=False) -> IncrementalWarehouse:
    wh = Warehouse(spark, data_dir)
    store = TableStore(spark, new_work_dir(spark, "warehouse"))
    iw = IncrementalWarehouse(wh, store, relations, wh.table("dq_checks") if checks else None)
    iw.run(wh.txn_files)
    return iw


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver maintained incrementally over every delivered batch."""
    return _incremental(spark, data_dir, [SILVER]).silver().select(*SILVER_COLUMNS)


def refresh_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension maintained batch by batch."""
    return _incremental(spark, data_dir, [CUSTOMERS]).store.read(CUSTOMERS)


def refresh_product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension maintained over every delivered batch; members never leave."""
    return _incremental(spark, data_dir, [PRODUCTS]).store.read(PRODUCTS)


def refresh_location_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension maintained over every delivered batch; members never leave."""
    return _incremental(spark, data_dir, [LOCATIONS]).store.read(LOCATIONS)


def missing_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The missing-quantity quarantine refreshed on landing_rows and after each batch."""
    return _incremental(spark, data_dir, [QUARANTINE]).store.read(QUARANTINE).select(*LANDING_COLUMNS)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final row counts of the eleven relations after incremental refreshes over all batches."""
    iw = _incremental(spark, data_dir, INCREMENTAL, checks=True)
    counts = [(name, df.count()) for name, df in iw.tables().items()]
    return spark.createDataFrame(counts, "relation string, row_count bigint")


def quality_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures and status of every quality check after every delivered batch."""
    return _incremental(spark, data_dir, INCREMENTAL, checks=True).store.read(QUALITY)


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a repair of the incrementally maintained warehouse removes, adds and changes."""
    counts = _incremental(spark, data_dir, [SILVER, FACT, CUSTOMERS, PRODUCTS, LOCATIONS]).repair()
    names = {SILVER: "silver.transaction", FACT: "gold.transaction_fct", CUSTOMERS: "gold.customer_dim", PRODUCTS: "gold.product_dim", LOCATIONS: "gold.location_dim"}
    return spark.createDataFrame([(names[n], *c) for n, c in counts.items()], "relation string, removed long, added long, changed long, row_count long")


def maintain_monthly_mart(iw: IncrementalWarehouse) -> None:
    """Keep the monthly mart as changes: each batch writes the months it touched, as they stand after it."""
    changes = running.monthly_mart_changes(iw.store.changes(FACT), iw.store.read(CALENDAR))
    iw.store.write_changes(MONTHLY, ld.newer_than(changes, iw._mark(MONTHLY)), "year,month")


def refresh_marts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly mart after the last batch, beside a full recompute, and how often each month was rebuilt."""
    iw = _incremental(spark, data_dir, [SILVER, FACT])
    maintain_monthly_mart(iw)
    first_build = ld.mark_value(iw.wh.landing_rows)
    rebuilt = ld.newer_than(iw.store.changes(MONTHLY), first_build).groupBy("year", "month").agg(F.count(F.lit(1)).alias("rebuilds"))
    full = star.sales_monthly(iw.store.read(FACT), iw.store.read(CALENDAR)).select("year", "month", F.col("monthly_revenue").alias("full_revenue"))
    return (
        iw.store.read(MONTHLY)
        .join(full, ["year", "month"], "full_outer")
        .join(rebuilt, ["year", "month"], "left")
        .select("year", "month", "quarter", "monthly_revenue", "full_revenue", F.coalesce("rebuilds", F.lit(0)).alias("rebuilds"), F.col("load_timestamp").alias("last_refresh"))
    )


def monthly_closings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly mart as it stood after the last batch of each calendar month."""
    iw = _incremental(spark, data_dir, [SILVER, FACT])
    maintain_monthly_mart(iw)
    last = iw.wh.txn_files.groupBy(F.date_trunc("month", "batch_ts")).agg(F.max("batch_ts").alias("closed_at"))
    return running.closings(iw.store.changes(MONTHLY), [r.closed_at for r in last.collect()])


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """An interrupted refresh resumed from the tables' own marks; returns the final fact.

    The first run knows only the older half of the batches. The second dies after it loaded
    the rest, half-way through writing silver (a version folder without its commit marker).
    The third redoes that version and applies what is missing in each relation.
    """
    wh = Warehouse(spark, data_dir)
    store = TableStore(spark, new_work_dir(spark, "warehouse"))
    lines = wh.txn_files
    iw = IncrementalWarehouse(wh, store, INCREMENTAL)
    stamps = iw.pending(lines)
    if stamps:
        middle = ld.stamp_literal(stamps[len(stamps) // 2], lines.schema["batch_ts"].dataType)
        iw.run(lines.where(F.col("batch_ts") < middle))
        iw.ingest(lines.where(F.col("batch_ts") >= middle))
        (
            store.read(SILVER).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            .parquet(store.path(SILVER, store.latest_version(SILVER) + 1))
        )
    IncrementalWarehouse(wh, store, INCREMENTAL).run(lines)
    return store.read(FACT)


def full_vs_incremental_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where the incremental silver and a full rebuild from the final landing differ."""
    wh = Warehouse(spark, data_dir)
    inc = _incremental(spark, data_dir, [SILVER]).store.read(SILVER)
    full = wh.silver
    # The keys of the dimensions follow from the columns compared.
    cols = [c for c in SILVER_COLUMNS if c not in ("transaction_id", "customer_id", "product_id", "customer_location_id", "load_timestamp")]
    a = inc.select("transaction_id", *[F.col(c).alias(f"i_{c}") for c in cols], F.lit(True).alias("_i"))
    b = full.select("transaction_id", *[F.col(c).alias(f"f_{c}") for c in cols], F.lit(True).alias("_f"))
    j = a.join(b, "transaction_id", "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"i_{c}").eqNullSafe(F.col(f"f_{c}"))
    side = (
        F.when(F.col("_f").isNull(), F.lit("incremental_only"))
        .when(F.col("_i").isNull(), F.lit("full_only"))
        .when(~same, F.lit("different"))
    )
    return j.select("transaction_id", side.alias("side")).where(F.col("side").isNotNull())

