"""What follows the warehouse over time, checked against plain recomputation.

All rows are made up for the tests. They are drawn so that transactions are corrected, move to
another buyer and back, lose their quantity and share keys.
"""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerhouse.operators import landing as ld
from ledgerhouse.operators import quality as qa
from ledgerhouse.operators import running, star
from ledgerhouse.operators.groups import same_person
from ledgerhouse.plans import incremental as inc
from ledgerhouse.plans.context import Warehouse
from ledgerhouse.plans.customers import cohorts, person_records
from ledgerhouse.schemas import LANDING_COLUMNS, LANDING_SCHEMA, RAW_FIELDS
from ledgerhouse.sources.store import TableStore

STAMPS = [dt.datetime(2021, 1, 30, 1, 30), dt.datetime(2021, 1, 31, 1, 30), dt.datetime(2021, 2, 1, 1, 30)]
CHECKS = [
    ("bronze.customer_transactions", "quantity", "not_null", None, None),
    ("silver.transaction", "price", "not_null", None, None),
    ("silver.transaction", "customer_email", "unique", None, None),
    ("silver.transaction", "transaction_id", "unique", None, None),
    ("gold.transaction_fct", "transaction_date", "not_null", None, None),
    ("gold.customer_dim", "email", "unique", None, None),
    ("gold.customer_dim", "phone", "not_null", None, None),
    ("gold.transaction_fct", "customer_id", "relationships", "gold.customer_dim", "id"),
    ("gold.transaction_fct", "transaction_date", "relationships", "gold.date_dim", "date"),
    ("marts.agg_sales_monthly", "monthly_revenue", "not_null", None, None),
    ("marts.agg_sales_customer", "revenue", "not_null", None, None),
    ("marts.agg_sales_country", "country", "not_null", None, None),
    ("marts.agg_sales_country", "monthly_revenue", "not_null", None, None),
]


def _line(draw, number):
    buyer = draw.choice(["Ada", "Bo", "Cy", "Di"])
    return [
        f"T{number}", "7.0", draw.choice(["2021-01-02", "2021-01-03", "2021-02-03", "2019-01-01", "soon"]), "1", draw.choice(["Cup", "Pot"]),
        draw.choice(["", "1", "2.0"]), draw.choice(["3.5", "Two Hundred", "?"]), "5", buyer, "X", draw.choice([f"{buyer}@x", "all@x"]),
        draw.choice(["", "1"]), draw.choice(["France", ""]), "Lyon",
    ]


@pytest.fixture(scope="module")
def data(spark):
    """(folder, lines, landing) of eight transactions in a landing table and three batches."""
    draw = random.Random(11)
    folder = tempfile.mkdtemp(prefix="data-", dir="/tmp")
    lines = [(*_line(draw, draw.randrange(12)), "f.csv", stamp, row) for stamp in STAMPS for row in range(2, 10)]
    schema = ", ".join(f"{c} string" for c in RAW_FIELDS)
    lines = spark.createDataFrame(lines, f"{schema}, file_name string, batch_ts timestamp_ntz, file_row int").coalesce(1)
    old = spark.createDataFrame([(*_line(draw, k), "f", dt.datetime(2020, 12, 1 + k), k) for k in range(8)], lines.schema)
    ld.accepted_lines(old).select(*LANDING_COLUMNS).coalesce(1).write.parquet(f"{folder}/landing_rows.parquet")
    lines.write.parquet(f"{folder}/txn_files.parquet")
    ranges = [("calendar_days", "2020-01-01", "2022-12-31"), ("number_words", "0", "1000")]
    spark.createDataFrame(ranges, "range_name string, range_start string, range_end string").write.parquet(f"{folder}/build_ranges.parquet")
    checks = [(k, *c, 1) for k, c in enumerate(CHECKS)]
    spark.createDataFrame(checks, "check_id int, model string, column_name string, test string, parent_model string, parent_column string, error_above int").coalesce(1).write.parquet(f"{folder}/dq_checks.parquet")
    return folder


@pytest.fixture(scope="module")
def warehouse(spark, data):
    wh = Warehouse(spark, data)
    built = inc.IncrementalWarehouse(wh, TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp")), checks=wh.table("dq_checks"))
    built.run(wh.txn_files)
    inc.maintain_monthly_mart(built)
    return built


def test_quality_after_each_batch_equals_full_reports(spark, warehouse):
    got = {(r.batch_ts, r.check_id): (r.failures, r.status) for r in warehouse.store.read(inc.QUALITY).collect()}
    assert len(got) == len(STAMPS) * len(CHECKS)
    for stamp in STAMPS:
        then = _AsOf(warehouse.store, stamp)
        tables = inc.IncrementalWarehouse(warehouse.wh, then).tables()
        full = qa.quality_report(qa.run_checks(tables, warehouse.checks)).collect()
        assert {r.check_id: (r.failures, r.status) for r in full} == {c: v for (s, c), v in got.items() if s == stamp}


class _AsOf:
    """A store that shows every table as it stood after a batch."""

    def __init__(self, store, stamp):
        self.store, self.stamp = store, stamp

    def read(self, name):
        return self.store.read(name, until=None if name == inc.CALENDAR else self.stamp)


def test_monthly_mart_follows_the_fact(spark, warehouse):
    store, calendar = warehouse.store, warehouse.store.read(inc.CALENDAR)
    for stamp in STAMPS:
        full = star.sales_monthly(store.read(inc.FACT, until=stamp), calendar)
        assert set(map(tuple, store.read(inc.MONTHLY, until=stamp).drop("load_timestamp").collect())) == set(map(tuple, full.collect()))
    touched = store.changes(inc.FACT).where(F.col("transaction_date") >= "2020-01-01").select("load_timestamp", F.month("transaction_date").alias("month")).distinct()
    assert store.changes(inc.MONTHLY).select("load_timestamp", "month").exceptAll(touched).count() == 0
    rows = {(r.closed_at, r.month): (r.monthly_revenue, r.previous_revenue) for r in running.closings(store.changes(inc.MONTHLY), [STAMPS[2], STAMPS[1]]).collect()}
    early, late = ({r.month: r.monthly_revenue for r in store.read(inc.MONTHLY, until=s).collect()} for s in STAMPS[1:])
    assert rows == {(STAMPS[1], m): (v, None) for m, v in early.items()} | {(STAMPS[2], m): (v, early.get(m)) for m, v in late.items()}


def test_repair_leaves_the_full_build(spark, data):
    wh = Warehouse(spark, data)
    built = inc.IncrementalWarehouse(wh, TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp")), [inc.SILVER, *inc.FROM_SILVER])
    built.run(wh.txn_files)
    before = {name: built.store.read(name).count() for name in (inc.SILVER, inc.CUSTOMERS)}
    counts = built.repair()
    assert counts[inc.SILVER][0] > 0
    for name, rows in before.items():
        removed, added, _, left = counts[name]
        assert left + removed - added == rows and built.store.read(f"{name}_removed").count() == removed
    assert built.store.read(inc.FACT).drop("load_timestamp").exceptAll(wh.fact.drop("load_timestamp")).count() == 0
    assert all(c[:3] == (0, 0, 0) for c in built.repair().values())


def test_history_keeps_values_that_return(spark):
    draw = random.Random(1)
    first, other = _line(draw, 1), _line(draw, 1)
    other[4] = "Jug"
    schema = ", ".join(f"{c} string" for c in RAW_FIELDS) + ", file_name string, batch_ts timestamp_ntz, file_row int"
    days = [dt.datetime(2021, 1, d) for d in range(1, 6)]
    lines = spark.createDataFrame([(*v, "f", day, 2) for v, day in zip([first, first, other, other, first], days)], schema)
    landing = ld.accepted_lines(lines.limit(0)).select(*LANDING_COLUMNS)
    rows = ld.landing_history(landing, ld.change_log(lines)).orderBy("version").collect()
    assert [(r.version, r.valid_from, r.valid_to, r.product_name) for r in rows] == [(1, days[0], days[2], first[4]), (2, days[2], days[4], "Jug"), (3, days[4], None, first[4])]


def test_partial_lines_set_only_what_they_carry(spark):
    columns = ["transaction_id", "quantity", "price", "customer_email"]
    lines = [
        # id, quantity, price, email, header, delivery, file, batch day, row
        ("A", "1", "2", "a@x", columns, 0, "full", 1, 2),
        ("A", "NA", "9", "other", ["quantity", "transaction_id", "unknown"], 1, "b", 1, 2),  # sets NULL; price is not carried
        ("A", None, "5", None, ["transaction_id", "price"], 1, "a", 2, 3),
        ("A", None, "6", None, ["transaction_id", "price"], 1, "a", 2, 2),  # an earlier line of the same file
        ("A", "many", None, None, ["transaction_id", "quantity"], 1, "c", 3, 2),  # refused
        ("B", None, None, "b@x", ["transaction_id", "customer_email"], 1, "a", 1, 4),
        ("C", None, "1", None, ["price"], 1, "a", 1, 5),  # carries no id
    ]
    frame = spark.createDataFrame(lines, "transaction_id string, quantity string, price string, customer_email string, header array<string>, delivery int, file_name string, day int, file_row int")
    frame = frame.withColumns({c: F.lit(None).cast("string") for c in RAW_FIELDS if c not in columns}).withColumn("batch_ts", F.make_timestamp_ntz(F.lit(2021), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0)))
    known = [c for c in LANDING_COLUMNS if c not in (*columns, "load_timestamp")]
    landing = spark.createDataFrame([("Z", 4.0, "1", "z@x", dt.datetime(2022, 1, 1))], "transaction_id string, quantity double, price string, customer_email string, load_timestamp timestamp_ntz")
    landing = landing.withColumns({c: F.lit(None).cast("double" if c == "customer_id" else "string") for c in known}).select(*LANDING_COLUMNS)
    got = ld.apply_partial_lines(landing, frame).select(*columns, F.day("load_timestamp")).collect()
    assert {tuple(r) for r in got} == {("A", None, "5", "a@x", 2), ("B", None, None, "b@x", 1), ("Z", 4.0, "1", "z@x", 1)}


def test_partial_lines_move_once_as_they_are(spark):
    landing = spark.createDataFrame([], LANDING_SCHEMA)
    extra = {"header": F.array(F.lit("transaction_id"), F.lit("price")), "delivery": F.lit(1), "file_name": F.lit("a"), "file_row": F.lit(2), "batch_ts": F.lit(STAMPS[0])}
    lines = spark.range(3).select(*[F.col("id").cast("string").alias(c) for c in RAW_FIELDS]).withColumns(extra)
    plan = ld.apply_partial_lines(landing, lines)._jdf.queryExecution().executedPlan().toString()
    # Inputs are printed below what reads them, so no aggregate comes before the only shuffle.
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")


def test_customers_are_joined_through_chains(spark):
    chain = [(f"{k:03}", "N", "M", f"e{(k + 1) // 2}@x", f"p{k // 2}") for k in range(40)]
    shared = [(f"s{k}", f"N{k}", None, "all@x", None) for k in range(30)]  # one email alone joins nobody
    same = [("x1", "Ann", "Lee", " A@x", "1"), ("x2", "ann ", "LEE", "a@x\t", "2"), ("x3", "Änn", "Lee", "a@x", "3"), ("x4", None, "Lee", "a@x", "4"), ("x5", None, None, None, None)]
    rows = spark.createDataFrame(chain + shared + same, "id string, first_name string, last_name string, email string, phone string")
    got = {r.id: (r.person_id, r.person_keys) for r in same_person(rows).collect()}
    assert all(got[c[0]] == ("000", 40) for c in chain)
    assert all(got[s[0]] == (s[0], 1) for s in shared)
    assert got["x1"] == got["x2"] == ("x1", 2) and all(got[x] == (x, 1) for x in ("x3", "x4", "x5"))


def test_cohorts_and_person_records_agree_with_the_marts(spark, data):
    wh = Warehouse(spark, data, materialize=True)
    rows = cohorts(wh.fact, *wh.calendar_bounds).collect()
    assert all(r.active_customers == r.cohort_customers for r in rows if r.months_later == 0)
    assert len({(r.cohort_year, r.cohort_month, r.cohort_customers) for r in rows}) == len({(r.cohort_year, r.cohort_month) for r in rows})
    by_month = {}
    for r in rows:
        month = r.cohort_month + r.months_later
        by_month[month] = by_month.get(month, 0) + (r.revenue or 0)
    assert by_month == {r.month: r.monthly_revenue or 0 for r in star.sales_monthly(wh.fact, wh.date_dim).collect()}
    people = person_records(wh.customer_dim, same_person(wh.customer_dim), wh.fact, *wh.calendar_bounds).collect()
    assert sum(p.purchases for p in people) == wh.fact.count() and sum(p.customer_keys for p in people) == wh.customer_dim.count()
    single = {r.customer_id: r.revenue for r in star.sales_by_customer(wh.fact, wh.customer_dim).collect()}
    assert all(p.revenue == single[p.person_id] for p in people if p.customer_keys == 1)
