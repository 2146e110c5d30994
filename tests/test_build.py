"""The gated first build and the catalog tables it writes, on a few rows that are made up for the tests."""

import datetime as dt
import tempfile
import uuid

import pytest

from ledgerhouse.operators import landing as ld
from ledgerhouse.operators import star
from ledgerhouse.plans import publish
from ledgerhouse.plans.context import Warehouse
from ledgerhouse.schemas import LANDING_COLUMNS, RAW_FIELDS
from ledgerhouse.sources import catalog
from ledgerhouse.sources.store import TableStore

#: Each buyer and place once; the second line has no quantity, the third no country.
LINES = [
    ("T1", "1.0", "2021-01-02", "1", "Cup", "2.0", "3.5", "5", "Ada", "X", "ada@x", "1", "France", "Lyon"),
    ("T2", "2.0", "2021-02-03", "1", "Pot", "", "Two Hundred", "5", "Bo", "X", "bo@x", "2", "Italy", "Rome"),
    ("T3", "3.0", "2021-02-04", "2", "Cup", "4", "1.25", "5", "Cy", "X", "cy@x", "3", "", "Oslo"),
]
DEPEND_ON_SILVER = {
    "gold.customer_dim", "gold.product_dim", "gold.location_dim", "gold.transaction_fct",
    "marts.agg_sales_monthly", "marts.agg_sales_customer", "marts.agg_sales_country",
}


@pytest.fixture(scope="module")
def wh(spark):
    folder = tempfile.mkdtemp(prefix="data-", dir="/tmp")
    fields = ", ".join(f"{c} string" for c in RAW_FIELDS)
    lines = spark.createDataFrame([(*line, "f.csv", dt.datetime(2021, 3, 1), 2 + k) for k, line in enumerate(LINES)], f"{fields}, file_name string, batch_ts timestamp_ntz, file_row int")
    ld.accepted_lines(lines).select(*LANDING_COLUMNS).write.parquet(f"{folder}/landing_rows.parquet")
    lines.limit(0).write.parquet(f"{folder}/txn_files.parquet")
    ranges = [("calendar_days", "2020-01-01", "2022-12-31"), ("number_words", "0", "1000")]
    spark.createDataFrame(ranges, "range_name string, range_start string, range_end string").write.parquet(f"{folder}/build_ranges.parquet")
    return Warehouse(spark, folder)


def _build(spark, wh, *checks):
    """(rows of the build by relation, user) with the given (model, column, test) checks, which allow no failure."""
    rows = [(k, *check, None, None, 0) for k, check in enumerate(checks)]
    spec = spark.createDataFrame(rows, "check_id int, model string, column_name string, test string, parent_model string, parent_column string, error_above int")
    store, user = TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp")), "t" + uuid.uuid4().hex[:8]
    built = publish.build_warehouse_job(spark, wh, wh.landing_rows, spec, store, "dev", user)
    return {r.relation: r for r in built.collect()}, user


def test_build_writes_every_relation_when_checks_pass(spark, wh):
    built, user = _build(spark, wh, ("silver.transaction", "transaction_id", "unique"), ("bronze.customer_transactions", "quantity", "not_null"))
    assert not any(r.held_back for r in built.values())
    counts = {name: r.row_count for name, r in built.items()}
    assert counts["bronze.missing_quantity"] == 1
    assert counts["silver.transaction"] == counts["gold.transaction_fct"] == counts["gold.customer_dim"] == 3
    assert counts["gold.product_dim"] == 2
    monthly = spark.table(f"{user}_marts.agg_sales_monthly")
    assert sorted(monthly.collect()) == sorted(star.sales_monthly(wh.fact, wh.date_dim).select(*monthly.columns).collect())
    assert {(r.year, r.month): float(r.monthly_revenue) for r in monthly.collect()} == {(2021, 1): 7.0, (2021, 2): 5.0}


def test_build_stops_behind_a_failed_check(spark, wh):
    built, user = _build(spark, wh, ("silver.transaction", "customer_country", "not_null"))
    assert {name for name, r in built.items() if r.held_back} == DEPEND_ON_SILVER
    assert all(built[name].row_count is None for name in DEPEND_ON_SILVER)
    assert not spark.catalog.tableExists(f"{user}_gold.customer_dim")


def test_rebuilt_table_replaces_the_old_rows(spark):
    store, ns = TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp")), "t" + uuid.uuid4().hex[:8]
    for rows in (5, 3, 3):
        name = catalog.table_sink(spark, spark.range(rows), ns, "numbers", store)
        assert sorted(r.id for r in spark.table(name).collect()) == list(range(rows))


def test_stamp_is_the_greatest_of_the_landing_rows(spark, wh):
    for materialize in (False, True):
        silver = Warehouse(spark, wh.data_dir, materialize).silver
        assert {r.load_timestamp for r in silver.collect()} == {dt.datetime(2021, 3, 1)}
