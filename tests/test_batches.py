"""Multi-batch behaviour of the landing upsert and the incremental warehouse.

All rows are made up for the tests: three raw transactions A, B, C of different
customers, delivered over five batches.
"""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerhouse.operators import landing as ld
from ledgerhouse.operators import silver as sv
from ledgerhouse.plans.context import Warehouse
from ledgerhouse.plans.incremental import FACT, LANDING, LOCATIONS, QUARANTINE, SILVER, IncrementalWarehouse
from ledgerhouse.schemas import LANDING_SCHEMA, RAW_FIELDS
from ledgerhouse.sources.store import TableStore

T = [dt.datetime(2021, 1, d, 1, 30) for d in range(1, 6)]


def _line(tid, email, qty, date="2021-01-01", cust="Ada"):
    return {
        "transaction_id": tid, "customer_id": "1.0", "transaction_date": date, "product_id": "7",
        "product_name": "Widget", "quantity": qty, "price": "Two Hundred", "tax": "15",
        "customer_first_name": cust, "customer_last_name": "Byron", "customer_email": email,
        "customer_phone": "555", "customer_country": "France", "customer_city": "Lyon",
    }


def _lines(spark):
    rows = []
    b1 = [_line("A", "a@x", "1.0"), _line("B", "b@x", "")]
    b2 = [_line("B", "b@x", "2.0"), _line("C", "c@x", "3.0", date="2019-05-01", cust="Cy")]
    b5 = [_line("A", "a-new@x", "1.0")]
    for ts, batch in [(T[0], b1), (T[1], b2), (T[2], b2)] + [(T[4], b5)]:
        for i, r in enumerate(batch, start=2):
            rows.append({**r, "file_name": f"f{ts.day}.csv", "batch_ts": ts, "file_row": i})
    schema = ", ".join(f"{c} string" for c in RAW_FIELDS) + ", file_name string, batch_ts timestamp_ntz, file_row int"
    return spark.createDataFrame([tuple(r[c] for c in RAW_FIELDS + ["file_name", "batch_ts", "file_row"]) for r in rows], schema)


def _empty_landing(spark):
    df = spark.createDataFrame([], LANDING_SCHEMA)
    return df.withColumn("load_timestamp", F.col("load_timestamp").cast("timestamp_ntz"))


def _folder(spark, name):
    d = tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp")
    os.makedirs(d, exist_ok=True)
    return d


def _warehouse(spark, landing, tmp_data):
    landing.write.mode("overwrite").parquet(f"{tmp_data}/landing_rows.parquet")
    spark.createDataFrame(
        [("calendar_days", "2020-01-01", "2050-12-31"), ("number_words", "0", "1000")],
        "range_name string, range_start string, range_end string",
    ).write.mode("overwrite").parquet(f"{tmp_data}/build_ranges.parquet")
    return Warehouse(spark, tmp_data)


def test_apply_batches_matches_sequential_replay(spark):
    lines = _lines(spark)
    landing = _empty_landing(spark)
    one_pass = {r["transaction_id"]: r for r in ld.apply_batches(landing, lines).collect()}
    seq = landing
    for ts in T:
        batch = lines.where(F.col("batch_ts") == F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz"))
        seq = ld.apply_batches(seq, batch)
    seq = {r["transaction_id"]: r for r in seq.collect()}
    assert one_pass == seq
    assert len(one_pass) == 3
    assert one_pass["B"]["quantity"] == 2.0 and one_pass["B"]["load_timestamp"] == T[2]
    assert one_pass["A"]["customer_email"] == "a-new@x"


def test_refresh_is_the_same_for_any_grouping_of_batches(spark):
    lines = _lines(spark)
    results = []
    for at_once in (1, 2, None):
        wh = _warehouse(spark, _empty_landing(spark), _folder(spark, "data"))
        store = TableStore(spark, _folder(spark, "store"))
        iw = IncrementalWarehouse(wh, store, [SILVER, FACT, QUARANTINE])
        iw.run(lines, at_once)
        fact = sorted(tuple(r) for r in store.read(FACT).collect())
        quarantine = sorted(r["transaction_id"] for r in store.read(QUARANTINE).collect())
        results.append((fact, quarantine))
    assert results[0] == results[1] == results[2]
    fact, quarantine = results[0]
    assert len(fact) == 4  # A's new email leaves its old fact behind
    assert quarantine == ["B"]  # B stays quarantined after its correction


def test_restart_redoes_half_written_version(spark):
    lines = _lines(spark)
    wh = _warehouse(spark, _empty_landing(spark), _folder(spark, "data"))
    store = TableStore(spark, _folder(spark, "store"))
    iw = IncrementalWarehouse(wh, store, [SILVER, FACT])
    iw.run(lines.where(F.col("batch_ts") < F.lit("2021-01-03").cast("timestamp_ntz")), 1)
    half = store.path(SILVER, store.latest_version(SILVER) + 1)
    store.read(SILVER).limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half)
    IncrementalWarehouse(wh, store, [SILVER, FACT]).run(lines, 1)
    again = TableStore(spark, _folder(spark, "store"))
    IncrementalWarehouse(_warehouse(spark, _empty_landing(spark), _folder(spark, "data")), again, [SILVER, FACT]).run(lines, 1)
    assert sorted(map(tuple, store.read(FACT).collect())) == sorted(map(tuple, again.read(FACT).collect()))


def test_new_batches_load_and_a_moved_buyer_keeps_all_places(spark):
    lines = _lines(spark)
    paris = lines.where("transaction_id = 'A' AND file_name = 'f1.csv'").withColumns(
        {"customer_city": F.lit("Paris"), "batch_ts": F.lit("2021-01-04 01:30:00").cast("timestamp_ntz")}
    )
    nice = paris.withColumns({"customer_city": F.lit("Nice"), "batch_ts": F.lit("2021-01-04 02:30:00").cast("timestamp_ntz")})
    refused = paris.withColumn("transaction_id", F.lit("")).withColumn("batch_ts", F.lit("2021-01-06 01:30:00").cast("timestamp_ntz"))
    lines = lines.unionByName(paris).unionByName(nice).unionByName(refused)
    store = TableStore(spark, _folder(spark, "store"))
    wh = _warehouse(spark, _empty_landing(spark), _folder(spark, "data"))
    for until in ("2021-01-03", "2022-01-01"):
        IncrementalWarehouse(wh, store, [LOCATIONS]).run(lines.where(F.col("batch_ts") < F.lit(until).cast("timestamp_ntz")))
    assert {r.city for r in store.read(LOCATIONS).collect()} == {"Lyon", "Paris", "Nice"}
    assert {r.transaction_id: r.load_timestamp for r in store.read(LANDING).collect()} == {"A": T[4], "B": T[2], "C": T[2]}
    assert IncrementalWarehouse(wh, store, [LOCATIONS]).pending(lines) == []


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_tables_can_be_read_as_of_any_batch(spark):
    lines = _lines(spark)
    relations = [SILVER, FACT, LOCATIONS, QUARANTINE]
    store = TableStore(spark, _folder(spark, "store"))
    IncrementalWarehouse(_warehouse(spark, _empty_landing(spark), _folder(spark, "data")), store, relations).run(lines)
    assert store.changes(FACT).select("v").distinct().count() == 1  # all batches were written by one job
    stepwise = TableStore(spark, _folder(spark, "store"))
    wh = _warehouse(spark, _empty_landing(spark), _folder(spark, "data"))
    for stamp in (T[0], T[1], T[2], T[4]):
        until = F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz")
        IncrementalWarehouse(wh, stepwise, relations).run(lines.where(F.col("batch_ts") <= until))
        for name in (LANDING, *relations):
            assert _sorted_rows(store.read(name, until=stamp)) == _sorted_rows(stepwise.read(name)), (name, stamp)
    # The last batch changed one transaction, so it wrote one row.
    assert stepwise.changes(FACT).groupBy("v").count().orderBy("v").collect()[-1]["count"] == 1


def test_compacted_table_keeps_its_rows_and_its_past(spark):
    store = TableStore(spark, _folder(spark, "store"))
    IncrementalWarehouse(_warehouse(spark, _empty_landing(spark), _folder(spark, "data")), store, [SILVER]).run(_lines(spark))
    now, then = _sorted_rows(store.read(SILVER)), _sorted_rows(store.read(SILVER, until=T[1]))
    store.compact(SILVER)
    assert store.changes(SILVER).count() == len(now)
    assert _sorted_rows(store.read(SILVER)) == now
    assert _sorted_rows(store.read(SILVER, until=T[1])) == then


def test_silver_moves_no_dimension_keys(spark):
    wh = _warehouse(spark, _empty_landing(spark), _folder(spark, "data"))
    landed = ld.change_log(_lines(spark)).drop("file_name", "file_row")
    silver = sv.silver_transactions(landed, wh.vocab)
    # Only the transaction key is worked out before rows are brought together by it.
    plan = silver._jdf.queryExecution().optimizedPlan().toString()
    assert plan.split("row_number()", 1)[1].count("md5(") == 1
    row = silver.where("customer_email = 'b@x'").first()
    cleaned = sv.clean_transactions(landed, wh.vocab).where("customer_email = 'b@x'").first()
    for key in ("customer_id", "product_id", "customer_location_id"):
        assert row[key] == cleaned[key]


def test_a_load_looks_at_one_version_however_many_there_are(spark, monkeypatch):
    store = TableStore(spark, _folder(spark, "store"))
    for day in T[:2]:
        store.write_changes("t", spark.createDataFrame([("A", day)], "id string, load_timestamp timestamp_ntz"), "id")
    monkeypatch.setattr(store, "_versions", None)
    store.write_changes("t", spark.createDataFrame([(7, T[2])], "id int, load_timestamp timestamp_ntz"), "id")
    monkeypatch.undo()
    assert [r.id for r in store.read("t").orderBy("id").collect()] == ["7", "A"]
