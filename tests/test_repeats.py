"""One row for each key, where only repeated keys move. All rows are made up for the tests."""

import random

from pyspark.sql import functions as F

from ledgerhouse.operators.landing import first_of_each
from ledgerhouse.operators.repeats import first_of_repeated


def _last():
    return [F.col("n").desc()]


def _rows(spark):
    draw = random.Random(3)
    keys = [f"k{draw.randrange(3000)}" for _ in range(2000)] + [None, None, "hot"] + ["hot"] * 500
    return spark.createDataFrame([(k, draw.choice(["a", None]), n, "x" * (n % 7)) for n, k in enumerate(keys)], "id string, part string, n int, text string").repartition(5, "n")


def test_same_rows_as_a_window_over_everything(spark):
    rows = _rows(spark)
    for key in (["id"], ["id", "part"]):
        got = first_of_repeated(rows, key, _last())
        assert got.columns == rows.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, first_of_each(rows, key, _last()).collect()))
    assert first_of_repeated(rows.limit(0), ["id"], _last()).count() == 0


def test_rows_with_a_key_of_their_own_are_not_shuffled(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("id"), F.col("id").cast("int").alias("n"))
    plan = first_of_repeated(rows, ["id"], _last())._jdf.queryExecution().executedPlan().toString()
    # Inputs are printed below what reads them: the only shuffle by key reads what the marks let through.
    assert plan.count("hashpartitioning") == 1 and plan.index("hashpartitioning") < plan.rindex("bit_get")
