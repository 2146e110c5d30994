"""Edge vectors of the cleaning, number-word, key and money functions."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerhouse.functions import numbers as nw
from ledgerhouse.functions.dates import date_error, parse_date
from ledgerhouse.functions.keys import surrogate_key
from ledgerhouse.functions.money import revenue
from ledgerhouse.functions.text import blank_to_null, missing_to_null
from ledgerhouse.operators import generators as gen
from ledgerhouse.operators import quality as qa
from ledgerhouse.operators import silver as sv
from ledgerhouse.plans.publish import register_number_functions


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_blank_to_null(spark):
    got = [r[0] for r in _one_col(spark, [" a ", "", "   ", "\t", None, " Lyon"]).select(blank_to_null(F.col("v"))).collect()]
    assert got == ["a", None, None, "\t", None, " Lyon"]


def test_missing_tokens_exact(spark):
    got = [r[0] for r in _one_col(spark, ["NA", " NA", "Null", "n/a", "NAN", "#N/A N/A", "x"]).select(missing_to_null(F.col("v"))).collect()]
    assert got == [None, " NA", "Null", None, "NAN", None, "x"]


def test_dates(spark):
    vals = ["2023-07-18", "18-07-2023", "18/07/2023", "2023/07/18", "18-07-23", "2023-07-18 10:11:12",
            "03-04-2023", "01-02-69", "01-02-70", "2023-7-1", "2023-07-18T10:11:12", "July 18",
            "07-18-2023", "31-02-2023", " 2023-07-18 ", None, "18.07.2023", "2023-07-18\n"]
    rows = _one_col(spark, vals).select(parse_date(F.col("v")), date_error(F.col("v"))).collect()
    d = dt.date(2023, 7, 18)
    assert [r[0] for r in rows] == [d] * 6 + [dt.date(2023, 4, 3), dt.date(2069, 2, 1), dt.date(1970, 2, 1)] + [None] * 5 + [d, None, None, None]
    assert [r[1] for r in rows] == [False] * 12 + [True, True] + [False] * 4


def test_round_half_even(spark):
    got = [r[0] for r in _one_col(spark, [2.5, 3.5, 2.7, -2.5, None], "double").select(nw.round_to_int(F.col("v"))).collect()]
    assert got == [2, 4, 3, -2, None]


def test_number_words_detection_and_key(spark):
    vals = ["Two Hundred", "-five", "Infinity", "12d", "$5", "1e3", "", "five\n", None]
    got = [r[0] for r in _one_col(spark, vals).select(nw.is_number_words(F.col("v"))).collect()]
    assert got == [True, True, True, False, False, False, False, False, None]
    keys = _one_col(spark, ["One-Hundred-and-Five", "Minus-Five", "-five", "twenty minus five"]).select(
        nw.number_words_key(F.col("v")), nw.number_words_negative(F.col("v"))
    ).collect()
    assert [tuple(r) for r in keys] == [("one hundred five", False), ("five", True), ("five", False), ("twenty five", False)]


def test_vocabulary_spellings(spark):
    vocab = gen.number_readings(spark, 0, 200000)
    rows = dict(vocab.where(F.col("num").isin(0, 7, 19, 40, 101, 1000, 110015, 200000)).collect())
    assert rows == {0: "zero", 7: "seven", 19: "nineteen", 40: "forty", 101: "one hundred one", 1000: "one thousand",
                    110015: "one hundred ten thousand fifteen", 200000: "two hundred thousand"}
    assert vocab.select("num_reading").distinct().count() == 200001


def test_sql_functions_round_trip_whole_vocabulary(spark):
    """Every spelling maps back to its number through the SQL functions (exact lookup law)."""
    register_number_functions(spark)
    gen.number_readings(spark, 0, 200000).createOrReplaceTempView("vocab_test")
    bad = spark.sql(
        "SELECT count(*) FROM vocab_test WHERE words_to_number(num_reading) <=> num = false "
        "OR number_to_words(CAST(num AS DOUBLE)) <> num_reading"
    ).first()[0]
    assert bad == 0
    got = spark.sql(
        "SELECT words_to_number('twelve hundred'), words_to_number('a hundred'), words_to_number('minus zero'), "
        "words_to_number('two hundred thousand one'), words_to_number('one  hundred'), number_to_words(-0.5), "
        "number_to_words(1234567.0), number_to_words(0.99)"
    ).first()
    assert tuple(got) == (None, None, 0, None, None, "minus zero",
                          "one million two hundred thirty four thousand five hundred sixty seven", "zero")


def test_parse_amounts_lookup(spark):
    vocab = F.broadcast(gen.number_readings(spark, 0, 200000))
    vals = ["12.50", "1e3", "zero", "twenty-one", "One Hundred and Twenty", "two hundred thousand",
            "one-hundred-and-five", "minus five", "Minus-Five", "-five", "twenty minus five",
            "two hundred thousand one", "a hundred", "Infinity", "$5", "1,200", "12d", "", None]
    out = sv.words_lookup(_one_col(spark, vals), "v", vocab, "a").select("v", "a_amount", "a_kind").collect()
    by = {r[0]: (r[1], r[2]) for r in out}
    assert by["12.50"] == (12.5, "decimal") and by["1e3"] == (1000.0, "decimal")
    assert [by[v][0] for v in ["zero", "twenty-one", "One Hundred and Twenty", "two hundred thousand", "one-hundred-and-five"]] == [0, 21, 120, 200000, 105]
    assert [by[v][0] for v in ["minus five", "Minus-Five", "-five", "twenty minus five"]] == [-5, -5, 5, 25]
    assert [by[v] for v in ["two hundred thousand one", "a hundred", "Infinity"]] == [(None, "words")] * 3
    assert [by[v] for v in ["$5", "1,200", "12d"]] == [(None, "error")] * 3
    assert by[""] == (None, "blank") and by[None] == (None, "blank")


def test_surrogate_keys(spark):
    df = spark.createDataFrame(
        [("Widget", None, "Lyon", "France", dt.date(2023, 7, 18))], "p string, n string, city string, country string, d date"
    )
    r = df.select(
        surrogate_key(F.col("p")),
        surrogate_key(F.col("n")),
        surrogate_key(F.col("city"), F.col("country")),
        surrogate_key(F.col("n"), F.col("country")),
        surrogate_key(F.lit("Ada"), F.lit("Byron"), F.lit("ada@example.com"), F.lit("555-0100")),
        surrogate_key(F.lit("Ada"), F.lit("Byron"), F.lit("ada@example.com"), F.lit("555-0100"), F.col("p"), F.col("d")),
    ).first()
    assert tuple(r) == (
        "6ed562a0d4381eef12d92c87520f3208",
        "f14cc5cdce0420f4a5a6b6d9d7b85f39",
        "0ce7d1d95c3130029140b6d34f8730f7",
        "6b60224146d7d169e9426c70abf2eca4",
        "11f5137f7437f096db113f450fdc7007",
        "0abc04cef3d123d183d857ce1d4213b4",
    )


def test_revenue_exact_and_null_groups(spark):
    df = spark.createDataFrame([("a", 3, 0.145), ("b", None, 1.0), ("b", 2, None)], "g string, q int, p double")
    got = {r[0]: r[1] for r in df.groupBy("g").agg(revenue(F.col("q"), F.col("p"))).collect()}
    assert got == {"a": Decimal("0.44"), "b": None}


def test_calendar(spark):
    cal = gen.date_dim(spark, "2020-01-01", "2050-12-31")
    assert cal.count() == 11323
    assert cal.where(F.col("date").isNull()).count() == 1
    r = cal.where(F.col("date") == F.lit("2021-01-03").cast("date")).first()
    assert (r["day_of_week"], r["week_of_year"]) == ("Sunday", 1)


def test_quality_checks(spark):
    s = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "v string")
    assert qa.unique_failures(s, "v").first()["failures"] == 1
    child = spark.createDataFrame([("x",), ("x",), (None,)], "k string")
    parent = spark.createDataFrame([("y",), (None,)], "id string")
    assert qa.relationship_failures(child, "k", parent, "id").first()["failures"] == 2
    st = spark.createDataFrame([(0,), (1,), (20,), (21,)], "f long").select(qa.status(F.col("f"), F.lit(20))).collect()
    assert [r[0] for r in st] == ["pass", "warn", "warn", "error"]
