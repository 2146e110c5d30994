"""Revenue marts and the quality gate on a few rows that are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerhouse.operators import quality, star

DAY, LATER = dt.date(2021, 1, 5), dt.date(2021, 4, 1)


@pytest.fixture(scope="module")
def fact(spark):
    rows = [
        ("ada", "cup", "lyon", DAY, 2, Decimal("10.25")),
        ("ada", "pot", "nice", DAY, 1, Decimal("5.00")),
        ("bo", "cup", "rome", LATER, 3, Decimal("1.10")),
        ("bo", "cup", "rome", dt.date(1999, 1, 1), 1, Decimal("7.00")),  # before the calendar
        ("bo", "cup", "rome", None, 1, Decimal("2.00")),
        ("gone", "cup", "lost", DAY, 1, Decimal("100.00")),  # neither buyer nor place is a member
        (None, "cup", None, DAY, None, Decimal("3.00")),
    ]
    return spark.createDataFrame(rows, "customer_id string, product_id string, customer_location_id string, transaction_date date, quantity int, price decimal(38,2)")


@pytest.fixture(scope="module")
def calendar(spark):
    rows = [(DAY, 2021, 1, 1), (LATER, 2021, 4, 2), (dt.date(2021, 5, 1), 2021, 5, 2), (None, None, None, None)]
    return spark.createDataFrame(rows, "date date, year_number int, month_of_year int, quarter_of_year int")


def _revenues(df, *keys):
    return {tuple(r[k] for k in keys): float(r[df.columns[-1]]) for r in df.collect()}


def test_monthly_mart_leaves_out_undated_rows_and_empty_months(fact, calendar):
    assert _revenues(star.sales_monthly(fact, calendar), "year", "month", "quarter") == {(2021, 1, 1): 125.5, (2021, 4, 2): 3.3}


def test_customer_mart_holds_members_only(spark, fact):
    members = spark.createDataFrame([("ada",), ("bo",), ("idle",)], "id string")
    assert _revenues(star.sales_by_customer(fact, members), "customer_id") == {("ada",): 25.5, ("bo",): 12.3}


def test_country_mart_adds_up_places(spark, fact):
    places = spark.createDataFrame([("lyon", "France"), ("nice", "France"), ("rome", "Italy"), ("oslo", "Norway")], "id string, country string")
    assert _revenues(star.sales_by_country(fact, places), "country") == {("France",): 25.5, ("Italy",): 12.3}


def _gate(spark, failing):
    report = [(model, "error" if model in failing else "warn") for model in quality.RELATIONS if model != "gold.date_dim"]
    rows = quality.quality_gate(spark, spark.createDataFrame(report, "model string, status string")).collect()
    assert len(rows) == len(quality.RELATIONS)
    assert {r.relation for r in rows if r.has_error} == failing
    return {r.relation for r in rows if r.held_back}


def test_gate_holds_back_all_that_follows_an_error(spark):
    assert _gate(spark, set()) == set()
    assert _gate(spark, {"gold.customer_dim"}) == {"marts.agg_sales_customer"}
    marts = {"marts.agg_sales_monthly", "marts.agg_sales_customer", "marts.agg_sales_country"}
    assert _gate(spark, {"gold.transaction_fct"}) == marts
    assert _gate(spark, {"bronze.customer_transactions"}) == set(quality.RELATIONS) - {"bronze.customer_transactions", "gold.date_dim"}
