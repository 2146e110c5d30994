"""Who the customers are, whether they come back and what they spend."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.money import line_amount, round_revenue
from ledgerhouse.operators.groups import same_person
from ledgerhouse.plans.context import Warehouse


def resolve_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind each customer key."""
    return same_person(Warehouse(spark, data_dir, materialize=True).customer_dim)


def cohorts(fact: DataFrame, first_day, last_day) -> DataFrame:
    """Customers by the month of their first purchase, followed over the months after it.

    Facts are summed per customer and month before anything else, so a customer with many
    purchases is one row a month.
    """
    dated = fact.where(F.col("transaction_date").between(first_day, last_day))
    month = (F.year("transaction_date") * 12 + F.month("transaction_date") - 1).alias("month")
    monthly = dated.groupBy("customer_id", month).agg(F.sum(line_amount(F.col("quantity"), F.col("price"))).alias("exact"))
    first = F.min("month").over(Window.partitionBy("customer_id")).alias("first")
    rows = monthly.select("month", "exact", first).groupBy("first", "month").agg(F.count(F.lit(1)).alias("active_customers"), round_revenue(F.sum("exact")).alias("revenue"))
    # Everybody is active in their first month.
    size = F.first("active_customers").over(Window.partitionBy("first").orderBy("month"))
    return rows.select(
        F.floor(F.col("first") / 12).cast("int").alias("cohort_year"),
        (F.col("first") % 12 + 1).alias("cohort_month"),
        (F.col("month") - F.col("first")).alias("months_later"),
        size.alias("cohort_customers"),
        "active_customers",
        "revenue",
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first month come back later, and their revenue."""
    wh = Warehouse(spark, data_dir)
    return cohorts(wh.fact, *wh.calendar_bounds)


def person_records(customers: DataFrame, persons: DataFrame, fact: DataFrame, first_day, last_day) -> DataFrame:
    """One record per person: their current contact data, purchases and all-time revenue.

    Each value comes from the customer key with the latest purchase that has one; the smallest
    id wins among equals.
    """
    in_calendar = F.when(F.col("transaction_date").between(first_day, last_day), F.col("transaction_date"))
    per_key = fact.groupBy(F.col("customer_id").alias("id")).agg(
        F.count(F.lit(1)).alias("purchases"), F.max(in_calendar).alias("last_purchase"), F.sum(line_amount(F.col("quantity"), F.col("price"))).alias("exact")
    )
    keys = persons.select("id", "person_id").join(customers, "id").join(per_key, "id", "left")
    age = F.coalesce(F.datediff(F.lit("9999-12-31"), "last_purchase"), F.lit(2**31 - 1))
    values = ["first_name", "last_name", "email", "phone"]
    latest = [F.min(F.when(F.col(c).isNotNull(), F.struct(age, "id", c)))[c].alias(c) for c in values]
    return keys.groupBy("person_id").agg(
        *latest,
        F.count(F.lit(1)).alias("customer_keys"),
        F.sum(F.coalesce("purchases", F.lit(0))).alias("purchases"),
        F.max("last_purchase").alias("last_purchase"),
        round_revenue(F.sum("exact")).alias("revenue"),
    )


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record for every person."""
    wh = Warehouse(spark, data_dir, materialize=True)
    return person_records(wh.customer_dim, same_person(wh.customer_dim), wh.fact, *wh.calendar_bounds)
