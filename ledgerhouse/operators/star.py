"""Star joins and revenue marts.

Marts aggregate the fact by the dimension key first (partial aggregation on the map
side, so a hot customer or country collapses before the shuffle) and join the much
smaller aggregate to the dimension. The calendar comes marked for broadcast where its
configured range is small enough; customer, product and location dimensions grow with the data and
are left to the planner (AQE turns a small one into a broadcast at run time).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.money import line_amount, revenue, round_revenue


def star_join(fact: DataFrame, dim: DataFrame, fk: str, pk: str = "id") -> DataFrame:
    """Inner equi-join of fact and dimension; NULL and unmatched keys drop out."""
    return fact.join(dim, fact[fk] == dim[pk], "inner")


def _exact_sum(df: DataFrame) -> DataFrame:
    return F.sum(line_amount(F.col("quantity"), F.col("price")))


def _calendar(date_dim: DataFrame) -> DataFrame:
    return date_dim.where(F.col("date").isNotNull()).select(
        F.col("date"),
        F.col("year_number").alias("year"),
        F.col("month_of_year").alias("month"),
        F.col("quarter_of_year").alias("quarter"),
    )


def sales_monthly(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Revenue by calendar year, month and quarter; facts outside the calendar drop out."""
    joined = fact.join(_calendar(date_dim), fact["transaction_date"] == F.col("date"), "inner")
    return joined.groupBy("year", "month", "quarter").agg(
        revenue(F.col("quantity"), F.col("price")).alias("monthly_revenue")
    )


def sales_by_customer(fact: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """All-time revenue per customer key with a dimension member."""
    per_key = fact.groupBy("customer_id").agg(revenue(F.col("quantity"), F.col("price")).alias("revenue"))
    members = customer_dim.select(F.col("id").alias("customer_id"))
    return per_key.join(members, "customer_id", "left_semi")


def sales_by_country(fact: DataFrame, location_dim: DataFrame) -> DataFrame:
    """All-time revenue per country (the column keeps the name monthly_revenue)."""
    per_location = fact.groupBy("customer_location_id").agg(
        _exact_sum(fact).alias("exact"), F.count(F.lit(1)).alias("facts")
    )
    joined = per_location.join(
        location_dim.select(F.col("id").alias("customer_location_id"), "country"),
        "customer_location_id",
        "inner",
    )
    return joined.groupBy("country").agg(round_revenue(F.sum("exact")).alias("monthly_revenue"))


def sales_by_product(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """All-time revenue and units per product."""
    per_key = fact.groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("units"),
        revenue(F.col("quantity"), F.col("price")).alias("revenue"),
    )
    names = product_dim.select(F.col("id").alias("product_id"), "name")
    return per_key.join(names, "product_id", "inner").select("product_id", "name", "units", "revenue")


def sales_country_monthly(fact: DataFrame, location_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Revenue by country and calendar month; facts outside the calendar drop out."""
    dated = fact.join(_calendar(date_dim), fact["transaction_date"] == F.col("date"), "inner")
    per_location = dated.groupBy("customer_location_id", "year", "month").agg(_exact_sum(dated).alias("exact"))
    joined = per_location.join(
        location_dim.select(F.col("id").alias("customer_location_id"), "country"),
        "customer_location_id",
        "inner",
    )
    return joined.groupBy("country", "year", "month").agg(round_revenue(F.sum("exact")).alias("revenue"))


def top_customers(by_customer: DataFrame, customer_dim: DataFrame, n: int = 100) -> DataFrame:
    """The n customers with the highest revenue (ties by customer key), ranked 1..n.

    The top-n is taken per partition before a single merge (TakeOrderedAndProject),
    so only n rows per partition ever move.
    """
    top = (
        by_customer.where(F.col("revenue").isNotNull())
        .orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
        .limit(n)
    )
    named = top.join(
        customer_dim.select(F.col("id").alias("customer_id"), "first_name", "last_name", "email"),
        "customer_id",
        "left",
    )
    w = Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
    return named.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "revenue",
    )


def mart_totals(
    monthly: DataFrame, by_customer: DataFrame, by_country: DataFrame, fact: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Totals of the three marts and the revenue the monthly mart loses to undated facts."""
    in_calendar = _calendar(date_dim).select(F.col("date").alias("transaction_date"), F.lit(True).alias("_dated"))
    undated = fact.join(in_calendar, "transaction_date", "left").where(F.col("_dated").isNull())
    lost = undated.agg(
        revenue(F.col("quantity"), F.col("price")).alias("undated_revenue"),
        F.count(F.lit(1)).alias("undated_rows"),
    )
    m = monthly.agg(F.sum("monthly_revenue").cast("decimal(38,2)").alias("monthly_total"))
    c = by_customer.agg(F.sum("revenue").cast("decimal(38,2)").alias("customer_total"))
    k = by_country.agg(F.sum("monthly_revenue").cast("decimal(38,2)").alias("country_total"))
    # Each side is a single-row aggregate, so these joins pair exactly one row each.
    one = F.lit(1)
    return (
        m.withColumn("_k", one)
        .join(c.withColumn("_k", one), "_k")
        .join(k.withColumn("_k", one), "_k")
        .join(lost.withColumn("_k", one), "_k")
        .select("monthly_total", "customer_total", "country_total", "undated_revenue", "undated_rows")
    )
