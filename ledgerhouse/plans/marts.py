"""Silver, star schema and revenue reports over the final landing of a data folder.

The final landing is landing_rows with every delivered batch applied; silver, the
fact and the dimensions are derived from it exactly as a full build would.
"""

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.money import revenue as revenue_agg
from ledgerhouse.operators import silver as sv
from ledgerhouse.operators import star
from ledgerhouse.plans.context import Warehouse
from ledgerhouse.sources.store import TableStore, new_work_dir


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, parsed and re-keyed transactions, one row per transaction key, written as a table.

    The landing rows that were dropped as repeated keys are counted in the table
    `silver_repeated_keys` beside it.
    """
    wh = Warehouse(spark, data_dir)
    landed = Observation("landed")
    rows = wh.final_landing.observe(landed, F.count(F.lit(1)).alias("n"), F.max("load_timestamp").alias("mark"))
    store = TableStore(spark, new_work_dir(spark, "silver"))
    store.write("rows", sv.silver_transactions(rows, wh.vocab))
    kept, mark = store.read("rows"), landed.get["mark"]
    dropped = [(landed.get["n"] - kept.count(),)]
    store.write("silver_repeated_keys", spark.createDataFrame(dropped, "dropped long"))
    return kept.withColumn("load_timestamp", F.lit(mark).cast("timestamp"))


def transaction_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table: four keys, the date and three measures."""
    return Warehouse(spark, data_dir).fact


def customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers with names, email and phone."""
    return Warehouse(spark, data_dir).customer_dim


def product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products."""
    return Warehouse(spark, data_dir).product_dim


def location_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (city, country) locations."""
    return Warehouse(spark, data_dir).location_dim


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts joined to their location."""
    wh = Warehouse(spark, data_dir, materialize=True)
    joined = star.star_join(wh.fact, wh.location_dim, "customer_location_id")
    return joined.select("transaction_id", "customer_location_id", "city", "country", "quantity", "price")


def revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue of the fact table and the number of contributing facts."""
    fact = Warehouse(spark, data_dir).fact
    return fact.agg(
        revenue_agg(F.col("quantity"), F.col("price")).alias("total_revenue"),
        F.count_if(F.col("quantity").isNotNull() & F.col("price").isNotNull()).alias("contributing_rows"),
    )


def sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by calendar year, month and quarter (the flagship mart)."""
    wh = Warehouse(spark, data_dir)
    return star.sales_monthly(wh.fact, wh.date_dim)


def sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time revenue per customer key."""
    wh = Warehouse(spark, data_dir, materialize=True)
    return star.sales_by_customer(wh.fact, wh.customer_dim)


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time revenue per country."""
    wh = Warehouse(spark, data_dir, materialize=True)
    return star.sales_by_country(wh.fact, wh.location_dim)


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time revenue and units per product."""
    wh = Warehouse(spark, data_dir, materialize=True)
    return star.sales_by_product(wh.fact, wh.product_dim)


def sales_country_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by country and calendar month."""
    wh = Warehouse(spark, data_dir, materialize=True)
    return star.sales_country_monthly(wh.fact, wh.location_dim, wh.date_dim)


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 customers with the highest all-time revenue."""
    wh = Warehouse(spark, data_dir, materialize=True)
    return star.top_customers(star.sales_by_customer(wh.fact, wh.customer_dim), wh.customer_dim, 100)


def mart_totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the three marts and the revenue lost to undated facts."""
    wh = Warehouse(spark, data_dir, materialize=True)
    return star.mart_totals(
        star.sales_monthly(wh.fact, wh.date_dim),
        star.sales_by_customer(wh.fact, wh.customer_dim),
        star.sales_by_country(wh.fact, wh.location_dim),
        wh.fact,
        wh.date_dim,
    )


def silver_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction keys carried by several landing rows, which silver collapses to one."""
    wh = Warehouse(spark, data_dir)
    cleaned = sv.clean_transactions(wh.final_landing, wh.vocab)
    w = Window.partitionBy("transaction_id").orderBy(F.col("load_timestamp").desc(), F.col("raw_transaction_id").desc())
    ranked = cleaned.select(
        "transaction_id",
        "raw_transaction_id",
        "quantity",
        F.row_number().over(w).alias("_rn"),
    )
    return ranked.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("landing_rows_count"),
        F.max(F.when(F.col("_rn") == 1, F.col("raw_transaction_id"))).alias("kept_raw_id"),
        F.sum(F.when(F.col("_rn") > 1, F.col("quantity").cast("long"))).alias("dropped_quantity"),
    ).where("landing_rows_count > 1")


def parse_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned column: blank, parsed, error and unknown counts over the final landing."""
    wh = Warehouse(spark, data_dir)
    c = sv.clean_transactions(wh.final_landing, wh.vocab)
    date_blank = F.col("raw_date").isNull() | (F.btrim(F.col("raw_date"), F.lit(" ")) == "")
    counts = c.agg(
        F.count_if(date_blank).alias("transaction_date_blank"),
        F.count_if(F.col("transaction_date").isNotNull()).alias("transaction_date_parsed"),
        F.count_if(F.col("date_error")).alias("transaction_date_errors"),
        F.count_if(~date_blank & F.col("transaction_date").isNull() & ~F.col("date_error")).alias("transaction_date_unknown"),
        *[
            agg
            for col in ("price", "tax")
            for agg in (
                F.count_if(F.col(f"{col}_kind") == "blank").alias(f"{col}_blank"),
                F.count_if(F.col(col).isNotNull()).alias(f"{col}_parsed"),
                F.count_if(F.col(f"{col}_kind") == "error").alias(f"{col}_errors"),
                F.count_if((F.col(f"{col}_kind") == "words") & F.col(col).isNull()).alias(f"{col}_unknown"),
            )
        ],
    )
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(col).alias("column_name"),
                        F.col(f"{col}_blank").alias("blank"),
                        F.col(f"{col}_parsed").alias("parsed"),
                        F.col(f"{col}_errors").alias("errors"),
                        F.col(f"{col}_unknown").alias("unknown"),
                    )
                    for col in ("transaction_date", "price", "tax")
                ]
            )
        ).alias("r")
    ).select("r.*")


def approx_distinct_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per calendar month (HyperLogLog++, 1% standard error)."""
    wh = Warehouse(spark, data_dir)
    cal = wh.date_dim.where(F.col("date").isNotNull()).select(
        F.col("date").alias("transaction_date"), F.col("year_number").alias("year"), F.col("month_of_year").alias("month")
    )
    dated = wh.fact.join(cal, "transaction_date", "inner")
    return dated.groupBy("year", "month").agg(
        F.approx_count_distinct("customer_id", 0.01).cast("double").alias("customers_estimate")
    )


def approx_line_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of line revenue per country (mergeable sketches)."""
    wh = Warehouse(spark, data_dir, materialize=True)
    lines = star.star_join(wh.fact, wh.location_dim, "customer_location_id").select(
        "country", (F.col("quantity") * F.col("price")).alias("line_revenue")
    ).where(F.col("line_revenue").isNotNull())
    q = F.percentile_approx("line_revenue", [0.5, 0.9, 0.99], 10000)
    return lines.groupBy("country").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "country", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )

