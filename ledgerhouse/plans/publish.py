"""Publishing the warehouse: catalog tables and views, CSV chunks, the gated first build
and ad-hoc SQL with the number-word functions."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.functions.money import PRICE_TYPE
from ledgerhouse.functions.numbers import number_words_key_sql, spell_sql, words_parse_sql
from ledgerhouse.operators import landing as ld
from ledgerhouse.operators import quality as qa
from ledgerhouse.operators import silver as sv
from ledgerhouse.plans.context import Warehouse
from ledgerhouse.schemas import LANDING_COLUMNS
from ledgerhouse.sources import catalog
from ledgerhouse.sources.csv import csv_chunk_sink as write_chunks
from ledgerhouse.sources.csv import csv_read
from ledgerhouse.sources.store import TableStore, new_work_dir

# CSV chunks hold ten rows each, the size the upstream loader uses.
CHUNK_ROWS = 10

_REVENUE_SQL = (
    "CAST(round(sum(CAST(f.quantity AS DECIMAL(10,0)) * TRY_CAST(f.price AS " + PRICE_TYPE.upper() + ")), 2)"
    " AS DECIMAL(38,2))"
)

# Mart views, over catalog tables only, so they always reflect the current tables.
SALES_MONTHLY_VIEW_SQL = (
    "SELECT d.year_number AS year, d.month_of_year AS month, d.quarter_of_year AS quarter, "
    f"{_REVENUE_SQL} AS monthly_revenue "
    "FROM {fact} f JOIN {date_dim} d ON f.transaction_date = d.date "
    "GROUP BY d.year_number, d.month_of_year, d.quarter_of_year"
)
SALES_BY_CUSTOMER_VIEW_SQL = (
    f"SELECT f.customer_id, {_REVENUE_SQL} AS revenue "
    "FROM {fact} f JOIN {customer_dim} c ON f.customer_id = c.id GROUP BY f.customer_id"
)
SALES_BY_COUNTRY_VIEW_SQL = (
    f"SELECT l.country, {_REVENUE_SQL} AS monthly_revenue "
    "FROM {fact} f JOIN {location_dim} l ON f.customer_location_id = l.id GROUP BY l.country"
)


def _q(qualified: str) -> str:
    ns, name = qualified.split(".", 1)
    return f"`{ns}`.`{name}`"


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """landing_rows published as a catalog table and read back by name."""
    wh = Warehouse(spark, data_dir)
    store = TableStore(spark, new_work_dir(spark, "catalog"))
    name = catalog.table_sink(spark, wh.landing_rows.select(*LANDING_COLUMNS), "landing", "customer_transactions", store)
    return catalog.table_scan(spark, name)


def table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rebuilt as the catalog table silver.transaction, replacing earlier contents, and read back."""
    wh = Warehouse(spark, data_dir)
    store = TableStore(spark, new_work_dir(spark, "catalog"))
    ns = catalog.namespace("silver", catalog.PRODUCTION)
    name = catalog.table_sink(spark, wh.silver, ns, "transaction", store)
    return catalog.table_scan(spark, name)


def publish_monthly_mart(spark: SparkSession, wh: Warehouse, store: TableStore, target: str, user=None) -> str:
    fact = catalog.table_sink(spark, wh.fact, catalog.namespace("gold", target, user), "transaction_fct", store)
    cal = catalog.table_sink(spark, wh.date_dim, catalog.namespace("gold", target, user), "date_dim", store)
    sql = SALES_MONTHLY_VIEW_SQL.format(fact=_q(fact), date_dim=_q(cal))
    return catalog.view_sink(spark, sql, catalog.namespace("marts", target, user), "agg_sales_monthly", store.root)


def view_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly mart published as marts.agg_sales_monthly, a view over stored tables."""
    wh = Warehouse(spark, data_dir)
    store = TableStore(spark, new_work_dir(spark, "catalog"))
    view = publish_monthly_mart(spark, wh, store, catalog.PRODUCTION)
    return catalog.table_scan(spark, view)


def csv_chunk_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """landing_rows written as CSV files of at most ten rows, read back under its schema."""
    lr = Warehouse(spark, data_dir).landing_rows.select(*LANDING_COLUMNS)
    path = new_work_dir(spark, "csv-chunks")
    write_chunks(lr, path, CHUNK_ROWS)
    return csv_read(spark, path, lr.schema)


def date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar dimension written as a table (once) and read back."""
    wh = Warehouse(spark, data_dir)
    store = TableStore(spark, new_work_dir(spark, "calendar"))
    if not store.exists("date_dim"):
        store.write("date_dim", wh.date_dim)
    return store.read("date_dim")


# -- ad-hoc SQL -----------------------------------------------------------------------
def register_number_functions(spark: SparkSession, low: int = 0, high: int = 200000) -> None:
    """SQL functions number_to_words(x) and words_to_number(text) for ad-hoc queries.

    words_to_number is an exact match against the spellings of low..high: the words are
    parsed and accepted only when the result is in range and spells back to the key.
    """
    statements = [
        f"CREATE OR REPLACE TEMPORARY FUNCTION spell_number(n BIGINT) RETURNS STRING RETURN {spell_sql('n')}",
        "CREATE OR REPLACE TEMPORARY FUNCTION number_to_words(x DOUBLE) RETURNS STRING RETURN "
        "CASE WHEN round(x, 2) < 0 THEN concat('minus ', spell_number(CAST(floor(abs(round(x, 2))) AS BIGINT))) "
        "ELSE spell_number(CAST(floor(abs(round(x, 2))) AS BIGINT)) END",
        f"CREATE OR REPLACE TEMPORARY FUNCTION number_words_value(k STRING) RETURNS BIGINT RETURN {words_parse_sql('k')}",
        "CREATE OR REPLACE TEMPORARY FUNCTION number_words_lookup(k STRING) RETURNS BIGINT RETURN "
        f"CASE WHEN number_words_value(k) BETWEEN {int(low)} AND {int(high)} "
        "AND spell_number(number_words_value(k)) = k THEN number_words_value(k) END",
        "CREATE OR REPLACE TEMPORARY FUNCTION words_to_number(txt STRING) RETURNS BIGINT RETURN "
        f"CASE WHEN startswith(lower(txt), 'minus') THEN -number_words_lookup({number_words_key_sql('txt')}) "
        f"ELSE number_words_lookup({number_words_key_sql('txt')}) END",
    ]
    for s in statements:
        spark.sql(s)


def run_sql(spark: SparkSession, query: str, low: int = 0, high: int = 200000) -> DataFrame:
    """Answer ad-hoc SQL over the published layers with the number functions registered."""
    register_number_functions(spark, low, high)
    return spark.sql(query)


# An example ad-hoc question: monthly revenue, spelled, and checked back to a number.
EXAMPLE_SQL = (
    "SELECT year, month, monthly_revenue, number_to_words(monthly_revenue) AS revenue_words, "
    "words_to_number(number_to_words(monthly_revenue / 100)) AS hundreds_back "
    "FROM {view}"
)


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-hoc SQL over the published monthly mart using both number-word functions."""
    wh = Warehouse(spark, data_dir)
    store = TableStore(spark, new_work_dir(spark, "catalog"))
    user = "adhoc_" + uuid.uuid4().hex[:8]
    view = publish_monthly_mart(spark, wh, store, "dev", user)
    lo, hi = wh.words_range
    return run_sql(spark, EXAMPLE_SQL.format(view=_q(view)), lo, hi)


# -- the gated first build ------------------------------------------------------------
# Checks that never go above warn in the gated build: missing quantities are expected
# (they are quarantined), and repeat customers share email and phone.
BUILD_WARN_ONLY = [
    ("bronze.customer_transactions", "quantity", "not_null"),
    ("silver.transaction", "quantity", "not_null"),
    ("gold.transaction_fct", "quantity", "not_null"),
    ("silver.transaction", "customer_email", "unique"),
    ("silver.transaction", "customer_phone", "unique"),
]
BUILD_ORDER = [
    "bronze.customer_transactions",
    "bronze.missing_quantity",
    "silver.transaction",
    "gold.date_dim",
    "gold.customer_dim",
    "gold.product_dim",
    "gold.location_dim",
    "gold.transaction_fct",
    "marts.agg_sales_monthly",
    "marts.agg_sales_customer",
    "marts.agg_sales_country",
]
VIEWS = {"bronze.customer_transactions", "marts.agg_sales_monthly", "marts.agg_sales_customer", "marts.agg_sales_country"}


def build_warehouse_job(
    spark: SparkSession, wh: Warehouse, landing: DataFrame, checks: DataFrame, store: TableStore, target: str, user=None
) -> DataFrame:
    """Build the eleven relations in dependency order, testing each after it is written.

    A relation with an error holds back everything built from it. Returns (relation,
    held_back, row_count); the full quality report is recorded as a table.
    """
    names: dict[str, str] = {}

    def ns(layer):
        return catalog.namespace(layer, target, user)

    landing_table = catalog.table_sink(spark, landing.select(*LANDING_COLUMNS), ns("landing"), "customer_transactions", store)

    def build(rel: str) -> str:
        layer, name = rel.split(".")
        if rel == "bronze.customer_transactions":
            return catalog.view_sink(spark, f"SELECT * FROM {_q(landing_table)}", ns(layer), name, store.root)
        if rel == "bronze.missing_quantity":
            bronze = spark.table(names["bronze.customer_transactions"])
            return catalog.table_sink(spark, bronze.where(F.col("quantity").isNull()), ns(layer), name, store)
        if rel == "silver.transaction":
            bronze = spark.table(names["bronze.customer_transactions"])
            df = sv.silver_transactions(bronze, wh.vocab, stamp=ld.mark_value(bronze))
            return catalog.table_sink(spark, df, ns(layer), name, store)
        if rel == "gold.date_dim":
            if spark.catalog.tableExists(f"{ns(layer)}.{name}"):
                return f"{ns(layer)}.{name}"
            return catalog.table_sink(spark, wh.date_dim, ns(layer), name, store)
        if layer == "gold":
            silver = spark.table(names["silver.transaction"])
            make = {
                "customer_dim": sv.customer_dim,
                "product_dim": sv.product_dim,
                "location_dim": sv.location_dim,
                "transaction_fct": sv.transaction_fact,
            }[name]
            return catalog.table_sink(spark, make(silver), ns(layer), name, store)
        fact = _q(names["gold.transaction_fct"])
        sql = {
            "agg_sales_monthly": SALES_MONTHLY_VIEW_SQL.format(fact=fact, date_dim=_q(names.get("gold.date_dim", ""))),
            "agg_sales_customer": SALES_BY_CUSTOMER_VIEW_SQL.format(fact=fact, customer_dim=_q(names.get("gold.customer_dim", ""))),
            "agg_sales_country": SALES_BY_COUNTRY_VIEW_SQL.format(fact=fact, location_dim=_q(names.get("gold.location_dim", ""))),
        }[name]
        return catalog.view_sink(spark, sql, ns(layer), name, store.root)

    spec = checks.collect()
    errors: set[str] = set()
    rows = []
    reports = []
    for rel in BUILD_ORDER:
        if qa.ancestors(rel) & errors:
            rows.append((rel, True, None))
            continue
        names[rel] = build(rel)
        own = [r for r in spec if r["model"] == rel]
        if own:
            relations = {m: spark.table(q) for m, q in names.items()}
            own_checks = checks.where(F.col("model") == rel)
            report = qa.quality_report(qa.run_checks(relations, own_checks), BUILD_WARN_ONLY)
            version = store.write(f"build_quality_{rel}", report)
            recorded = spark.read.parquet(store.path(f"build_quality_{rel}", version))
            reports.append(recorded)
            if recorded.where(F.col("status") == "error").limit(1).count() > 0:
                errors.add(rel)
        rows.append((rel, False, spark.table(names[rel]).count()))
    if reports:
        full = reports[0]
        for r in reports[1:]:
            full = full.unionByName(r)
        catalog.table_sink(spark, full, ns("audit"), "quality_report", store)
    return spark.createDataFrame(rows, "relation string, held_back boolean, row_count bigint")


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """First build of the warehouse from landing_rows, gated by its quality checks."""
    wh = Warehouse(spark, data_dir)
    store = TableStore(spark, new_work_dir(spark, "warehouse"))
    user = "build_" + uuid.uuid4().hex[:8]
    return build_warehouse_job(spark, wh, wh.landing_rows, wh.table("dq_checks"), store, "dev", user)
