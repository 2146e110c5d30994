"""Data-quality reports over the warehouse built from the final landing."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.operators import quality as qa
from ledgerhouse.operators import star
from ledgerhouse.plans.context import Warehouse
from ledgerhouse.schemas import SILVER_COLUMNS
from ledgerhouse.sources.store import TableStore, materialized, new_work_dir

UNIQUE_SILVER_COLUMNS = ["transaction_id", "customer_email", "customer_phone"]


def stored_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse with its landing, silver and dimensions written once, since every check reads them again."""
    wh = Warehouse(spark, data_dir, materialize=True)
    for name in ("final_landing", "customer_dim", "product_dim", "location_dim"):
        setattr(wh, name, materialized(getattr(wh, name), name))
    return wh


def warehouse_relations(wh: Warehouse) -> dict[str, DataFrame]:
    """The eleven relations of a full build over the final landing, by model name."""
    return {
        "bronze.customer_transactions": wh.final_landing,
        "silver.transaction": wh.silver,
        "gold.transaction_fct": wh.fact,
        "gold.customer_dim": wh.customer_dim,
        "gold.product_dim": wh.product_dim,
        "gold.location_dim": wh.location_dim,
        "gold.date_dim": wh.date_dim,
        "marts.agg_sales_monthly": star.sales_monthly(wh.fact, wh.date_dim),
        "marts.agg_sales_customer": star.sales_by_customer(wh.fact, wh.customer_dim),
        "marts.agg_sales_country": star.sales_by_country(wh.fact, wh.location_dim),
    }


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every silver column."""
    return qa.not_null_failures(Warehouse(spark, data_dir).silver, SILVER_COLUMNS)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of silver's unique columns (values, not rows)."""
    silver = Warehouse(spark, data_dir, materialize=True).silver
    parts = [qa.unique_failures(silver, c) for c in UNIQUE_SILVER_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose non-NULL key has no parent in its dimension or the calendar."""
    wh = Warehouse(spark, data_dir, materialize=True)
    pairs = [
        ("customer_id", wh.customer_dim, "id", "customer_dim.id", False),
        ("product_id", wh.product_dim, "id", "product_dim.id", False),
        ("customer_location_id", wh.location_dim, "id", "location_dim.id", False),
        ("transaction_date", wh.date_dim, "date", "date_dim.date", True),
    ]
    out = None
    for fk, parent, pk, label, bounded in pairs:
        part = qa.relationship_failures(wh.fact, fk, parent, pk, broadcast_parent=bounded).selectExpr(
            "column_name", f"'{label}' AS parent", "failures"
        )
        out = part if out is None else out.unionByName(part)
    return out


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 58 assertions over the warehouse, recorded as a table and read back."""
    wh = stored_warehouse(spark, data_dir)
    report = qa.quality_report(qa.run_checks(warehouse_relations(wh), wh.table("dq_checks")))
    store = TableStore(spark, new_work_dir(spark, "quality"))
    store.write("quality_report", report)
    return store.read("quality_report")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which relations have errors and which are held back by an upstream error."""
    return qa.quality_gate(spark, quality_report(spark, data_dir))
