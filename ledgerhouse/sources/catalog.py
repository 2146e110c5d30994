"""Publishing tables and views in the session catalog, one namespace per layer.

A layer's namespace is `<layer>` for the production target and `<user>_<layer>`
otherwise, so developers never overwrite production relations. Tables are external
Parquet tables whose data lives in versioned folders; rebuilding a table writes a new
version and then repoints the table with ALTER TABLE ... SET LOCATION, so a reader sees
either the old rows or the new ones, never a half-written table, and nothing is ever
appended. Views store no rows and must refer only to catalog tables.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.sources.store import TableStore

PRODUCTION = "prod"


def namespace(layer: str, target: str = PRODUCTION, user: str | None = None) -> str:
    """`<layer>` in production, `<user>_<layer>` for any other target."""
    if target == PRODUCTION:
        return layer
    if not user:
        raise ValueError("a non-production target needs a user name")
    return f"{user}_{layer}"


def ensure_namespace(spark: SparkSession, ns: str, root: str) -> None:
    """Create the database with an explicit shared location (never the local default)."""
    if not spark.catalog.databaseExists(ns):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}` LOCATION '{root}/{ns}.db'")


def table_sink(spark: SparkSession, df: DataFrame, ns: str, name: str, store: TableStore) -> str:
    """Fully rebuild table ns.name from df; returns the qualified name."""
    ensure_namespace(spark, ns, store.root)
    version = store.write(f"{ns}.{name}", df)
    location = store.path(f"{ns}.{name}", version)
    qualified = f"`{ns}`.`{name}`"
    if spark.catalog.tableExists(f"{ns}.{name}"):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {qualified}")
    else:
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")
    return f"{ns}.{name}"


def view_sink(spark: SparkSession, sql: str, ns: str, name: str, root: str) -> str:
    """Publish a query over catalog tables as a view (no rows stored)."""
    ensure_namespace(spark, ns, root)
    spark.sql(f"CREATE OR REPLACE VIEW `{ns}`.`{name}` AS {sql}")
    return f"{ns}.{name}"


def table_scan(spark: SparkSession, qualified: str) -> DataFrame:
    """Read a published table or view by name."""
    return spark.table(qualified)
