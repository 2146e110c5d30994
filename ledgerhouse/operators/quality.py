"""Data-quality assertions: not_null, unique and relationships, a report and a gate.

Each relation is scanned once for all of its not_null checks (one aggregate row,
unpivoted); every unique check is one partially-aggregated groupBy; every
relationships check is one anti join. The report is 58 small rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Which relation is built from which: bronze feeds the quarantine and silver, silver
# feeds the fact and the three dimensions, each mart reads the fact and its dimension
# or the calendar.
LINEAGE = {
    "bronze.customer_transactions": [],
    "bronze.missing_quantity": ["bronze.customer_transactions"],
    "silver.transaction": ["bronze.customer_transactions"],
    "gold.transaction_fct": ["silver.transaction"],
    "gold.customer_dim": ["silver.transaction"],
    "gold.product_dim": ["silver.transaction"],
    "gold.location_dim": ["silver.transaction"],
    "gold.date_dim": [],
    "marts.agg_sales_monthly": ["gold.transaction_fct", "gold.date_dim"],
    "marts.agg_sales_customer": ["gold.transaction_fct", "gold.customer_dim"],
    "marts.agg_sales_country": ["gold.transaction_fct", "gold.location_dim"],
}
RELATIONS = list(LINEAGE)


def ancestors(relation: str) -> set[str]:
    """Every relation the given one is built from, directly or indirectly."""
    seen: set[str] = set()
    stack = list(LINEAGE[relation])
    while stack:
        r = stack.pop()
        if r not in seen:
            seen.add(r)
            stack.extend(LINEAGE[r])
    return seen


def not_null_failures(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, failures): NULL count per column, from one pass over the relation."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "failures").select(
        "column_name", F.col("failures").cast("long")
    )


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """(column_name, failures): distinct non-NULL values that occur on more than one row."""
    repeated = df.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1")
    return repeated.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(column).alias("column_name"), F.col("failures").cast("long")
    )


def relationship_failures(child: DataFrame, fk: str, parent: DataFrame, pk: str, broadcast_parent=False) -> DataFrame:
    """(column_name, failures): child rows whose non-NULL key equals no non-NULL parent key."""
    keys = parent.where(F.col(pk).isNotNull()).select(F.col(pk).alias("_pk")).distinct()
    if broadcast_parent:
        keys = F.broadcast(keys)
    orphans = child.where(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("_pk"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(fk).alias("column_name"), F.col("failures").cast("long")
    )


def status(failures, error_above) -> F.Column:
    return (
        F.when(failures == 0, F.lit("pass"))
        .when(failures > error_above, F.lit("error"))
        .otherwise(F.lit("warn"))
    )


def run_checks(relations: dict[str, DataFrame], checks: DataFrame, bounded_parents=("gold.date_dim",)) -> DataFrame:
    """Failures of every assertion in `checks` over the given relations.

    checks: (check_id, model, column_name, test, parent_model, parent_column,
    error_above), a small configuration table read once on the driver to plan the work.
    Returns (check_id, model, column_name, test, failures, error_above).
    """
    spec = checks.collect()
    unknown = {r["test"] for r in spec} - {"not_null", "unique", "relationships"}
    if unknown:
        raise ValueError(f"unknown kinds of check: {', '.join(sorted(map(str, unknown)))}")
    parts = []
    by_model: dict[str, list[str]] = {}
    for r in spec:
        if r["test"] == "not_null":
            by_model.setdefault(r["model"], []).append(r["column_name"])
    for model, cols in by_model.items():
        parts.append(
            not_null_failures(relations[model], sorted(set(cols))).select(
                F.lit(model).alias("model"), "column_name", F.lit("not_null").alias("test"), "failures"
            )
        )
    for r in spec:
        if r["test"] == "unique":
            parts.append(
                unique_failures(relations[r["model"]], r["column_name"]).select(
                    F.lit(r["model"]).alias("model"), "column_name", F.lit("unique").alias("test"), "failures"
                )
            )
        elif r["test"] == "relationships":
            parts.append(
                relationship_failures(
                    relations[r["model"]],
                    r["column_name"],
                    relations[r["parent_model"]],
                    r["parent_column"],
                    broadcast_parent=r["parent_model"] in bounded_parents,
                ).select(
                    F.lit(r["model"]).alias("model"),
                    "column_name",
                    F.lit("relationships").alias("test"),
                    "failures",
                )
            )
    results = parts[0]
    for p in parts[1:]:
        results = results.unionByName(p)
    return checks.join(results, ["model", "column_name", "test"], "left").select(
        "check_id", "model", "column_name", "test", F.coalesce("failures", F.lit(0)).cast("long").alias("failures"), "error_above"
    )


def quality_report(results: DataFrame, warn_only=()) -> DataFrame:
    """(check_id, model, column_name, test, failures, status).

    status: pass at 0 failures, error above error_above, warn otherwise. Checks listed
    in warn_only as (model, column_name, test) never go above warn.
    """
    capped = F.lit(False)
    for model, column, test in warn_only:
        capped = capped | ((F.col("model") == model) & (F.col("column_name") == column) & (F.col("test") == test))
    st = status(F.col("failures"), F.col("error_above"))
    return results.select(
        "check_id",
        "model",
        "column_name",
        "test",
        "failures",
        F.when(capped & (st == "error"), F.lit("warn")).otherwise(st).alias("status"),
    )


def quality_gate(spark: SparkSession, report: DataFrame) -> DataFrame:
    """(relation, has_error, held_back) for the eleven warehouse relations.

    has_error: any of the relation's own checks is at error. held_back: some relation
    it is built from, directly or indirectly, has an error.
    """
    errors = report.groupBy(F.col("model").alias("relation")).agg(
        F.bool_or(F.col("status") == "error").alias("has_error")
    )
    rel = spark.createDataFrame([(r,) for r in RELATIONS], "relation string")
    upstream = spark.createDataFrame(
        [(r, a) for r in RELATIONS for a in sorted(ancestors(r))], "relation string, ancestor string"
    )
    own = rel.join(errors, "relation", "left").select("relation", F.coalesce("has_error", F.lit(False)).alias("has_error"))
    inherited = (
        upstream.join(own.select(F.col("relation").alias("ancestor"), F.col("has_error").alias("a_err")), "ancestor")
        .groupBy("relation")
        .agg(F.bool_or("a_err").alias("held_back"))
    )
    return own.join(inherited, "relation", "left").select(
        "relation", "has_error", F.coalesce("held_back", F.lit(False)).alias("held_back")
    )
