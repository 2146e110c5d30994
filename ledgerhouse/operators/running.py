"""Figures that follow a table from batch to batch, worked out from its changes alone.

A table kept as changes has one row for each key and each batch that wrote it. A row counts
from its batch until the next one of its key. So each figure is a sum of steps: what a row
adds when it comes, less what the row before it had added. Steps are summed per batch before
they are added up in batch order, so the work grows with the changes, not with the number of
batches times the size of the table.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.money import line_amount, round_revenue
from ledgerhouse.operators.quality import status

STAMP = "load_timestamp"


def steps(changes: DataFrame, key: list[str], amounts: dict[str, Column], by: dict[str, Column]) -> DataFrame:
    """(stamp, by..., amounts...): how much each batch changed the amounts of each group.

    A row of a key may belong to another group than the one before it.
    """
    keys = [F.col(k).alias(f"_key{i}") for i, k in enumerate(key)]
    named = [c.alias(n) for n, c in (by | amounts).items()]
    rows = changes.select(*keys, F.col(STAMP).alias("_stamp"), *named)
    in_order = Window.partitionBy(*[f"_key{i}" for i in range(len(key))]).orderBy("_stamp")
    ended = rows.withColumn("_stamp", F.lead("_stamp").over(in_order)).where(F.col("_stamp").isNotNull())
    taken = ended.select(*[(-F.col(c)).alias(c) if c in amounts else F.col(c) for c in rows.columns])
    return rows.unionByName(taken).groupBy(F.col("_stamp").alias("stamp"), *by).agg(*[F.sum(a).alias(a) for a in amounts])


def totals(steps_of: DataFrame, amounts: list[str], by: list[str]) -> DataFrame:
    """The same rows with the amounts of each group as they stand after the batch."""
    so_far = Window.partitionBy(*by).orderBy("stamp").rowsBetween(Window.unboundedPreceding, 0)
    return steps_of.select("stamp", *by, *[F.sum(a).over(so_far).alias(a) for a in amounts])


def revenue_after_batches(fact: DataFrame, by: dict[str, Column]) -> DataFrame:
    """(stamp, by..., facts, exact, counted): the facts, revenue and facts with revenue of each group a batch touched."""
    amount = line_amount(F.col("quantity"), F.col("price"))
    amounts = {"facts": F.lit(1), "exact": F.coalesce(amount, F.lit(0)), "counted": F.when(amount.isNotNull(), 1).otherwise(0)}
    return totals(steps(fact, ["transaction_id"], amounts, by), list(amounts), list(by))


def monthly_mart_changes(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """The months that each batch touched, with their revenue after it; facts outside the calendar drop out."""
    days = date_dim.where(F.col("date").isNotNull()).select(
        F.col("date").alias("transaction_date"), F.col("year_number").alias("year"), F.col("month_of_year").alias("month"), F.col("quarter_of_year").alias("quarter")
    )
    by = {c: F.col(c) for c in ("year", "month", "quarter")}
    touched = revenue_after_batches(fact.join(days, "transaction_date"), by)
    revenue = F.when(F.col("counted") > 0, round_revenue(F.col("exact")))
    return touched.select("year", "month", "quarter", revenue.alias("monthly_revenue"), F.col("stamp").alias(STAMP))


def closings(mart: DataFrame, closed_at: list[datetime]) -> DataFrame:
    """(closed_at, year, month, monthly_revenue, previous_revenue): a monthly mart as it stood at each closing.

    mart: its changes (year, month, monthly_revenue, load_timestamp).
    """
    stamps = F.array(*[F.lit(s.isoformat(sep=" ")).cast(mart.schema[STAMP].dataType) for s in sorted(closed_at)])
    first = F.size(F.filter(stamps, lambda s: s < F.col(STAMP))) + 1
    seen = mart.select("year", "month", "monthly_revenue", STAMP, first.alias("first")).where(F.col("first") <= len(closed_at))
    kept = seen.groupBy("year", "month", "first").agg(F.max_by(F.struct("monthly_revenue"), STAMP).alias("r"))
    by_month = Window.partitionBy("year", "month")
    until = F.coalesce(F.lead("first").over(by_month.orderBy("first")) - 1, F.lit(len(closed_at)))
    rows = kept.select("year", "month", "r.monthly_revenue", "first", until.alias("until"))
    rows = rows.select("year", "month", "monthly_revenue", F.explode(F.sequence("first", "until")).alias("number"))
    previous = F.lag("monthly_revenue").over(by_month.orderBy("number"))
    return rows.select(F.get(stamps, F.col("number") - 1).alias("closed_at"), "year", "month", "monthly_revenue", previous.alias("previous_revenue"))


def _failures(failing: DataFrame, model: str, column: str, test: str) -> DataFrame:
    """Steps (stamp, failures) as rows of one check."""
    return failing.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(test).alias("test"), "stamp", F.col("failures").cast("long").alias("failures"))


def null_steps(changes: DataFrame, key: list[str], model: str, columns: list[str]) -> DataFrame:
    """How many NULLs each batch added to or took from each column."""
    counts = steps(changes, key, {f"n_{c}": F.col(c).isNull().cast("int") for c in columns}, {})
    long = counts.unpivot("stamp", [f"n_{c}" for c in columns], "column_name", "failures")
    return long.select(F.lit(model).alias("model"), F.substring("column_name", F.lit(3), F.length("column_name")).alias("column_name"), F.lit("not_null").alias("test"), "stamp", F.col("failures").cast("long").alias("failures"))


def repeated_steps(changes: DataFrame, key: list[str], model: str, column: str) -> DataFrame:
    """How many values of a column each batch made repeated, less those it made single again."""
    rows = steps(changes, key, {"rows": F.lit(1)}, {"value": F.col(column)}).where(F.col("value").isNotNull())
    counted = totals(rows, ["rows"], ["value"])
    before = F.coalesce(F.lag("rows").over(Window.partitionBy("value").orderBy("stamp")), F.lit(0))
    turned = counted.select("stamp", ((F.col("rows") > 1).cast("int") - (before > 1).cast("int")).alias("failures"))
    return _failures(turned.groupBy("stamp").agg(F.sum("failures").alias("failures")), model, column, "unique")


def orphan_steps(changes: DataFrame, key: list[str], model: str, column: str, parents: DataFrame) -> DataFrame:
    """How many rows without a parent each batch left, less those it mended.

    parents: (parent, since): every key that ever has a parent, and the first batch with it, NULL
    for always. Parents never leave.
    """
    rows = steps(changes, key, {"rows": F.lit(1)}, {"value": F.col(column)}).where(F.col("value").isNotNull())
    found = rows.join(parents, F.col("value") == F.col("parent"), "left")
    never = found.where(F.col("parent").isNull()).select("stamp", F.col("rows").alias("failures"))
    # Rows from before their parent count until it comes.
    early = found.where(F.col("stamp") < F.col("since"))
    waiting = early.select("stamp", F.col("rows").alias("failures")).unionByName(early.select(F.col("since").alias("stamp"), (-F.col("rows")).alias("failures")))
    return _failures(never.unionByName(waiting).groupBy("stamp").agg(F.sum("failures").alias("failures")), model, column, "relationships")


def mart_steps(groups: DataFrame, model: str, names: dict[str, str | None], revenue: str) -> DataFrame:
    """How many NULLs each batch added to the columns of a revenue mart.

    groups: rows of `revenue_after_batches`; names: mart column -> group column. A group is a row of
    the mart while it has facts, and its revenue is NULL while none of them has any.
    """
    by = [c for c in groups.columns if c not in ("stamp", "facts", "exact", "counted")]
    there = F.col("facts") > 0
    nulls = {revenue: there & (F.col("counted") == 0)} | {c: there & F.col(g).isNull() for c, g in names.items()}
    in_order = Window.partitionBy(*by).orderBy("stamp")
    marked = groups.select("stamp", *by, *[n.cast("int").alias(f"n_{c}") for c, n in nulls.items()])
    changed = marked.select("stamp", *[(F.col(f"n_{c}") - F.coalesce(F.lag(f"n_{c}").over(in_order), F.lit(0))).alias(c) for c in nulls])
    summed = changed.groupBy("stamp").agg(*[F.sum(c).alias(c) for c in nulls])
    return summed.unpivot("stamp", list(nulls), "column_name", "failures").select(F.lit(model).alias("model"), "column_name", F.lit("not_null").alias("test"), "stamp", F.col("failures").cast("long").alias("failures"))


def report_by_batch(failure_steps: DataFrame, checks: DataFrame, batches: DataFrame) -> DataFrame:
    """(batch_ts, check_id, failures, status): every check after every batch.

    failure_steps: (model, column_name, test, stamp, failures), steps before the first batch included.
    """
    each = checks.select("check_id", "model", "column_name", "test", "error_above")
    # Every check has its row for every batch, changed or not.
    numbers = F.lit([r.check_id for r in each.select("check_id").collect()]).cast("array<int>")
    asked = batches.select(F.explode(numbers).alias("check_id"), F.col("batch_ts").alias("stamp"), F.lit(0).cast("long").alias("failures"), F.lit(True).alias("asked"))
    happened = failure_steps.join(F.broadcast(each), ["model", "column_name", "test"]).select("check_id", "stamp", "failures", F.lit(False).alias("asked"))
    rows = asked.unionByName(happened).groupBy("check_id", "stamp").agg(F.sum("failures").alias("failures"), F.bool_or("asked").alias("asked"))
    so_far = Window.partitionBy("check_id").orderBy("stamp").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("failures", F.sum("failures").over(so_far)).where("asked").join(F.broadcast(each), "check_id")
    return summed.select(F.col("stamp").alias("batch_ts"), "check_id", "failures", status(F.col("failures"), F.col("error_above")).alias("status"))
