"""Landing table: validating raw lines, the change log of accepted versions, keyed upserts.

A raw line carries the fourteen CSV fields as text plus its provenance (file_name,
batch_ts, file_row). Every accepted line fully replaces its landing row, so the
landing after any sequence of batches is "the latest accepted version per id, else
the original row". Keeping the accepted versions as an append-only change log lets
every downstream consumer (final landing, quarantine, key drift, incremental silver)
be computed with one keyed aggregation instead of replaying batches one by one.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerhouse.functions.text import DECIMAL_PATTERN, decimal_to_double, missing_to_null, trim_spaces
from ledgerhouse.schemas import (
    LANDING_COLUMNS,
    LINE_COLUMNS,
    LONG_LIMIT,
    LONG_TEXT,
    NUMERIC_FIELDS,
    RAW_FIELDS,
    SHORT_LIMIT,
    SHORT_TEXT,
)


def map_missing(lines: DataFrame, *more: str) -> DataFrame:
    """Fields exactly equal to a missing-value token become NULL; all else, with the columns `more`, is kept."""
    return lines.select(*LINE_COLUMNS, *more, *[missing_to_null(F.col(c)).alias(c) for c in RAW_FIELDS])


def _not_a_number(c: str) -> Column:
    return F.col(c).isNotNull() & ~trim_spaces(F.col(c)).rlike(DECIMAL_PATTERN)


def rejection_reasons(mapped: DataFrame, with_repeated_keys: bool = False) -> Column:
    """Array of the reasons the typed landing table refuses a (token-mapped) line."""
    reasons = [F.when(F.col("transaction_id").isNull(), F.lit("null_key"))]
    if with_repeated_keys:
        reasons.append(F.when(F.col("_same_key_lines") > 1, F.lit("repeated_key")))
    reasons += [F.when(F.length(c) > SHORT_LIMIT, F.lit(f"too_long:{c}")) for c in SHORT_TEXT]
    reasons += [F.when(F.length(c) > LONG_LIMIT, F.lit(f"too_long:{c}")) for c in LONG_TEXT]
    reasons += [F.when(_not_a_number(c), F.lit(f"not_a_number:{c}")) for c in NUMERIC_FIELDS]
    return F.filter(F.array(*reasons), lambda r: r.isNotNull())


def is_rejected(mapped: DataFrame) -> Column:
    """Whether any reason applies, without listing them."""
    limits = {**dict.fromkeys(SHORT_TEXT, SHORT_LIMIT), **dict.fromkeys(LONG_TEXT, LONG_LIMIT)}
    broken = F.col("transaction_id").isNull()
    for column, limit in limits.items():
        broken = broken | F.coalesce(F.length(column) > limit, F.lit(False))
    for column in NUMERIC_FIELDS:
        broken = broken | _not_a_number(column)
    return broken


def landing_violations(lines: DataFrame) -> DataFrame:
    """One row per (line, reason) for lines the typed landing table would refuse.

    repeated_key marks every line whose non-NULL transaction_id appears on another
    line of the same batch.
    """
    mapped = map_missing(lines.withColumn("raw_id", F.col("transaction_id")), "raw_id")
    keys = mapped.where(F.col("transaction_id").isNotNull()).groupBy("batch_ts", "transaction_id")
    repeated = keys.agg(F.count(F.lit(1)).alias("_same_key_lines")).where("_same_key_lines > 1")
    counted = mapped.join(repeated, ["batch_ts", "transaction_id"], "left")
    return counted.select(
        "file_name",
        "batch_ts",
        "file_row",
        F.col("raw_id").alias("transaction_id"),
        F.explode(rejection_reasons(counted, with_repeated_keys=True)).alias("reason"),
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines the landing load refuses, with their reasons (quarantine of the load)."""
    mapped = map_missing(lines)
    return (
        mapped.withColumn("reasons", rejection_reasons(mapped))
        .where(F.size("reasons") > 0)
        .select(*LINE_COLUMNS, *RAW_FIELDS, F.array_join("reasons", ";").alias("reasons"))
    )


def typed_landing_values(mapped: DataFrame) -> list[Column]:
    """The fourteen landing columns typed as the landing table holds them."""
    return [
        decimal_to_double(F.col(c)).alias(c) if c in NUMERIC_FIELDS else F.col(c)
        for c in RAW_FIELDS
    ]


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines typed as landing rows, stamped with their batch, with provenance."""
    mapped = map_missing(lines)
    return mapped.where(~is_rejected(mapped)).select(
        *typed_landing_values(mapped),
        F.col("batch_ts").alias("load_timestamp"),
        "file_name",
        "file_row",
    )


def first_of_each(rows: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key in the given order."""
    w = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def change_log(lines: DataFrame, first=first_of_each) -> DataFrame:
    """One landing version per (batch, transaction_id): the accepted line that wins its batch.

    Within one batch the line with the greatest (file_name, file_row) wins. The result
    is what each batch upserted into the landing table, stamped with the batch.
    first: how the winning line of each key is found.
    """
    return first(accepted_lines(lines), ["load_timestamp", "transaction_id"], [F.col("file_name").desc(), F.col("file_row").desc()])


def landing_versions(landing: DataFrame, changes: DataFrame) -> DataFrame:
    """The original landing rows (version 0) and every later accepted version, in one frame."""
    base = landing.select(
        *LANDING_COLUMNS,
        F.lit(0).alias("_from_batch"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("file_row"),
    )
    later = changes.select(*LANDING_COLUMNS, F.lit(1).alias("_from_batch"), "file_name", "file_row")
    return base.unionByName(later)


def _latest_first():
    return [
        F.col("_from_batch").desc(),
        F.col("load_timestamp").desc(),
        F.col("file_name").desc(),
        F.col("file_row").desc(),
    ]


def latest_per_id(versions: DataFrame, first=first_of_each) -> DataFrame:
    """Keep the newest version of each transaction_id (batches in stamp order, then line order)."""
    return first(versions, ["transaction_id"], _latest_first()).select(*LANDING_COLUMNS)


def apply_batches(landing: DataFrame, lines: DataFrame, first=first_of_each) -> DataFrame:
    """The landing table after upserting every batch of raw lines in batch_ts order.

    Exactly a sequential replay, as one keyed aggregation: accepted lines are newer
    than the original rows, later batches beat earlier ones, and inside a batch the
    greatest (file_name, file_row) wins. Replaying a batch only changes stamps.
    """
    return latest_per_id(landing_versions(landing, accepted_lines(lines)), first)


def carried_only(lines: DataFrame) -> DataFrame:
    """Lines without the values of columns that their file's `header` doesn't name."""
    return lines.select(
        *[c for c in lines.columns if c not in RAW_FIELDS],
        *[F.when(F.array_contains("header", c), F.col(c)).alias(c) for c in RAW_FIELDS],
    )


def apply_partial_lines(landing: DataFrame, lines: DataFrame) -> DataFrame:
    """The landing table after every accepted line set the columns that its file carries.

    lines: raw lines with `header`, the columns of their file, and `delivery`, the order of
    deliveries within a batch. Each column takes its value, NULL included, from the last
    accepted line that carries it: batches in stamp order, then delivery, file name and line.
    Each line moves once, as it is: the last value of each column so far, with its place, would be
    several times as wide as the line.
    """
    raw = carried_only(lines)
    mapped = map_missing(raw, "header", "delivery")
    # One bit for each column that the file carries.
    carried = reduce(Column.bitwiseOR, [F.when(F.array_contains("header", c), F.lit(1 << k)).otherwise(F.lit(0)) for k, c in enumerate(RAW_FIELDS)])
    carried = F.when(F.col("header").isNull(), F.lit(-1)).otherwise(carried).alias("carried")
    accepted = mapped.where(~is_rejected(mapped)).select(
        *typed_landing_values(mapped), carried, F.col("batch_ts").alias("load_timestamp"), "delivery", "file_name", "file_row"
    )
    base = landing.select(*LANDING_COLUMNS, F.lit(-1).alias("carried"), F.lit(-1).alias("delivery"))
    rows = base.unionByName(accepted, allowMissingColumns=True).repartition("transaction_id")
    place = F.struct(F.col("delivery") >= 0, "load_timestamp", "delivery", "file_name", "file_row")

    def last(column: str) -> Column:
        carries = F.col("carried").bitwiseAND(F.lit(1 << RAW_FIELDS.index(column))) != 0
        return F.max_by(F.struct(column), F.when(carries, place))[column].alias(column)

    values = [last(c) for c in RAW_FIELDS if c != "transaction_id"]
    return rows.groupBy("transaction_id").agg(*values, F.max_by("load_timestamp", place).alias("load_timestamp")).select(*LANDING_COLUMNS)


def landing_history(landing: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each landed transaction that differs from the one before it, with its period of validity."""
    values = F.struct(*[c for c in RAW_FIELDS if c != "transaction_id"])
    in_order = Window.partitionBy("transaction_id").orderBy("_from_batch", "load_timestamp")
    versions = landing_versions(landing, changes).withColumns(
        {"_first": F.row_number().over(in_order) == 1, "_same": values.eqNullSafe(F.lag(values).over(in_order))}
    )
    return versions.where("_first OR NOT _same").select(
        "transaction_id",
        F.row_number().over(in_order).alias("version"),
        F.col("load_timestamp").alias("valid_from"),
        F.lead("load_timestamp").over(in_order).alias("valid_to"),
        *[c for c in RAW_FIELDS if c != "transaction_id"],
    )


def merge_upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Keyed upsert: source rows replace matching target rows (NULLs included), new keys are
    inserted, nothing is deleted. The source must hold one row per key.

    When the source lacks some target columns, matched rows keep their values in those
    columns and inserted rows get NULL.
    """
    missing = [c for c in target.columns if c not in source.columns]
    if not missing:
        kept = target.join(source.select(key), key, "left_anti")
        return kept.unionByName(source.select(*target.columns))
    s = source.alias("s")
    t = target.alias("t")
    joined = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")
    in_source = F.col(f"s.{key}").isNotNull()
    cols = []
    for c in target.columns:
        if c == key:
            cols.append(F.coalesce(F.col(f"s.{key}"), F.col(f"t.{key}")).alias(key))
        elif c in missing:
            cols.append(F.col(f"t.{c}").alias(c))
        else:
            cols.append(F.when(in_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    return joined.select(*cols)


def reduce_source(lines: DataFrame) -> DataFrame:
    """Upsert source from raw lines: tokens mapped, NULL ids dropped, one line per id
    (greatest batch_ts, then file_name, then file_row), numbers parsed (NULL when not
    decimal), load_timestamp the line's batch_ts. No other validation."""
    mapped = map_missing(lines).where(F.col("transaction_id").isNotNull())
    w = Window.partitionBy("transaction_id").orderBy(
        F.col("batch_ts").desc(), F.col("file_name").desc(), F.col("file_row").desc()
    )
    return (
        mapped.withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select(*typed_landing_values(mapped), F.col("batch_ts").alias("load_timestamp"))
    )


def high_water_mark(df: DataFrame, column: str) -> Column:
    """Aggregate expression of a table's mark: the greatest stamp, NULL when empty."""
    return F.max(column)


def mark_value(df: DataFrame, column: str = "load_timestamp"):
    """The mark as a Python value (one scalar to the driver), so the filter reaches the scan."""
    return df.agg(F.max(column).alias("m")).first()["m"]


def stamp_literal(value, dtype) -> Column:
    """A timestamp literal of the column's own type, independent of time zones.

    Values collected from a timestamp-without-time-zone column are wall-clock times;
    turning them back into literals through text keeps them exact.
    """
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType())
    return F.lit(value)


def newer_than(df: DataFrame, mark, column: str = "load_timestamp") -> DataFrame:
    """Rows strictly newer than the mark; every row when the mark is NULL (empty target)."""
    if mark is None:
        return df
    return df.where(F.col(column) > stamp_literal(mark, df.schema[column].dataType))
