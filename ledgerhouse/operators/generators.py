"""Generated tables: the calendar and the number-word vocabulary.

Both are sized by their configured ranges, never by the data, so they can be
broadcast once that size is checked.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.functions.calendar import calendar_columns
from ledgerhouse.functions.numbers import spell_whole_number
from ledgerhouse.schemas import DATE_DIM_COLUMNS

# A generated lookup is broadcast only when its configured size is at most this.
BROADCAST_ROW_LIMIT = 2_000_000


def read_ranges(ranges: DataFrame) -> dict[str, tuple[str, str]]:
    """The build ranges (a small configuration table) as {name: (start, end)}."""
    return {r["range_name"]: (r["range_start"], r["range_end"]) for r in ranges.collect()}


def date_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day d with start <= d < end, column date_day."""
    s = dt.date.fromisoformat(start)
    e = dt.date.fromisoformat(end)
    days = max((e - s).days, 0)
    return spark.range(days).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias("date_day"))


def calendar_attributes(days: DataFrame, column: str = "date_day") -> DataFrame:
    """Day, month, year, weekday name, week (from 1 January) and quarter of each day."""
    return days.select(*calendar_columns(F.col(column)))


def append_null_member(dim: DataFrame) -> DataFrame:
    """The dimension plus exactly one all-NULL row of the same types."""
    null_row = dim.limit(0).unionByName(
        dim.sparkSession.range(1).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in dim.schema.fields]
        )
    )
    return dim.unionByName(null_row)


def date_dim(spark: SparkSession, start: str, end: str) -> DataFrame:
    """The calendar dimension over [start, end) with its NULL member."""
    return append_null_member(calendar_attributes(date_spine(spark, start, end))).select(*DATE_DIM_COLUMNS)


def number_readings(spark: SparkSession, low: int = 0, high: int = 200000) -> DataFrame:
    """Every integer from low to high inclusive with its lowercase English spelling."""
    return spark.range(int(low), int(high) + 1).select(
        F.col("id").alias("num"), spell_whole_number("id").alias("num_reading")
    )


def broadcast_if_bounded(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast a generated table whose size is known from its range, within the limit."""
    return F.broadcast(df) if rows <= BROADCAST_ROW_LIMIT else df
