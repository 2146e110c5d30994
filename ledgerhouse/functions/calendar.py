"""Calendar attributes of a date column."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_of_year(d: Column) -> Column:
    """Week counted from 1 January in blocks of seven days (not ISO): floor((doy - 1) / 7) + 1."""
    return (F.floor((F.dayofyear(d) - 1) / 7) + 1).cast("int")


def calendar_columns(d: Column) -> list[Column]:
    """The date and its six attributes, named as the calendar dimension names them."""
    return [
        d.alias("date"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        F.month(d).cast("int").alias("month_of_year"),
        F.year(d).cast("int").alias("year_number"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        week_of_year(d).alias("week_of_year"),
        F.quarter(d).cast("int").alias("quarter_of_year"),
    ]
