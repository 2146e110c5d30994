"""Reports of the cleaning functions and generated tables, each over a data folder.

Every function takes (spark, data_dir) and returns a lazy DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.functions import numbers as nw
from ledgerhouse.functions.dates import date_error, parse_date
from ledgerhouse.functions.keys import (
    CUSTOMER_KEY_PARTS,
    LOCATION_KEY_PARTS,
    PRODUCT_KEY_PARTS,
    TRANSACTION_KEY_PARTS,
    key_of,
)
from ledgerhouse.functions.text import MISSING_TOKENS
from ledgerhouse.functions.text import blank_to_null as blank
from ledgerhouse.operators import generators as gen
from ledgerhouse.operators import landing as ld
from ledgerhouse.operators import silver as sv
from ledgerhouse.plans.context import Warehouse
from ledgerhouse.schemas import CLEANED_TEXT, LANDING_COLUMNS, LINE_COLUMNS, RAW_FIELDS


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten free-text landing columns trimmed of spaces, empty results as NULL."""
    lr = Warehouse(spark, data_dir).landing_rows
    return lr.select("transaction_id", *[blank(F.col(c)).alias(c) for c in CLEANED_TEXT])


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction dates parsed from six layouts; impossible dates flagged."""
    lr = Warehouse(spark, data_dir).landing_rows
    raw = F.col("transaction_date")
    return lr.select(
        "transaction_id",
        raw.alias("raw_date"),
        parse_date(raw).alias("transaction_date"),
        date_error(raw).alias("date_error"),
    )


def round_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantities rounded half to even."""
    lr = Warehouse(spark, data_dir).landing_rows
    return lr.select("transaction_id", "quantity", nw.round_to_int(F.col("quantity")).alias("quantity_int"))


def detect_number_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount texts written only with letters, spaces and hyphens."""
    at = Warehouse(spark, data_dir).table("amount_texts")
    return at.select("text_id", nw.is_number_words(F.col("amount_text")).alias("is_words"))


def normalize_number_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary lookup key and sign of each amount text."""
    at = Warehouse(spark, data_dir).table("amount_texts")
    t = F.col("amount_text")
    return at.select(
        "text_id", nw.number_words_key(t).alias("lookup_key"), nw.number_words_negative(t).alias("negative")
    )


def words_to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed value of each amount text by exact lookup in the number-word vocabulary."""
    wh = Warehouse(spark, data_dir)
    t = F.col("amount_text")
    keyed = wh.table("amount_texts").select(
        "text_id", nw.number_words_key(t).alias("num_reading"), nw.number_words_negative(t).alias("negative")
    )
    joined = keyed.join(wh.vocab, "num_reading", "left")
    return joined.select(
        "text_id", F.when(F.col("negative"), -F.col("num")).otherwise(F.col("num")).alias("value")
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and tax texts as numbers: words looked up, decimals cast, junk flagged."""
    wh = Warehouse(spark, data_dir)
    parsed = sv.words_lookup(wh.table("amount_texts"), "amount_text", wh.vocab, "a")
    return parsed.select(
        "text_id",
        "field",
        F.col("a_amount").alias("amount"),
        (F.col("a_kind") == "error").alias("parse_error"),
    )


def number_to_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole part of each amount spelled in lowercase English."""
    af = Warehouse(spark, data_dir).table("amount_figures")
    return nw.with_amount_words(af.select("figure_id", "amount"), "amount", "words")


def number_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number-word vocabulary over the configured range."""
    lo, hi = Warehouse(spark, data_dir).words_range
    return gen.number_readings(spark, lo, hi)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four hash keys of each landing row, over cleaned values and the parsed date."""
    lr = Warehouse(spark, data_dir).landing_rows
    cleaned = lr.select(
        "transaction_id",
        *[blank(F.col(c)).alias(c) for c in CLEANED_TEXT if c != "transaction_date"],
        parse_date(F.col("transaction_date")).alias("transaction_date"),
    )
    return cleaned.select(
        "transaction_id",
        key_of(TRANSACTION_KEY_PARTS).alias("transaction_key"),
        key_of(CUSTOMER_KEY_PARTS).alias("customer_key"),
        key_of(PRODUCT_KEY_PARTS).alias("product_key"),
        key_of(LOCATION_KEY_PARTS).alias("location_key"),
    )


def missing_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with missing-value tokens mapped to NULL, everything else byte for byte."""
    return ld.map_missing(Warehouse(spark, data_dir).txn_files).select(*LINE_COLUMNS, *RAW_FIELDS)


def bronze_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pass-through of the landing table."""
    return Warehouse(spark, data_dir).landing_rows.select(*LANDING_COLUMNS)


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day of the configured calendar range, end excluded."""
    start, end = Warehouse(spark, data_dir).calendar_range
    return gen.date_spine(spark, start, end)


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes of each calendar day."""
    start, end = Warehouse(spark, data_dir).calendar_range
    return gen.calendar_attributes(gen.date_spine(spark, start, end))


def append_null_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar days plus one all-NULL member."""
    start, end = Warehouse(spark, data_dir).calendar_range
    return gen.append_null_member(gen.calendar_attributes(gen.date_spine(spark, start, end)))


def date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar dimension with its NULL member."""
    return Warehouse(spark, data_dir).date_dim


# SQL (DuckDB) stating what the reports above return, used to test them.
BLANK_TO_NULL_SQL = (
    "SELECT transaction_id, "
    + ", ".join(f"nullif(trim({c}, ' '), '') AS {c}" for c in CLEANED_TEXT)
    + " FROM landing_rows"
)
ROUND_TO_INT_SQL = (
    "SELECT transaction_id, quantity, CAST(round_even(quantity, 0) AS INTEGER) AS quantity_int FROM landing_rows"
)
DETECT_NUMBER_WORDS_SQL = "SELECT text_id, regexp_full_match(amount_text, '[A-Za-z -]+') AS is_words FROM amount_texts"
NORMALIZE_NUMBER_WORDS_SQL = (
    "SELECT text_id, trim(replace(replace(replace(lower(amount_text), '-', ' '), ' and', ''), 'minus ', ''), ' ') "
    "AS lookup_key, starts_with(lower(amount_text), 'minus') AS negative FROM amount_texts"
)
_TOKENS_SQL = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
MISSING_TO_NULL_SQL = (
    "SELECT file_name, batch_ts, file_row, "
    + ", ".join(f"CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}" for c in RAW_FIELDS)
    + " FROM txn_files"
)
BRONZE_TRANSACTIONS_SQL = "SELECT " + ", ".join(LANDING_COLUMNS) + " FROM landing_rows"
DATE_SPINE_SQL = (
    "SELECT CAST(d AS DATE) AS date_day FROM build_ranges, "
    "unnest(range(CAST(range_start AS DATE), CAST(range_end AS DATE), INTERVAL 1 DAY)) AS t(d) "
    "WHERE range_name = 'calendar_days'"
)
CALENDAR_ATTRIBUTES_SQL = (
    "SELECT date_day AS date, CAST(dayofmonth(date_day) AS INTEGER) AS day_of_month, "
    "CAST(month(date_day) AS INTEGER) AS month_of_year, CAST(year(date_day) AS INTEGER) AS year_number, "
    "strftime(date_day, '%A') AS day_of_week, CAST((dayofyear(date_day) - 1) // 7 + 1 AS INTEGER) AS week_of_year, "
    "CAST(quarter(date_day) AS INTEGER) AS quarter_of_year FROM (" + DATE_SPINE_SQL + ") s"
)
