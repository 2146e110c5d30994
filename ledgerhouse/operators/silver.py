"""Silver layer and the star schema built from it.

Cleaning is a chain of column expressions plus one broadcast lookup per amount
column into the (range-bounded) number-word vocabulary; de-duplication by the
transaction key is a row_number window that Spark limits per partition before the
shuffle, so a hot key never piles all its rows into one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.dates import date_error, parse_date
from ledgerhouse.functions.keys import (
    CUSTOMER_KEY_PARTS,
    LOCATION_KEY_PARTS,
    PRODUCT_KEY_PARTS,
    TRANSACTION_KEY_PARTS,
    key_of,
)
from ledgerhouse.functions.numbers import (
    amount_text_kind,
    number_words_key,
    number_words_negative,
    parse_decimal_amount,
    round_to_int,
)
from ledgerhouse.functions.text import blank_to_null, trim_spaces
from ledgerhouse.operators.landing import first_of_each
from ledgerhouse.operators.repeats import first_of_repeated
from ledgerhouse.schemas import (
    CLEANED_TEXT,
    CUSTOMER_DIM_COLUMNS,
    FACT_COLUMNS,
    LOCATION_DIM_COLUMNS,
    PRODUCT_DIM_COLUMNS,
    SILVER_COLUMNS,
)
from ledgerhouse.sources.store import materialized


def words_lookup(df: DataFrame, text_col: str, vocab: DataFrame, prefix: str) -> DataFrame:
    """Add <prefix>_kind, <prefix>_words_value and <prefix>_amount for an amount text column.

    kind is blank / words / decimal / error. Word amounts are looked up exactly in the
    vocabulary (num, num_reading) and negated after 'minus'; decimal text is cast;
    error and unknown words give NULL. vocab is expected to be broadcast already.
    """
    t = trim_spaces(F.col(text_col))
    kind = f"{prefix}_kind"
    key = f"{prefix}_key"
    num = f"{prefix}_num"
    df = (
        df.withColumn(kind, amount_text_kind(F.col(text_col)))
        .withColumn(key, F.when(F.col(kind) == "words", number_words_key(t)))
        .withColumn(f"{prefix}_negative", number_words_negative(t))
    )
    lookup = vocab.select(F.col("num_reading").alias(key), F.col("num").alias(num))
    df = df.join(lookup, key, "left")
    value = F.when(F.col(f"{prefix}_negative"), -F.col(num)).otherwise(F.col(num))
    return df.withColumn(
        f"{prefix}_amount",
        F.when(F.col(kind) == "words", value.cast("double")).when(
            F.col(kind) == "decimal", parse_decimal_amount(t)
        ),
    )


def with_dimension_keys(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows with the keys of their customer, product and location.

    The keys follow from other columns and are long, so they are worked out after a shuffle, not moved by it.
    """
    return cleaned.withColumns(
        {
            "customer_id": key_of(CUSTOMER_KEY_PARTS),
            "product_id": key_of(PRODUCT_KEY_PARTS),
            "customer_location_id": key_of(LOCATION_KEY_PARTS),
        }
    )


def clean_transactions(landing: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per landing row: trimmed text, parsed date, rounded quantity, parsed amounts and keys.

    Keeps the raw transaction id and the landing stamp for de-duplication and audits.
    """
    df = landing.select(
        F.col("transaction_id").alias("raw_transaction_id"),
        *[blank_to_null(F.col(c)).alias(c) for c in CLEANED_TEXT],
        F.col("transaction_date").alias("raw_date"),
        F.col("quantity").alias("raw_quantity"),
        "load_timestamp",
    )
    df = df.withColumn("transaction_date", parse_date(F.col("raw_date"))).withColumn(
        "date_error", date_error(F.col("raw_date"))
    )
    df = words_lookup(df, "price", vocab, "price")
    df = words_lookup(df, "tax", vocab, "tax")
    return df.select(
        "raw_transaction_id",
        key_of(TRANSACTION_KEY_PARTS).alias("transaction_id"),
        key_of(CUSTOMER_KEY_PARTS).alias("customer_id"),
        key_of(PRODUCT_KEY_PARTS).alias("product_id"),
        "transaction_date",
        "product_name",
        "customer_first_name",
        "customer_last_name",
        "customer_email",
        "customer_phone",
        key_of(LOCATION_KEY_PARTS).alias("customer_location_id"),
        "customer_country",
        "customer_city",
        round_to_int(F.col("raw_quantity")).alias("quantity"),
        F.col("price_amount").alias("price"),
        F.col("tax_amount").alias("tax"),
        "load_timestamp",
        "raw_date",
        "date_error",
        F.col("price").alias("price_text"),
        F.col("tax").alias("tax_text"),
        "price_kind",
        "tax_kind",
        "raw_quantity",
    )


def keep_one_per_key(cleaned: DataFrame, *within: str, first=first_of_each) -> DataFrame:
    """One row per transaction key (and columns `within`): greatest load_timestamp, then greatest raw id as text."""
    return first(cleaned, ["transaction_id", *within], [F.col("load_timestamp").desc(), F.col("raw_transaction_id").desc()])


def silver_transactions(landing: DataFrame, vocab: DataFrame, stamp=None, each_batch: bool = False, store: bool = False) -> DataFrame:
    """Clean, parse, cast and re-key landing rows into silver, one row per transaction key.

    stamp: the load_timestamp written on every row (the greatest landing stamp for a
    full build); None keeps each row's own landing stamp (incremental slices, where
    that is the batch the row came from).
    each_batch: keep one row per key of every batch in the slice, not only of the last.
    store: write the cleaned rows first, for jobs that keep silver as a table. A compressed table is far
    smaller than the same rows in a shuffle, and then only rows with repeated keys are shuffled.
    """
    cleaned, first = clean_transactions(landing, vocab), first_of_each
    if store:
        narrow = [c for c in SILVER_COLUMNS if c not in ("customer_id", "product_id", "customer_location_id")]
        cleaned, first = materialized(cleaned.select("raw_transaction_id", *narrow), "cleaned"), first_of_repeated
    silver = with_dimension_keys(keep_one_per_key(cleaned, *(["load_timestamp"] if each_batch else []), first=first))
    if stamp is not None:
        silver = silver.withColumn("load_timestamp", F.lit(stamp).cast("timestamp"))
    return silver.select(*SILVER_COLUMNS)


def transaction_fact(silver: DataFrame) -> DataFrame:
    """Four keys, the date and three measures of each silver row, values unchanged."""
    return silver.select(*FACT_COLUMNS)


def latest_members(members: DataFrame) -> DataFrame:
    """One row per id with its latest stamp; where two sets of attributes share an id, the latest set as a whole."""
    attributes = [c for c in members.columns if c not in ("id", "load_timestamp")]
    return (
        members.groupBy("id")
        .agg(F.max_by(F.struct(*attributes), "load_timestamp").alias("latest"), F.max("load_timestamp").alias("load_timestamp"))
        .select("id", "latest.*", "load_timestamp")
    )


def members_by_batch(members: DataFrame) -> DataFrame:
    """One row per id and stamp; where two sets of attributes share both, the greater set."""
    attributes = [c for c in members.columns if c not in ("id", "load_timestamp")]
    return members.groupBy("id", "load_timestamp").agg(F.max(F.struct(*attributes)).alias("a")).select("id", "a.*", "load_timestamp")


def _customers(silver: DataFrame) -> DataFrame:
    return silver.select(
        F.col("customer_id").alias("id"),
        F.col("customer_first_name").alias("first_name"),
        F.col("customer_last_name").alias("last_name"),
        F.col("customer_email").alias("email"),
        F.col("customer_phone").alias("phone"),
        "load_timestamp",
    )


def _locations(silver: DataFrame) -> DataFrame:
    return silver.select(
        F.col("customer_location_id").alias("id"),
        F.col("customer_city").alias("city"),
        F.col("customer_country").alias("country"),
        "load_timestamp",
    )


def customer_dim(silver: DataFrame) -> DataFrame:
    """Distinct customers."""
    return latest_members(_customers(silver)).select(*CUSTOMER_DIM_COLUMNS)


def product_dim(silver: DataFrame) -> DataFrame:
    """Distinct products (case and Unicode form count)."""
    return silver.groupBy(F.col("product_id").alias("id")).agg(
        F.any_value("product_name", True).alias("name"),
        F.max("load_timestamp").alias("load_timestamp"),
    ).select(*PRODUCT_DIM_COLUMNS)


def location_dim(silver: DataFrame) -> DataFrame:
    """Distinct (city, country) locations."""
    return latest_members(_locations(silver)).select(*LOCATION_DIM_COLUMNS)


def customers_seen(silver: DataFrame) -> DataFrame:
    """The customers of each batch."""
    return members_by_batch(_customers(silver)).select(*CUSTOMER_DIM_COLUMNS)


def products_seen(silver: DataFrame) -> DataFrame:
    """The products of each batch."""
    products = silver.select(F.col("product_id").alias("id"), F.col("product_name").alias("name"), "load_timestamp")
    return members_by_batch(products).select(*PRODUCT_DIM_COLUMNS)


def locations_seen(silver: DataFrame) -> DataFrame:
    """The locations of each batch."""
    return members_by_batch(_locations(silver)).select(*LOCATION_DIM_COLUMNS)
