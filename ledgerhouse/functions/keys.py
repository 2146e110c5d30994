"""Deterministic, NULL-safe surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part inside a surrogate key (the dbt_utils convention).
NULL_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: Column) -> Column:
    """Lowercase hex MD5 of the parts as text joined by '-', NULL parts replaced by a marker.

    Dates render as yyyy-MM-dd. concat_ws would silently skip NULLs, so each part is
    coalesced first.
    """
    return F.md5(F.concat_ws("-", *[F.coalesce(p.cast("string"), F.lit(NULL_PART)) for p in parts]))


# Inputs of the four keys, in order, over cleaned column names.
TRANSACTION_KEY_PARTS = [
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_phone",
    "product_name",
    "transaction_date",
]
CUSTOMER_KEY_PARTS = ["customer_first_name", "customer_last_name", "customer_email", "customer_phone"]
PRODUCT_KEY_PARTS = ["product_name"]
LOCATION_KEY_PARTS = ["customer_city", "customer_country"]


def key_of(cols) -> Column:
    return surrogate_key(*[F.col(c) for c in cols])
