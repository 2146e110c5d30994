"""Column lists and row types of the warehouse relations."""

from pyspark.sql import types as T

# The fourteen fields of a delivered CSV line, in the landing table's order.
RAW_FIELDS = [
    "transaction_id",
    "customer_id",
    "transaction_date",
    "product_id",
    "product_name",
    "quantity",
    "price",
    "tax",
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_phone",
    "customer_country",
    "customer_city",
]

# Provenance of a raw line: which delivery (file and batch) and which line of the file.
LINE_COLUMNS = ["file_name", "batch_ts", "file_row"]

LANDING_COLUMNS = RAW_FIELDS + ["load_timestamp"]

# Landing text limits: these columns hold at most 20 characters, the other text 100.
SHORT_TEXT = ["transaction_id", "product_id", "transaction_date", "price", "tax"]
LONG_TEXT = [
    "product_name",
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_phone",
    "customer_country",
    "customer_city",
]
SHORT_LIMIT = 20
LONG_LIMIT = 100
NUMERIC_FIELDS = ["customer_id", "quantity"]

# The ten free-text columns that silver trims and blanks.
CLEANED_TEXT = [
    "transaction_date",
    "product_name",
    "price",
    "tax",
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_phone",
    "customer_country",
    "customer_city",
]

LANDING_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c in NUMERIC_FIELDS else T.StringType())
        for c in RAW_FIELDS
    ]
    + [T.StructField("load_timestamp", T.TimestampType())]
)

SILVER_COLUMNS = [
    "transaction_id",
    "customer_id",
    "product_id",
    "transaction_date",
    "product_name",
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_phone",
    "customer_location_id",
    "customer_country",
    "customer_city",
    "quantity",
    "price",
    "tax",
    "load_timestamp",
]

FACT_COLUMNS = [
    "transaction_id",
    "customer_id",
    "product_id",
    "customer_location_id",
    "transaction_date",
    "quantity",
    "price",
    "tax",
    "load_timestamp",
]

CUSTOMER_DIM_COLUMNS = ["id", "first_name", "last_name", "email", "phone", "load_timestamp"]
PRODUCT_DIM_COLUMNS = ["id", "name", "load_timestamp"]
LOCATION_DIM_COLUMNS = ["id", "city", "country", "load_timestamp"]
DATE_DIM_COLUMNS = [
    "date",
    "day_of_month",
    "month_of_year",
    "year_number",
    "day_of_week",
    "week_of_year",
    "quarter_of_year",
]
