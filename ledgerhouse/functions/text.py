"""Text cleaning expressions: missing-value tokens, blank fields, numeric text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that a CSV loader treats as missing (the pandas defaults), matched exactly.
MISSING_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "nan",
    "NaN",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# A decimal number: optional sign, digits with an optional fraction (or only a
# fraction), optional exponent. Anchored with \z so a trailing newline never matches.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def missing_to_null(c: Column) -> Column:
    """NULL when the value is exactly a missing token; the value, byte for byte, otherwise."""
    return F.when(~c.isin(MISSING_TOKENS), c)


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and no-break spaces stay)."""
    return F.btrim(c, F.lit(" "))


def blank_to_null(c: Column) -> Column:
    """Trim spaces; text that becomes empty turns into NULL."""
    t = trim_spaces(c)
    return F.when(t != F.lit(""), t)


def decimal_to_double(c: Column) -> Column:
    """Parse decimal text to double; NULL when it is not a decimal number."""
    t = trim_spaces(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
