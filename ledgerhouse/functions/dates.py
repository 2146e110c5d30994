"""Transaction-date parsing: several layouts, the first matching layout wins."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerhouse.functions.text import blank_to_null

# Layouts in the order they are tried, each matched against the whole text:
# yyyy-MM-dd, dd-MM-yyyy, dd/MM/yyyy, yyyy/MM/dd, dd-MM-yy, yyyy-MM-dd HH:mm:ss.
_YMD_DASH = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DMY_DASH = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
_DMY_SLASH = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
_YMD_SLASH = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"
_DMY_SHORT = r"^[0-9]{2}-[0-9]{2}-[0-9]{2}\z"
_YMD_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Two-digit years below this pivot are 20yy, the others 19yy.
CENTURY_PIVOT = 70


def _iso(y: Column, m: Column, d: Column) -> Column:
    return F.concat(y, F.lit("-"), m, F.lit("-"), d)


def canonical_date_text(t: Column) -> Column:
    """Rewrite a recognised layout as yyyy-MM-dd text; NULL when no layout matches."""
    yy = F.substring(t, 7, 2)
    century = F.when(yy.cast("int") < CENTURY_PIVOT, F.lit("20")).otherwise(F.lit("19"))
    return (
        F.when(t.rlike(_YMD_DASH), t)
        .when(t.rlike(_DMY_DASH), _iso(F.substring(t, 7, 4), F.substring(t, 4, 2), F.substring(t, 1, 2)))
        .when(t.rlike(_DMY_SLASH), _iso(F.substring(t, 7, 4), F.substring(t, 4, 2), F.substring(t, 1, 2)))
        .when(t.rlike(_YMD_SLASH), _iso(F.substring(t, 1, 4), F.substring(t, 6, 2), F.substring(t, 9, 2)))
        .when(t.rlike(_DMY_SHORT), _iso(F.concat(century, yy), F.substring(t, 4, 2), F.substring(t, 1, 2)))
        .when(t.rlike(_YMD_TIME), F.substring(t, 1, 10))
    )


def parse_date(raw: Column) -> Column:
    """Parsed date of the space-trimmed text; NULL for unknown layouts and impossible dates."""
    return F.try_to_date(canonical_date_text(blank_to_null(raw)), "yyyy-MM-dd")


def date_error(raw: Column) -> Column:
    """True when a known layout holds an impossible date (31 February, month 18)."""
    canonical = canonical_date_text(blank_to_null(raw))
    return F.coalesce(
        canonical.isNotNull() & F.try_to_date(canonical, "yyyy-MM-dd").isNull(),
        F.lit(False),
    )
