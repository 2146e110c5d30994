"""Revenue: exact decimal sums, rounded once."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices are taken to six decimal places before multiplying, so that sums are exact
# decimals and do not depend on row order or partitioning.
PRICE_TYPE = "decimal(28,6)"


def line_amount(quantity: Column, price: Column) -> Column:
    """quantity * price as an exact decimal; NULL when either is NULL."""
    return quantity.cast("decimal(10,0)") * price.try_cast(PRICE_TYPE)


def revenue(quantity: Column, price: Column) -> Column:
    """Aggregate: exact sum of quantity * price, rounded once to 2 places, half away from zero.

    Rows with a NULL quantity or price add nothing; a group with no such row is NULL, not 0.
    """
    return F.round(F.sum(line_amount(quantity, price)), 2).cast("decimal(38,2)")


def round_revenue(exact_sum: Column) -> Column:
    """Round an exact revenue sum (from partial sums) once to 2 places."""
    return F.round(exact_sum, 2).cast("decimal(38,2)")
