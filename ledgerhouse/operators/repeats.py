"""One row for each key, without moving the rows whose key occurs once.

Most transactions are delivered once, and their rows are wide. So only a hash of each key is
shuffled first, to find the keys that repeat, and only their rows are brought together.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.sources.store import materialized

#: Repeated keys are marked as bits of at most a million 64-bit words, whatever their number.
SLOTS = 1 << 26


def first_of_repeated(rows: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """Like `landing.first_of_each`: the first row of each key in the given order.

    Runs a job to find the repeated keys. Rows that only share a bit with one are compared too, so the
    result is exact. `rows` is read three times and should be cheap to read.
    """
    slot = F.pmod(F.xxhash64(*key), F.lit(SLOTS))
    word, bit = F.shiftright(slot, 6), F.pmod(slot, F.lit(64)).cast("int")
    repeated = rows.groupBy(F.xxhash64(*key).alias("_hash")).count().where("count > 1")
    slots = repeated.select(F.pmod("_hash", F.lit(SLOTS)).alias("_slot"))
    bits = F.bit_or(F.expr("shiftleft(1L, cast(_slot % 64 AS int))")).alias("_bits")
    marks = materialized(slots.groupBy(F.shiftright("_slot", 6).alias("_word")).agg(bits), "repeated-keys")
    marked = rows.withColumns({"_word": word, "_bit": bit}).join(F.broadcast(marks), "_word", "left")
    again = F.coalesce(F.bit_get("_bits", F.col("_bit")), F.lit(0)) == 1
    ranked = marked.where(again).withColumn("_rn", F.row_number().over(Window.partitionBy(*key).orderBy(*order)))
    return marked.where(~again).select(*rows.columns).union(ranked.where("_rn = 1").select(*rows.columns))
