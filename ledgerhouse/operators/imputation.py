"""Predicting missing quantities from transactions whose quantity is known.

The model is a back-off of group medians: the median quantity of the same customer
buying the same product, else of the customer, else of the product, else overall.
A group's median is used only when the group has enough training rows. Medians
minimise absolute error and come from mergeable quantile sketches
(percentile_approx), so a wholesale customer with a large share of all rows is
summarised partially on every executor and never collected into one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fewest training rows a group needs before its median is trusted.
MIN_GROUP_ROWS = 3
# Quantile sketch accuracy (relative rank error 1/ACCURACY).
ACCURACY = 10000

LEVELS = [
    ("cp", ["customer_id", "product_id"]),
    ("c", ["customer_id"]),
    ("p", ["product_id"]),
]


def holdout_flag(key_col: str, fraction: float = 0.2) -> F.Column:
    """Deterministic pseudo-random split from the (MD5 hex) key: uniform in [0, 1)."""
    u = F.conv(F.substring(F.md5(F.col(key_col)), 1, 8), 16, 10).cast("double") / float(16**8)
    return u < F.lit(fraction)


def fit(train: DataFrame) -> dict:
    """Group medians and counts per back-off level, plus the global median and maximum."""
    model = {}
    for name, keys in LEVELS:
        model[name] = (
            train.groupBy(*keys)
            .agg(
                F.percentile_approx("quantity", 0.5, ACCURACY).alias(f"{name}_median"),
                F.count(F.lit(1)).alias(f"{name}_n"),
            )
            .where(F.col(f"{name}_n") >= MIN_GROUP_ROWS)
            .select(*keys, f"{name}_median")
        )
    model["global"] = train.agg(
        F.percentile_approx("quantity", 0.5, ACCURACY).alias("global_median"),
        F.max("quantity").alias("max_quantity"),
    )
    return model


def predict(model: dict, rows: DataFrame) -> DataFrame:
    """rows with a `prediction` column: an integer between 1 and the greatest known quantity."""
    out = rows
    for name, keys in LEVELS:
        out = out.join(model[name], keys, "left")
    g = model["global"].withColumn("_g", F.lit(1))
    out = out.withColumn("_g", F.lit(1)).join(F.broadcast(g), "_g").drop("_g")
    raw = F.coalesce(F.col("cp_median"), F.col("c_median"), F.col("p_median"), F.col("global_median"))
    clamped = F.least(F.greatest(F.round(raw), F.lit(1)), F.col("max_quantity"))
    return out.withColumn("prediction", clamped.cast("int")).drop(
        "cp_median", "c_median", "p_median", "global_median", "max_quantity"
    )


def product_median_baseline(train: DataFrame, rows: DataFrame) -> DataFrame:
    """rows with `baseline`: the product's median training quantity, else the global median."""
    per_product = train.groupBy("product_id").agg(F.percentile_approx("quantity", 0.5, ACCURACY).alias("_pm"))
    g = train.agg(F.percentile_approx("quantity", 0.5, ACCURACY).alias("_gm")).withColumn("_g", F.lit(1))
    out = rows.join(per_product, "product_id", "left").withColumn("_g", F.lit(1)).join(F.broadcast(g), "_g")
    return out.withColumn("baseline", F.coalesce("_pm", "_gm")).drop("_pm", "_gm", "_g")
