"""Quantity imputation for quarantined transactions, and its held-out evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.operators import imputation as im
from ledgerhouse.plans.context import Warehouse


def impute_missing_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted quantity of every silver transaction whose quantity is missing."""
    silver = Warehouse(spark, data_dir, materialize=True).silver
    train = silver.where(F.col("quantity").isNotNull())
    model = im.fit(train)
    missing = silver.where(F.col("quantity").isNull()).select("transaction_id", "customer_id", "product_id")
    return im.predict(model, missing).select("transaction_id", F.col("prediction").alias("predicted_quantity"))


def quantity_imputation_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error on a held-out fifth: the model against per-product medians."""
    silver = Warehouse(spark, data_dir, materialize=True).silver
    known = silver.where(F.col("quantity").isNotNull()).withColumn("_holdout", im.holdout_flag("transaction_id"))
    train = known.where(~F.col("_holdout"))
    test = known.where(F.col("_holdout")).select("transaction_id", "customer_id", "product_id", "quantity")
    scored = im.product_median_baseline(train, im.predict(im.fit(train), test))
    return scored.agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.avg(F.abs(F.col("prediction") - F.col("quantity"))).cast("double").alias("model_mae"),
        F.avg(F.abs(F.col("baseline") - F.col("quantity"))).cast("double").alias("baseline_mae"),
    )
