"""Estimate price elasticity of demand from units sold and the price paid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import week_start

# Minimum centred sum of squares of log price. Below this, prices vary too little to fit a slope.
MIN_PRICE_VARIATION = 1e-6


def estimate_price_elasticity(sale_lines: DataFrame, product: DataFrame) -> DataFrame:
    """Regress log weekly units on log price for each department, with SKU fixed effects.

    Centring each SKU on its own mean prevents cheap best sellers from being mistaken for a price effect. Each SKU's
    centred sums are plain aggregates, and the department's slope is the ratio of their totals.
    """
    valid_lines = sale_lines.dropna(subset="transaction_date").filter(
        (F.col("units") > 0) & (F.col("revenue") > 0)
    )
    weekly_sales = valid_lines.groupBy("sku_id", week_start("transaction_date")).agg(
        F.log(F.sum("units")).alias("y"),
        F.log(F.sum("revenue") / F.sum("units")).alias("x"),
    )
    sku_stats = weekly_sales.groupBy("sku_id").agg(
        F.count("*").alias("observations"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"),
    )
    return (
        sku_stats.join(product.dropna(subset="department_code"), "sku_id")
        .groupBy("department_code")
        .agg(
            F.count("*").alias("skus"),
            F.sum("observations").alias("observations"),
            F.when(
                F.sum("sxx") >= MIN_PRICE_VARIATION, F.sum("sxy") / F.sum("sxx")
            ).alias("elasticity"),
        )
    )
