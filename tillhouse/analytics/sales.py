"""Product sales analytics. ``sales_df`` is the output of ``Layers.sale_lines``.

Additive measures are pre-aggregated per SKU before joining to the catalog, so best-selling SKUs do not
skew the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import month_start
from tillhouse.functions.measures import percent, to_cents, sum_or_zero
from tillhouse.operators.ranking import running_total
from tillhouse.operators.sizing import broadcast_if_small

HIERARCHY = ("division_desc", "department_desc", "class_desc")
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def compute_merchandise_rollup(sales_df: DataFrame, product_df: DataFrame) -> DataFrame:
    """Roll up sales from class (level 3) to the chain total (level 0). ``sales_df`` must include ``total_cost``.

    A receipt that spans several classes is counted once in each subtotal. Distinct counts are not additive, so
    they cannot be derived by summing the marts' receipt counts.
    """
    agg_exprs = [F.sum(name).alias(name) for name in ("units", "revenue", "cost")]
    receipts_df = (
        sales_df.withColumnRenamed("total_cost", "cost")
        .join(broadcast_if_small(product_df), "sku_id", "left")
        .groupBy(*HIERARCHY, "transaction_id")
        .agg(*agg_exprs)
    )
    level = (len(HIERARCHY) - F.bit_count(F.grouping_id())).cast("bigint")
    return (
        receipts_df.rollup(*HIERARCHY)
        .agg(
            level.alias("hierarchy_level"),
            F.count_distinct("transaction_id").alias("receipts"),
            *agg_exprs
        )
        .select("hierarchy_level", *HIERARCHY, "receipts", "units", "revenue", "cost")
    )


def assign_abc_classes(sales_df: DataFrame) -> DataFrame:
    """Rank SKUs by revenue and classify by cumulative share: A for the first 80%, B the next 15% and C the rest."""
    sku_revenue_df = (
        sales_df.dropna(subset="sku_id")
        .groupBy("sku_id")
        .agg(to_cents(F.sum("revenue")).alias("revenue_cents"))
    )
    ranked_df = running_total(
        sku_revenue_df, [F.desc("revenue_cents"), F.asc("sku_id")], "revenue_cents"
    )
    prior_total_x100 = (F.col("running_total") - F.col("revenue_cents")) * 100
    grand_total = F.col("grand_total")
    abc_class = (
        F.when(prior_total_x100 < grand_total * CLASS_A_PERCENT, "A")
        .when(prior_total_x100 < grand_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked_df.select(
        "sku_id",
        "revenue_cents",
        F.col("rank").alias("revenue_rank"),
        F.try_divide("running_total", grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def compute_markdown_margins(sales_df: DataFrame, product_df: DataFrame) -> DataFrame:
    """Compute discount depth and margin per month, department, price status and clearance flag.

    ``sales_df`` must include ``price_status``, ``clearance_indicator``, ``discount_amount`` and ``total_cost``.
    Lines with a null cost are excluded from the margin, since they would otherwise count as pure profit.
    """
    pricing_cols = ("price_status", "clearance_indicator")
    has_cost = F.col("total_cost").isNotNull()
    sku_totals_df = sales_df.groupBy(
        month_start("transaction_date").alias("sales_month"), "sku_id", *pricing_cols
    ).agg(
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        sum_or_zero("discount_amount").alias("discount"),
        F.sum(F.when(has_cost, F.col("revenue"))).alias("costed_revenue"),
        F.sum("total_cost").alias("cost"),
    )
    revenue = F.sum("revenue")
    discount = F.sum("discount")
    costed_revenue = F.sum("costed_revenue")
    return (
        sku_totals_df.join(product_df, "sku_id", "left")
        .groupBy("sales_month", "department_code", *pricing_cols)
        .agg(
            F.sum("units").alias("units"),
            revenue.alias("revenue"),
            discount.alias("discount"),
            percent(discount, revenue + discount).alias("discount_pct"),
            percent(costed_revenue - F.sum("cost"), costed_revenue).alias("margin_pct"),
        )
    )


def compute_return_rates(
    transactions_df: DataFrame, product_df: DataFrame
) -> DataFrame:
    """Compute unit return rates per brand and channel from Silver transactions. Any negative quantity is a return."""
    quantity = F.col("quantity_sold")
    measures = {
        "units_sold": F.when(quantity > 0, quantity),
        "units_returned": F.when(quantity < 0, -quantity),
        "refunded_amount": F.when(quantity < 0, -F.col("total_extended_line_amount")),
    }
    return (
        transactions_df.filter(F.col("transaction_id").isNotNull() & (quantity != 0))
        .groupBy("sku_id", "channel_id")
        .agg(*[F.sum(expr).alias(name) for name, expr in measures.items()])
        .join(product_df, "sku_id", "left")
        .groupBy("brand", "channel_id")
        .agg(*[sum_or_zero(name).alias(name) for name in measures])
        .withColumn("return_pct", percent("units_returned", "units_sold"))
    )
