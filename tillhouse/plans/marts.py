"""Transformations that build the three Gold marts from Silver."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import INVENTORY, PRODUCT, STORE, TRANSACTIONS, Dataset
from tillhouse.functions.retail import (
    is_valid_sale,
    has_valid_units,
    passes_checks,
    stock_status,
    store_code,
    total_available,
)


@dataclass(frozen=True)
class DimensionLookup:
    """A fact-to-dimension join: the fact's join key and the dimension attributes to select."""

    dimension: Dataset
    fact_column: str
    attributes: tuple[str, ...]
    key_of: Callable[[str], Column] = F.col

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.dimension.key, *self.attributes)

    def entries(self, dimension_df: DataFrame) -> DataFrame:
        return dimension_df.select(
            self.key_of(*self.dimension.key).alias("_lookup_key"), *self.attributes
        )

    def named_by(self, fact_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
        """Return the dimension rows referenced by at least one fact row."""
        fact_keys_df = fact_df.select(
            self.key_of(self.fact_column).alias("_lookup_key")
        ).distinct()
        return dimension_df.join(
            fact_keys_df,
            self.key_of(*self.dimension.key) == F.col("_lookup_key"),
            "left_semi",
        )

    def changed_keys(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the lookup keys whose rows differ between two dimension versions, for use with ``join``."""
        before_df = self.entries(old_df)
        after_df = self.entries(new_df)
        signed_df = before_df.withColumn("sign", F.lit(-1)).unionByName(
            after_df.withColumn("sign", F.lit(1))
        )
        net_counts_df = signed_df.groupBy(*after_df.columns).agg(
            F.sum("sign").alias("balance"), F.count("*").alias("entries")
        )
        # A single row with all-null attributes gives the same left join result as a missing row.
        affects_output = (F.sum("entries") > 1) | F.bool_or(
            F.coalesce(*self.attributes).isNotNull()
        )
        keys_df = net_counts_df.groupBy("_lookup_key").agg(
            (F.bool_or(F.col("balance") != 0) & affects_output).alias("changed")
        )
        return keys_df.filter("changed").select("_lookup_key")

    def join(
        self, fact_df: DataFrame, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join on the lookup key. The default left join keeps unmatched facts, with null attributes."""
        return fact_df.join(
            lookup_df, self.key_of(self.fact_column) == F.col("_lookup_key"), how
        ).drop("_lookup_key")


@dataclass(frozen=True)
class Mart:
    """A Gold table definition. ``build`` takes the Silver fact followed by the Silver dimension of each lookup.

    ``takes`` returns the predicate that selects the fact rows included in the mart.
    A mart is ``partitioned`` by date unless its daily row count stays small regardless of sales volume.
    """

    name: str
    build: Callable[..., DataFrame]
    fact: Dataset
    fact_columns: tuple[str, ...]
    lookups: tuple[DimensionLookup, ...]
    takes: Callable[[], Column]
    aggregates: bool = True
    partitioned: bool = True


_SALES_STORE_LOOKUP = DimensionLookup(
    STORE,
    "store_id_origin",
    ("store_name", "city", "region", "country", "store_type"),
    store_code,
)
_SALES_PRODUCT_LOOKUP = DimensionLookup(
    PRODUCT,
    "sku_id",
    (
        "style_desc",
        "division_desc",
        "department_desc",
        "class_desc",
        "brand",
        "product_status",
        "color_desc",
        "size",
    ),
)
_INVENTORY_STORE_LOOKUP = DimensionLookup(
    STORE, "store_id", ("store_name", "city", "region", "country")
)
_INVENTORY_PRODUCT_LOOKUP = DimensionLookup(
    PRODUCT, "sku_id", ("style_desc", "division_desc", "department_desc", "brand")
)

# Maps each summed metric in the sales marts to its source column in the transaction lines.
_SUM_COLUMNS = {
    "total_units_sold": "quantity_sold",
    "total_revenue": "total_extended_line_amount",
    "total_cost": "total_cost",
    "total_discount": "discount_amount",
}
_LINE_COLUMNS = (
    "transaction_date",
    "transaction_id",
    *_SUM_COLUMNS.values(),
    "dq_transaction_id",
    "dq_quantity",
)
STOCK_QUANTITY_COLUMNS = tuple(
    name for name in INVENTORY.columns if name.endswith("_qty")
)


def daily_sales_summary(transactions: DataFrame, store: DataFrame) -> DataFrame:
    """Aggregate valid sales into transaction count, units, revenue, cost, profit and discount per day and origin store.

    Lines are aggregated before the store join. A line counts once for each store with a matching store code, so
    when several stores share both the code and all attributes, the sums are multiplied by the number of duplicates.
    """
    daily_totals_df = _aggregate_daily_totals(
        transactions.filter(is_valid_sale()),
        "store_id_origin",
        "unit_net_selling_price",
    )
    lookup_df = _SALES_STORE_LOOKUP.entries(store)
    store_counts_df = lookup_df.groupBy(*lookup_df.columns).agg(
        F.count("*").alias("twins")
    )
    scaled_totals = {
        name: F.col(name) * F.coalesce("twins", F.lit(1)) for name in _SUM_COLUMNS
    }
    return (
        _SALES_STORE_LOOKUP.join(daily_totals_df, store_counts_df)
        .withColumns(scaled_totals)
        .withColumnRenamed("store_id_origin", "store_id")
        .select(
            "transaction_date",
            "store_id",
            *_SALES_STORE_LOOKUP.attributes,
            *_sales_metric_columns("avg_selling_price"),
        )
    )


def product_sales_performance(transactions: DataFrame, product: DataFrame) -> DataFrame:
    """Aggregate sales metrics per day and SKU, with product attributes. Lines with an invalid amount are included.

    Aggregating first avoids join skew: even the best-selling SKU has only one row per day.
    """
    daily_totals_df = _aggregate_daily_totals(
        transactions.filter(has_valid_units()), "sku_id", "discount_amount"
    )
    enriched_df = _SALES_PRODUCT_LOOKUP.join(
        daily_totals_df, _SALES_PRODUCT_LOOKUP.entries(product)
    )
    return enriched_df.select(
        "transaction_date",
        "sku_id",
        *_SALES_PRODUCT_LOOKUP.attributes,
        *_sales_metric_columns("avg_discount"),
    )


def inventory_health(
    inventory: DataFrame, store: DataFrame, product: DataFrame
) -> DataFrame:
    """Return inventory rows that have a SKU and store, with dimension attributes, total available and stock status."""
    valid_df = inventory.filter(_has_sku_and_store())
    with_store_df = _INVENTORY_STORE_LOOKUP.join(
        valid_df, _INVENTORY_STORE_LOOKUP.entries(store)
    )
    return _INVENTORY_PRODUCT_LOOKUP.join(
        with_store_df, _INVENTORY_PRODUCT_LOOKUP.entries(product)
    ).select(
        "inventory_date",
        *_INVENTORY_STORE_LOOKUP.columns,
        *_INVENTORY_PRODUCT_LOOKUP.columns,
        "channel_id",
        "channel_desc",
        *STOCK_QUANTITY_COLUMNS,
        total_available().alias("total_available_qty"),
        stock_status().alias("stock_status"),
    )


def _has_sku_and_store() -> Column:
    return passes_checks("dq_sku_id", "dq_store_id")


def _aggregate_daily_totals(
    lines_df: DataFrame, group_column: str, avg_column: str
) -> DataFrame:
    return lines_df.groupBy("transaction_date", group_column).agg(
        F.count_distinct("transaction_id").alias("total_transactions"),
        *[F.sum(source).alias(name) for name, source in _SUM_COLUMNS.items()],
        F.avg(avg_column).alias("average"),
    )


def _sales_metric_columns(avg_alias: str) -> list[Column | str]:
    return [
        "total_transactions",
        "total_units_sold",
        "total_revenue",
        "total_cost",
        (F.col("total_revenue") - F.col("total_cost")).alias("gross_profit"),
        "total_discount",
        F.col("average").alias(avg_alias),
    ]


DAILY_SALES = Mart(
    "daily_sales_summary",
    daily_sales_summary,
    TRANSACTIONS,
    (*_LINE_COLUMNS, "dq_amount", "store_id_origin", "unit_net_selling_price"),
    (_SALES_STORE_LOOKUP,),
    is_valid_sale,
    partitioned=False,
)
PRODUCT_SALES = Mart(
    "product_sales_performance",
    product_sales_performance,
    TRANSACTIONS,
    (*_LINE_COLUMNS, "sku_id"),
    (_SALES_PRODUCT_LOOKUP,),
    has_valid_units,
)
INVENTORY_HEALTH = Mart(
    "inventory_health",
    inventory_health,
    INVENTORY,
    (*INVENTORY.columns, "dq_sku_id", "dq_store_id"),
    (_INVENTORY_STORE_LOOKUP, _INVENTORY_PRODUCT_LOOKUP),
    _has_sku_and_store,
    aggregates=False,
)
MARTS = (DAILY_SALES, PRODUCT_SALES, INVENTORY_HEALTH)
