"""Named entry points for the models. Each reads its inputs from the root path of a warehouse or an extract."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import STORE
from tillhouse.layers import Layers, open_layers
from tillhouse.models import (
    assortment,
    demand,
    elasticity,
    segments,
    stockout_risk,
    transfers,
)

logger = logging.getLogger(__name__)


def sku_demand_forecast(
    spark: SparkSession, root: str, last_training_day: date | None = None
) -> DataFrame:
    """Each SKU's forecast units for a held-out week. The errors go to the table ``models/demand_errors``."""
    layers = open_layers(spark, root)
    test_start = (last_training_day or layers.last_training_day()) + timedelta(days=1)
    forecast = demand.forecast_demand(layers.sale_lines(), test_start)
    _save_and_log_metrics(
        layers, "models/demand_errors", demand.compute_forecast_errors(forecast)
    )
    return forecast


def stockout_risk_scores(
    spark: SparkSession, root: str, scoring_day: date | None = None
) -> DataFrame:
    """Each position's risk of running out in a held-out week. Its AUC goes to ``models/stockout_ranking``."""
    layers = open_layers(spark, root)
    stock = layers.stock_rows(*stockout_risk.STOCK_COLUMNS)
    scores = stockout_risk.score_stockout_risk(
        stock, scoring_day or layers.last_training_day()
    )
    _save_and_log_metrics(
        layers, "models/stockout_ranking", stockout_risk.compute_auc(scores)
    )
    return scores


def store_segments(spark: SparkSession, root: str) -> DataFrame:
    """Cluster stores into four segments by department sales mix."""
    layers = open_layers(spark, root)
    return segments.segment_stores(
        layers.sale_lines(), layers.catalog("department_code")
    )


def price_elasticity_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Estimate each department's elasticity of weekly units with respect to the price paid."""
    layers = open_layers(spark, root)
    return elasticity.estimate_price_elasticity(
        layers.sale_lines(), layers.catalog("department_code")
    )


def stock_transfer_plan(spark: SparkSession, root: str) -> DataFrame:
    """Propose transfers from stores with a surplus to nearby out-of-stock stores, using the latest stock snapshot."""
    layers = open_layers(spark, root)
    return transfers.plan_transfers(
        layers.stock_rows("intransit_qty"),
        layers.sale_lines(),
        layers.silver(STORE, "store_id", "store_status", "latitude", "longitude"),
        layers.catalog("unit_retail_price"),
        layers.latest_stock_date(),
    )


def store_assortment_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Recommend the top ten styles that each open store does not carry, based on sales at its peer stores."""
    layers = open_layers(spark, root)
    return assortment.recommend_styles(
        layers.stock_rows(),
        layers.sale_lines(),
        layers.silver(STORE, "store_id", "store_status"),
        layers.catalog("style_id", "style_desc", "department_code", "product_status"),
        layers.latest_stock_date(),
    )


def _save_and_log_metrics(layers: Layers, table: str, metrics: DataFrame) -> None:
    logger.info("%s: %s", table, layers.keep(table, metrics).first().asDict())
