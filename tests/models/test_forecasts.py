"""Tests for the demand forecast and stockout risk models, each evaluated on a holdout week."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.duck import fetch
from tests.rows import (
    collect_multiset,
    make_df,
    transaction_row,
    load,
    inventory_row,
    values,
)
from tillhouse.crosscheck import get_sql
from tillhouse.datasets import FACTS, INVENTORY, TRANSACTIONS
from tillhouse.layers import open_layers
from tillhouse.models import queries
from tillhouse.models.demand import forecast_demand, compute_forecast_errors
from tillhouse.models.stockout_risk import (
    STOCK_COLUMNS,
    compute_auc,
    score_stockout_risk,
)
from tillhouse.plans.silver import rebuild_silver

LAST_TRAINING_DAY = date(2026, 2, 21)
DEMAND_FACTS = f"""
    SELECT
        sku_id,
        sum(units) FILTER (transaction_date BETWEEN '2026-01-25' AND '2026-02-21') / 4 AS baseline,
        sum(if(transaction_date BETWEEN '2026-02-22' AND '2026-02-28', units, 0))::BIGINT
    FROM ({get_sql("sale_lines")}) WHERE sku_id IS NOT NULL GROUP BY sku_id HAVING baseline IS NOT NULL
"""
STOCKOUT_FACTS = f"""
    SELECT
        channel_id, sku_id, store_id,
        max(onhand_qty) FILTER (inventory_date = '2026-02-21') AS onhand,
        bool_or(onhand_qty = 0 AND inventory_date BETWEEN '2026-02-22' AND '2026-02-28')
    FROM ({get_sql("stock_rows")}) GROUP BY ALL HAVING onhand > 0
"""


@pytest.fixture(params=["small_extract", "odd_extract", "empty_extract"])
def root(request):
    return request.getfixturevalue(request.param)


def test_every_recently_sold_sku_gets_a_forecast(spark, root):
    rows = queries.sku_demand_forecast(spark, root).collect()
    assert sorted(row[:3] for row in rows) == sorted(fetch(root, DEMAND_FACTS))
    assert all(0 <= row.forecast_units < float("inf") for row in rows)


def test_forecast_beats_four_week_average_without_data_leakage(spark, large_extract):
    sales_df = open_layers(spark, large_extract).sale_lines()
    test_start = LAST_TRAINING_DAY + timedelta(days=1)
    forecast_df = forecast_demand(sales_df, test_start)
    errors = compute_forecast_errors(forecast_df).first()
    assert errors.skus >= 500 and errors.forecast_error < errors.baseline_error

    train_only_forecast_df = forecast_demand(
        sales_df.where(F.col("transaction_date") < test_start).repartition(3),
        test_start,
    )
    assert collect_multiset(
        train_only_forecast_df, "sku_id", "forecast_units"
    ) == collect_multiset(forecast_df, "sku_id", "forecast_units")


def test_every_in_stock_position_gets_a_risk_score(spark, root):
    rows = queries.stockout_risk_scores(spark, root).collect()
    assert sorted(row[:5] for row in rows) == sorted(fetch(root, STOCKOUT_FACTS))
    assert all(0 <= row.risk <= 1 for row in rows)


def test_stockouts_score_higher_without_data_leakage(spark, large_extract):
    stock_df = open_layers(spark, large_extract).stock_rows(*STOCK_COLUMNS)
    scores_df = score_stockout_risk(stock_df, LAST_TRAINING_DAY)
    scores_pdf = scores_df.toPandas()
    positive_ranks = scores_pdf.risk.rank()[scores_pdf.ran_out]
    num_negatives = (~scores_pdf.ran_out).sum()
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / num_negatives
    assert min(len(positive_ranks), num_negatives) >= 100 and auc >= 0.75
    assert compute_auc(scores_df).first().auc == pytest.approx(auc)

    train_only_scores_df = score_stockout_risk(
        stock_df.where(F.col("inventory_date") <= LAST_TRAINING_DAY), LAST_TRAINING_DAY
    )
    assert collect_multiset(train_only_scores_df.drop("ran_out")) == collect_multiset(
        scores_df.drop("ran_out")
    )


def weeks_before_cutoff(num_weeks):
    return LAST_TRAINING_DAY - timedelta(weeks=num_weeks)


def test_older_sales_history_determines_smoothing_factor(spark):
    def run_forecast(early_units):
        units = [*early_units, *[50] * 12, 90]
        weekly_sales = [
            (weeks_before_cutoff(weeks_ago), qty)
            for weeks_ago, qty in enumerate(reversed(units))
        ]
        rows = [("A", sale_date, qty) for sale_date, qty in weekly_sales] + [
            ("B", sale_date, 100 - qty) for sale_date, qty in weekly_sales
        ]
        sales_df = make_df(
            spark, "sku_id string, transaction_date date, units bigint", rows
        )
        return dict(
            values(
                forecast_demand(sales_df, LAST_TRAINING_DAY + timedelta(days=1)),
                "sku_id",
                "forecast_units",
            )
        )

    # With a history of level shifts the forecast follows the latest jump to 90; with a noisy history it smooths it out.
    assert run_forecast([0, 0, 0, 0, 100, 100, 100, 100])["A"] > 80
    assert run_forecast([50, 100, 0, 100, 0, 100, 0, 50])["A"] < 60


def test_risk_model_trains_on_old_stockouts_and_both_models_persist_metrics(
    spark, warehouse
):
    def make_stock_row(sku, onhand, weeks_ago):
        return inventory_row(
            sku, onhand=onhand, inventory_date=weeks_before_cutoff(weeks_ago)
        )

    october_rows = [
        make_stock_row("a", 1, 19),
        make_stock_row("a", 0, 18),
        make_stock_row("b", 9, 19),
        make_stock_row("b", 9, 18),
    ]
    load(
        warehouse,
        INVENTORY,
        *october_rows,
        make_stock_row("low", 1, 0),
        make_stock_row("low", 0, -1),
        make_stock_row("high", 9, 0),
    )
    load(
        warehouse,
        TRANSACTIONS,
        transaction_row(transaction_date=weeks_before_cutoff(0), quantity_sold=4),
    )
    for fact in FACTS:
        rebuild_silver(warehouse, fact)

    risks = dict(
        values(
            queries.stockout_risk_scores(spark, warehouse.root, LAST_TRAINING_DAY),
            "sku_id",
            "risk",
        )
    )
    assert risks["low"] > 0.9 > 0.1 > risks["high"]
    assert values(warehouse.table("models/stockout_ranking").read()) == [(2, 1, 1.0)]
    assert values(
        queries.sku_demand_forecast(spark, warehouse.root, LAST_TRAINING_DAY)
    ) == [("A", 1.0, 0, 4.0)]
    assert values(warehouse.table("models/demand_errors").read()) == [(1, 4.0, 1.0)]
