import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.extracts import write_extract
from tests.rows import (
    day,
    make_df,
    transaction_row,
    product_row,
    inventory_row,
    store_row,
    values,
)
from tillhouse.datasets import STORE
from tillhouse.layers import open_layers
from tillhouse.models.assortment import (
    rank_unoffered_styles,
    fit,
    build_store_assortment,
    recommend_styles,
)
from tillhouse.models.queries import store_assortment_recommendations
from tillhouse.models.segments import segment_stores
from tillhouse.session import checkpoint


def build_offers(layers):
    return build_store_assortment(
        layers.stock_rows(),
        layers.sale_lines(),
        layers.catalog("style_id"),
        layers.latest_stock_date(),
    )


def test_rank_unoffered_styles_matches_brute_force(spark):
    rng = random.Random(8)
    styles = [f"S{i:02}" for i in range(30)]
    stores = [(f"{i:03}", i % 3) for i in range(9)]
    rates = [
        (segment, style, rng.randint(1, 6) / 2, 1)
        for segment in (0, 1)
        for style in rng.sample(styles, 20)
    ]
    offered = [
        (code, style)
        for code, _ in stores
        for style in rng.sample(styles, rng.choice([0, 5, 28, 30]))
    ]

    expected = []
    for code, segment in stores:
        candidates = [
            (-rate, style)
            for rate_segment, style, rate, _ in rates
            if rate_segment == segment and (code, style) not in offered
        ]
        expected += [
            (code, rank + 1, style)
            for rank, (_, style) in enumerate(sorted(candidates)[:4])
        ]
    result_df = rank_unoffered_styles(
        make_df(spark, "store_code string, segment bigint", stores),
        make_df(
            spark,
            "segment bigint, style_id string, rate double, peer_units bigint",
            rates,
        ),
        make_df(spark, "store_code string, style_id string", offered),
        count=4,
    )
    assert values(result_df, "store_code", "suggestion_rank", "style_id") == expected


def test_higher_rated_styles_sell_better_on_holdout_set(spark, large_extract):
    layers = open_layers(spark, large_extract)
    assortment_df = checkpoint(
        build_offers(layers).withColumn(
            "held_out", F.pmod(F.hash("store_code", "style_id"), 5) == 0
        )
    )
    segments_df = segment_stores(layers.sale_lines(), layers.catalog("department_code"))
    stores_df, rates_df = fit(assortment_df.where("NOT held_out"), segments_df)
    holdout_df = (
        assortment_df.where("held_out AND days > 0")
        .join(stores_df, "store_code")
        .join(rates_df, ["segment", "style_id"])
    )
    ranked_pdf = (
        holdout_df.withColumn("expected", F.col("rate") * F.col("pace"))
        .toPandas()
        .sort_values("expected")
    )
    bottom_half = ranked_pdf[: len(ranked_pdf) // 2]
    top_half = ranked_pdf[len(ranked_pdf) // 2 :]
    assert len(ranked_pdf) >= 100
    assert (
        top_half.units.sum() / top_half.days.sum()
        > 1.5 * bottom_half.units.sum() / bottom_half.days.sum()
    )


@pytest.mark.parametrize("extract", ["small_extract", "odd_extract", "empty_extract"])
def test_recommends_only_unoffered_styles_ranked_by_expected_units(
    spark, request, extract
):
    root = request.getfixturevalue(extract)
    recommendations_pdf = (
        store_assortment_recommendations(spark, root)
        .toPandas()
        .sort_values("suggestion_rank")
    )
    offered = set(
        values(build_offers(open_layers(spark, root)), "store_code", "style_id")
    )
    assert extract != "small_extract" or len(recommendations_pdf) > 0
    assert offered.isdisjoint(
        zip(recommendations_pdf.store_code, recommendations_pdf.style_id)
    )
    for _, store_pdf in recommendations_pdf.groupby("store_code"):
        assert (
            list(store_pdf.suggestion_rank) == list(range(1, len(store_pdf) + 1))
            and len(store_pdf) <= 10
        )
        assert store_pdf.expected_weekly_units.is_monotonic_decreasing


def test_new_store_recommendations_use_full_chain_sales_history(spark, tmp_path):
    october = date(2025, 10, 1)
    root = write_extract(
        tmp_path,
        bronze_store=[store_row(7), store_row(8), store_row(9, store_status="Chiuso")],
        bronze_product=[product_row(sku, department_code="D") for sku in "ABC"],
        bronze_inventory=[
            inventory_row("A"),
            inventory_row("B", inventory_date=october),
            inventory_row("C"),
        ],
        bronze_transactions=[
            transaction_row("R1"),
            transaction_row(
                "R2", sku_id="B", transaction_date=october, quantity_sold=9
            ),
        ],
    )
    recommendations = values(
        store_assortment_recommendations(spark, root),
        "store_code",
        "suggestion_rank",
        "style_id",
    )
    assert recommendations == [("007", 1, "SB"), ("008", 1, "SB"), ("008", 2, "SA")]


def test_counts_distinct_in_stock_days_across_sizes_and_long_date_ranges(
    spark, tmp_path
):
    rows = [
        inventory_row(sku, inventory_date=day(1) - timedelta(days=days_ago))
        for sku in "AB"
        for days_ago in range(200)
    ]
    root = write_extract(
        tmp_path,
        bronze_inventory=rows,
        bronze_product=[product_row(sku, style_id="S") for sku in "AB"],
    )
    assert values(build_offers(open_layers(spark, root))) == [
        ("007", "S", 200, 0, True)
    ]


def test_catalog_is_computed_only_once(spark, tmp_path):
    tables = {
        "bronze_inventory": [inventory_row("A")],
        "bronze_transactions": [transaction_row()],
        "bronze_product": [product_row("A", department_code="010")],
        "bronze_store": [store_row(7), store_row(8)],
    }
    layers = open_layers(spark, write_extract(tmp_path, **tables))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    catalog_df = layers.catalog(
        "style_id", "style_desc", "department_code", "product_status"
    )
    catalog_df = catalog_df.mapInArrow(count_rows, catalog_df.schema)
    recommendations_df = recommend_styles(
        layers.stock_rows(),
        layers.sale_lines(),
        layers.silver(STORE),
        catalog_df,
        day(1),
    )
    assert (
        values(recommendations_df, "store_code", "style_id") == [("008", "SA")]
        and rows_read.value == 1
    )
