import numpy as np
import pytest

from tests.duck import run_sql
from tests.rows import make_df, values
from tillhouse.crosscheck import get_sql
from tillhouse.models.queries import store_segments
from tillhouse.models.segments import segment_stores

UNITS = f"""
    SELECT store_code, department_code, sum(units)::BIGINT AS units
    FROM ({get_sql("sale_lines")}) JOIN ({get_sql("silver_product_full")}) USING (sku_id)
    WHERE store_code IS NOT NULL AND department_code IS NOT NULL GROUP BY ALL
"""


@pytest.mark.parametrize("extract", ["small_extract", "odd_extract"])
def test_assigns_each_store_to_nearest_centroid(spark, request, extract):
    root = request.getfixturevalue(extract)
    stores_pdf = (
        store_segments(spark, root).toPandas().set_index("store_code").sort_index()
    )
    units_pdf = (
        run_sql(root, UNITS)
        .to_pandas()
        .pivot(index="store_code", columns="department_code")
        .fillna(0)
    )
    units_pdf = units_pdf[units_pdf.sum(axis=1) > 0]
    assert stores_pdf.units.to_dict() == units_pdf.sum(axis=1).to_dict()
    assert set(stores_pdf.segment) == {0, 1, 2, 3}

    profiles_pdf = units_pdf.div(units_pdf.sum(axis=1), axis=0)
    centroids = profiles_pdf.groupby(stores_pdf.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles_pdf.to_numpy()[:, None] - centroids, axis=2)
    assert stores_pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(stores_pdf)), stores_pdf.segment], abs=1e-9
    )
    assert stores_pdf.distance.to_numpy() == pytest.approx(
        distances.min(axis=1), abs=1e-9
    )


def test_one_segment_per_profile_when_few_profiles_are_distinct(spark):
    rows = [
        ("001", "A", 1),
        ("002", "A", 50),
        ("003", "B", 2),
        ("004", "B", 0),
        ("005", "unknown", 9),
    ]
    sales_df = make_df(spark, "store_code string, sku_id string, units bigint", rows)
    product_df = make_df(
        spark, "sku_id string, department_code string", [("A", "1"), ("B", "2")]
    )
    assert values(segment_stores(sales_df, product_df)) == [
        ("001", 1, 1, 0.0),
        ("002", 50, 1, 0.0),
        ("003", 2, 0, 0.0),
    ]


def test_empty_input_returns_no_segments(spark, empty_extract):
    assert store_segments(spark, empty_extract).isEmpty()
