import pytest
from tests.extracts import write_extract
from tests.rows import day, inventory_row
from tillhouse.cli import REPORTS
from tillhouse.functions.clock import week_start
from tillhouse.layers import StoredLayers, open_layers
from tillhouse.sources.extract import ParquetExtract
from tillhouse.warehouse import Warehouse


def test_closing_dates_exclude_days_with_only_invalid_rows(spark, tmp_path):
    valid_rows = [inventory_row(on=1), inventory_row(on=3)]
    invalid_rows = [
        inventory_row(on=4),
        inventory_row(on=4, onhand=None, load=5),
        inventory_row(None, on=9),
    ]
    layers = open_layers(
        spark, write_extract(tmp_path, bronze_inventory=valid_rows + invalid_rows)
    )
    assert layers.closing_dates(week_start) == [day(1), day(3)]
    assert layers.latest_stock_date() == day(3)


def test_latest_stock_date_is_none_for_empty_warehouse(warehouse):
    assert StoredLayers(warehouse).latest_stock_date() is None
