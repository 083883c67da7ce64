import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import bronze, load, inventory_row, values
from tillhouse.datasets import INVENTORY


def drain_feed_skus(warehouse, consumer="test"):
    """Open and drain the consumer's inventory feed, and return the sorted SKUs."""
    skus = []
    warehouse.feed(INVENTORY, consumer).drain(
        lambda batch_df, _: skus.extend(values(batch_df, "sku_id"))
    )
    return sorted(skus)


def test_appended_rows_are_delivered_once_per_consumer(warehouse):
    assert drain_feed_skus(warehouse) == []
    load(warehouse, INVENTORY, inventory_row("A"), inventory_row("A"))
    assert drain_feed_skus(warehouse) == ["A", "A"]
    load(warehouse, INVENTORY, inventory_row("B"))
    assert (drain_feed_skus(warehouse), drain_feed_skus(warehouse)) == (["B"], [])
    assert drain_feed_skus(warehouse, "another") == ["A", "A", "B"]


def test_reading_pending_rows_does_not_consume_them(warehouse):
    load(warehouse, INVENTORY, inventory_row("A"))
    feed = warehouse.feed(INVENTORY, "test")
    assert feed.has_data() and values(feed.pending(), "sku_id") == ["A"]
    assert drain_feed_skus(warehouse) == ["A"] and not feed.has_data()


def test_failed_batch_is_replayed_with_same_name(warehouse):
    batches = []

    def process_batch(batch_df, batch_name):
        batches.append((batch_name, values(batch_df, "sku_id")))
        if len(batches) == 1:
            raise OSError("Stopped for the test")

    load(warehouse, INVENTORY, inventory_row("A"))
    with pytest.raises(StreamingQueryException):
        warehouse.feed(INVENTORY).drain(process_batch)
    assert warehouse.feed(INVENTORY).has_data()
    load(warehouse, INVENTORY, inventory_row("B"))
    warehouse.feed(INVENTORY).drain(process_batch)
    assert batches[0] == batches[1] and [skus for _, skus in batches] == [
        ["A"],
        ["A"],
        ["B"],
    ]


def test_reset_discards_backlog_but_keeps_bronze_rows(warehouse):
    load(warehouse, INVENTORY, inventory_row("backlog"))
    warehouse.feed(INVENTORY, "test").reset()
    assert not warehouse.feed(INVENTORY, "test").has_data()
    load(warehouse, INVENTORY, inventory_row("later"))
    assert drain_feed_skus(warehouse) == ["later"]
    assert warehouse.bronze(INVENTORY).read().count() == 2


def test_uncommitted_rows_are_not_delivered(spark, warehouse):
    load(warehouse, INVENTORY, inventory_row("committed"))
    warehouse.bronze(INVENTORY).stage(
        bronze(spark, INVENTORY, inventory_row("unfinished"))
    )
    assert drain_feed_skus(warehouse) == ["committed"]


def test_rows_overwritten_by_reload_are_not_delivered(spark, warehouse):
    load(warehouse, INVENTORY, inventory_row("delivered"))
    assert drain_feed_skus(warehouse) == ["delivered"]
    load(warehouse, INVENTORY, inventory_row("replaced"))
    warehouse.bronze(INVENTORY).replace(
        bronze(spark, INVENTORY, inventory_row("reloaded"))
    )
    assert (
        drain_feed_skus(warehouse)
        == drain_feed_skus(warehouse, "newcomer")
        == ["reloaded"]
    )
