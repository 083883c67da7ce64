import re

import pytest

from tests.extracts import write_extract
from tests.rows import physical_plan, inventory_row
from tillhouse.datasets import INVENTORY
from tillhouse.layers import open_layers
from tillhouse.plans.rehearsals import clone_warehouse
from tillhouse.session import TASK_SIZE_SETTINGS, clone_session, with_bounded_tasks
from tillhouse.sources.extract import ParquetExtract
from tillhouse.sources.folder import Folder
from tillhouse.warehouse import Warehouse

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_sessions_limit_split_size_and_enable_concurrent_writers(spark, tmp_path):
    original_conf = spark.conf.getAll
    for session in (
        Warehouse(spark, tmp_path).spark,
        ParquetExtract(spark, tmp_path).spark,
    ):
        assert (
            int(session.conf.get(MAX_PARTITION_BYTES_KEY))
            == TASK_SIZE_SETTINGS[MAX_PARTITION_BYTES_KEY]
        )
        assert int(session.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 1
        assert with_bounded_tasks(session) is session
    assert spark.conf.getAll == original_conf


def test_preserves_smaller_split_size_set_by_caller(spark):
    assert (
        with_bounded_tasks(
            clone_session(spark, {MAX_PARTITION_BYTES_KEY: "1MB"})
        ).conf.get(MAX_PARTITION_BYTES_KEY)
        == "1MB"
    )


@pytest.fixture
def ten_splits(spark, tmp_path, monkeypatch):
    """Return the root of an extract whose inventory is read in ten input splits."""
    root = write_extract(
        tmp_path, bronze_inventory=[inventory_row(f"S{i}") for i in range(5000)]
    )
    monkeypatch.setitem(
        TASK_SIZE_SETTINGS,
        MAX_PARTITION_BYTES_KEY,
        Folder(spark, root).size("bronze_inventory.parquet") // 10 + 1,
    )
    return root


def test_warehouse_scales_shuffle_partitions_up_to_fact_split_count(spark, ten_splits):
    scratch_warehouse = clone_warehouse(spark, ten_splits, datasets=[INVENTORY])
    custom_session = clone_session(spark, {"spark.sql.shuffle.partitions": 30})
    expected = {
        scratch_warehouse: 10,
        Warehouse(spark, scratch_warehouse.root): 10,
        Warehouse(custom_session, scratch_warehouse.root): 30,
    }
    for warehouse, num_partitions in expected.items():
        plan = physical_plan(
            warehouse.bronze(INVENTORY).read().groupBy("sku_id").count()
        )
        assert f", {num_partitions}), ENSURE_REQUIREMENTS" in plan


def test_deduplication_partitions_scale_with_extract_size(spark, ten_splits):
    plan = physical_plan(
        open_layers(spark, ten_splits).silver(INVENTORY, *INVENTORY.key)
    )
    assert set(re.findall(r"hashpartitioning\(_hash#\w+, (\d+)\)", plan)) == {"10"}
