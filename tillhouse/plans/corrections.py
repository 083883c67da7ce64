"""Jobs that correct tables in place by withdrawing source files or propagating dimension changes."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import functions as F

from tillhouse.datasets import DIMENSIONS, FACTS, Dataset
from tillhouse.plans.gold import MartJob
from tillhouse.plans.marts import MARTS
from tillhouse.plans.silver import (
    WITHDRAWN_FILES_KEY,
    replace_silver,
    restore_superseded,
)
from tillhouse.session import run_concurrently
from tillhouse.warehouse import Warehouse


def withdraw_files(warehouse: Warehouse, paths: Collection[str]) -> None:
    """Remove the rows of faulty fact files from Silver and Gold, and restore the rows they superseded.

    Bronze and its load history are unchanged. The files are recorded first so that later merges and rebuilds
    exclude them, and so that a rerun completes an interrupted withdrawal.
    """
    withdrawn_table = warehouse.withdrawn_files()
    base_manifest = withdrawn_table.manifest()
    withdrawn_paths = sorted(
        {*base_manifest.notes.get(WITHDRAWN_FILES_KEY, []), *paths}
    )
    withdrawn_df = warehouse.spark.tvf.explode(
        F.lit(withdrawn_paths).cast("array<string>")
    ).toDF("file_path")
    withdrawn_table.replace(
        withdrawn_df, {WITHDRAWN_FILES_KEY: withdrawn_paths}, base_manifest
    )
    run_concurrently(
        warehouse.spark,
        [partial(restore_superseded, warehouse, fact, paths) for fact in FACTS],
    )
    run_concurrently(
        warehouse.spark, [MartJob(warehouse, mart).refresh for mart in MARTS]
    )


def apply_latest_snapshots(warehouse: Warehouse) -> None:
    """Overwrite each Silver dimension with its latest Bronze snapshot and rewrite only the affected mart dates.

    Each mart tracks the source versions it was built from, so a rerun completes an interrupted refresh.
    """

    def replace_dimension(dimension: Dataset) -> None:
        bronze_df = warehouse.bronze(dimension).read()
        snapshot_version = F.struct("_loaded_at", "_source_file")
        latest_df = bronze_df.filter(
            snapshot_version == bronze_df.agg(F.max(snapshot_version)).scalar()
        )
        replace_silver(warehouse.silver(dimension), latest_df, dimension)

    run_concurrently(
        warehouse.spark,
        [partial(replace_dimension, dimension) for dimension in DIMENSIONS],
    )
    run_concurrently(
        warehouse.spark,
        [partial(MartJob(warehouse, mart).refresh, search_all=True) for mart in MARTS],
    )
