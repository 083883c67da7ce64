"""Silver: the current copy of each Bronze row, with real timestamps and quality flags. Failing rows stay."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import Dataset
from tillhouse.functions.clock import timestamp_literal, utc_now
from tillhouse.functions.text import parse_source_timestamp
from tillhouse.operators.combine import null_safe_join
from tillhouse.operators.dedup import (
    latest_per_key,
    latest_per_key_by_date,
    latest_per_key_prefiltered,
    split_duplicate_candidates,
    prefilter_latest_versions,
)
from tillhouse.operators.placement import build_colocation_predicate
from tillhouse.operators.sizing import broadcast_if_small, estimate_size_bytes
from tillhouse.operators.upsert import incomplete_key_scope, upsert_by_date
from tillhouse.session import checkpoint
from tillhouse.sources.table import Table, distinct_dates
from tillhouse.warehouse import Warehouse

STAGED_AT = "_staged_at"
# The note under which the table of withdrawn files also lists them, so that looking them up takes no job.
WITHDRAWN_FILES_KEY = "files"
# A dimension in smaller files is shuffled sooner than its older snapshots are sifted out.
_LARGE_DIMENSION_BYTES = 2 * 1024 * 1024


def clean_bronze(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Bronze rows with their source timestamps parsed and their quality flags added."""
    timestamps = {
        name: parse_source_timestamp(F.col(name)) for name in dataset.timestamp_columns
    }
    return rows.withColumns(
        timestamps | {check.flag: check.outcome() for check in dataset.checks}
    )


def to_silver(
    bronze: DataFrame, dataset: Dataset, columns: Sequence[str] = ()
) -> DataFrame:
    """The cleaned current row of each key, where null equals null. Naming the ``columns`` needed saves work."""
    precedence = dataset.precedence_for(columns) if columns else dataset.precedence
    snapshot = precedence[:2]
    attributes = precedence[2:]
    if (
        attributes
        and not dataset.date_column
        and estimate_size_bytes(bronze) > _LARGE_DIMENSION_BYTES
    ):
        bronze = prefilter_latest_versions(bronze, dataset.key, snapshot)
        latest = latest_per_key_prefiltered
    else:
        # A few columns of a dimension are too little to be worth sifting.
        latest = (
            latest_per_key
            if columns and not dataset.date_column
            else latest_per_key_prefiltered
        )
    rows = clean_bronze(latest(bronze, dataset.key, precedence), dataset)
    return rows.select(*columns) if columns else rows


def to_silver_by_date(bronze: DataFrame, fact: Dataset) -> DataFrame:
    """``to_silver`` for a fact whose key includes its date, with each task left holding only a few dates."""
    return clean_bronze(
        latest_per_key_by_date(bronze, fact.key, fact.precedence, fact.date_column),
        fact,
    )


def replace_silver(table: Table, bronze: DataFrame, dataset: Dataset) -> None:
    """Replace a stored Silver table with what the given Bronze rows make.

    Where a file's lines of one date are measured to lie together, those with an unrepeated key are not shuffled.
    """
    if dataset.date_column in dataset.key:
        rows = to_silver_by_date(bronze, dataset)
        clustered = True
    elif (
        dataset.date_column
        and (
            stays := build_colocation_predicate(
                bronze, ["_source_file", dataset.date_column]
            )
        )
        is not None
    ):
        alone, others = split_duplicate_candidates(bronze, dataset.key)
        moving = alone.filter(~stays).union(
            latest_per_key(others, dataset.key, dataset.precedence)
        )
        rows = clean_bronze(alone.filter(stays).union(table.cluster(moving)), dataset)
        clustered = True
    else:
        rows = to_silver(bronze, dataset)
        clustered = False
    table.replace(table.stage(_with_staged_at(rows), clustered))


def merge_into_silver(table: Table, batch: DataFrame, fact: Dataset) -> bool:
    """Upsert newly loaded Bronze rows as one batch, and tell whether there were any.

    A row replaces the stored row of its key. A key with a null part identifies nothing, so the batch's row for
    it is added beside those of earlier loads. Merging a batch a second time changes nothing.
    """
    return _upsert_latest(table, latest_per_key(batch, fact.key, fact.precedence), fact)


def merge_loads_into_silver(table: Table, loads: DataFrame, fact: Dataset) -> bool:
    """Upsert any number of whole loads at once, with the result of merging them one after another."""
    scope = incomplete_key_scope(fact.key, "_loaded_at")
    newest = latest_per_key_prefiltered(
        loads.withColumns(scope), [*fact.key, *scope], fact.precedence
    )
    return _upsert_latest(table, newest.drop(*scope), fact)


def merge_pending(warehouse: Warehouse, fact: Dataset) -> bool:
    """Merge what the change feed of a fact holds. Tells whether there was anything to do."""
    table = warehouse.silver(fact)
    feed = warehouse.feed(fact)
    return feed.drain(
        lambda loads, _: merge_loads_into_silver(
            table, exclude_withdrawn(warehouse, loads), fact
        )
    )


def rebuild_silver(warehouse: Warehouse, dataset: Dataset) -> None:
    """Rebuild a Silver table from all of Bronze. A fact's feed then starts after the rows that were read."""
    bronze = warehouse.bronze(dataset)
    read = bronze.manifest()
    rows = (
        exclude_withdrawn(warehouse, bronze.read(read))
        if dataset.date_column
        else bronze.read(read)
    )
    replace_silver(warehouse.silver(dataset), rows, dataset)
    if dataset.date_column:
        warehouse.feed(dataset).reset(read.version)


def exclude_withdrawn(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """The fact rows that do not come from a withdrawn file."""
    files = warehouse.withdrawn_files().manifest().notes.get(WITHDRAWN_FILES_KEY)
    return (
        rows.filter(~F.col("_source_file").isin(files).eqNullSafe(True))
        if files
        else rows
    )


def restore_superseded(
    warehouse: Warehouse, fact: Dataset, withdrawn: Collection[str]
) -> None:
    """Choose anew the current copy of each key that withdrawn files had. Only the dates of its copies are rewritten."""
    table = warehouse.silver(fact)
    bronze = warehouse.bronze(fact).read()
    base = table.manifest()
    keys = checkpoint(
        bronze.filter(F.col("_source_file").isin(list(withdrawn)))
        .select(*fact.key)
        .distinct()
    )
    keys = broadcast_if_small(keys)
    copies = checkpoint(null_safe_join(bronze, keys, fact.key, "left_semi"))
    if dates := distinct_dates(copies, fact.date_column):
        others = null_safe_join(table.read(base, dates), keys, fact.key, "left_anti")
        restored = _with_staged_at(
            to_silver(exclude_withdrawn(warehouse, copies), fact)
        )
        table.replace_dates(others.unionByName(restored), dates, base=base)


def _upsert_latest(table: Table, newest: DataFrame, fact: Dataset) -> bool:
    return upsert_by_date(
        table,
        _with_staged_at(clean_bronze(newest, fact)),
        fact.key,
        scope_column="_loaded_at",
    )


def _with_staged_at(rows: DataFrame) -> DataFrame:
    return rows.withColumn(STAGED_AT, timestamp_literal(utc_now()))
