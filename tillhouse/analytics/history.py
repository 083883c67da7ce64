"""Rebuild dimension history from accumulated Bronze snapshots. Neither the daily overwrite nor Silver retains it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.datasets import Dataset
from tillhouse.functions.retail import snapshot_date
from tillhouse.operators.calendar import with_adjacent_dates
from tillhouse.operators.dedup import latest_per_key


def diff_snapshots(bronze_df: DataFrame, dimension: Dataset) -> DataFrame:
    """Return the keys added, removed or changed between consecutive snapshots, ignoring timestamp columns."""
    compare_cols = [
        name
        for name in dimension.columns
        if name not in (*dimension.key, *dimension.timestamp_columns)
    ]
    key_window = Window.partitionBy(*dimension.key).orderBy("snapshot_date")
    diff_exprs = [
        F.when(~F.col(name).eqNullSafe(F.lag(name).over(key_window)), name)
        for name in compare_cols
    ]
    flagged_df = _deduplicate_snapshots(bronze_df, dimension, compare_cols).withColumns(
        {
            "is_added": ~F.lag("snapshot_date")
            .over(key_window)
            .eqNullSafe(F.col("previous_date")),
            "is_removed_next": ~F.lead("snapshot_date")
            .over(key_window)
            .eqNullSafe(F.col("next_date")),
            "differing": F.concat_ws(",", *diff_exprs),
        }
    )

    def build_change_event(
        change_type: str, date_col: str, changed_cols: Column | None = None
    ) -> Column:
        changed_cols_expr = (
            F.lit(None).cast("string") if changed_cols is None else changed_cols
        )
        fields = [
            F.col(date_col).alias("snapshot_date"),
            *dimension.key,
            F.lit(change_type).alias("change_type"),
        ]
        return F.struct(*fields, changed_cols_expr.alias("changed_columns"))

    is_changed = F.col("previous_date").isNotNull() & (F.col("differing") != "")
    upsert_event = F.when(
        F.col("is_added"), build_change_event("ADDED", "snapshot_date")
    ).when(
        is_changed, build_change_event("CHANGED", "snapshot_date", F.col("differing"))
    )
    delete_event = F.when(
        F.col("is_removed_next"), build_change_event("REMOVED", "next_date")
    )
    return flagged_df.select(F.inline(F.array(upsert_event, delete_event))).dropna(
        subset="change_type"
    )


def build_scd2_history(
    bronze_df: DataFrame, dimension: Dataset, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build the SCD Type 2 history of ``tracked_cols`` for each key; ``valid_to`` is exclusive.

    A version ends when a tracked column changes or at the first snapshot that is missing the key.
    """
    key_window = Window.partitionBy(*dimension.key).orderBy("snapshot_date")
    tracked_values = F.struct(*tracked_cols)
    is_same_version = (
        F.lag("snapshot_date").over(key_window) == F.col("previous_date")
    ) & (F.lag(tracked_values).over(key_window) == tracked_values)
    return (
        _deduplicate_snapshots(bronze_df, dimension, tracked_cols)
        .withColumn(
            "starts", F.when(is_same_version, None).otherwise(F.col("snapshot_date"))
        )
        .withColumn("valid_from", F.max("starts").over(key_window))
        .groupBy(*dimension.key, "valid_from", *tracked_cols)
        .agg(F.max_by("next_date", "snapshot_date").alias("valid_to"))
        .select(
            *dimension.key,
            "valid_from",
            "valid_to",
            *tracked_cols,
            F.col("valid_to").isNull().alias("is_current")
        )
    )


def _deduplicate_snapshots(
    bronze_df: DataFrame, dimension: Dataset, columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key and snapshot, with the previous and next snapshot dates."""
    key_cols = [*dimension.key, "snapshot_date"]
    snapshots_df = bronze_df.withColumn("snapshot_date", snapshot_date()).dropna(
        subset=key_cols
    )
    deduped_df = latest_per_key(
        snapshots_df, key_cols, dimension.precedence_for(columns)
    ).select(*key_cols, *columns)
    return with_adjacent_dates(deduped_df, snapshots_df, "snapshot_date")
