"""Bronze load audits: lineage, late-arriving data and duplicate keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.datasets import INVENTORY, Dataset
from tillhouse.functions.clock import business_date
from tillhouse.functions.measures import percent, sum_or_zero
from tillhouse.functions.retail import any_null, passes_checks
from tillhouse.functions.text import parse_source_timestamp
from tillhouse.operators.combine import null_safe_join, combine_single_row_frames
from tillhouse.operators.dedup import split_duplicate_candidates
from tillhouse.operators.sizing import broadcast_if_small
from tillhouse.plans.marts import DAILY_SALES, INVENTORY_HEALTH, STOCK_QUANTITY_COLUMNS
from tillhouse.plans.run_log import run_date_column
from tillhouse.session import checkpoint


def compute_lineage_totals(bronze: DataFrame) -> DataFrame:
    """Return one row with a Bronze table's row, file and load counts and its latest load time."""
    file_load_counts = bronze.groupBy("_source_file", "_loaded_at").agg(
        F.count("*").alias("rows")
    )
    return file_load_counts.agg(
        sum_or_zero("rows").alias("row_count"),
        F.count_distinct("_source_file").alias("files"),
        F.count_distinct("_loaded_at").alias("loads"),
        F.max("_loaded_at").alias("last_loaded_at"),
    )


def compute_arrival_delays(bronze: DataFrame, fact: Dataset) -> DataFrame:
    """Count rows by days between business date and load date, to show how long late data keeps arriving."""
    load_counts = (
        bronze.dropna(subset=fact.date_column)
        .groupBy("_loaded_at", fact.date_column)
        .count()
    )
    delay_days = F.datediff(business_date(F.col("_loaded_at")), fact.date_column).cast(
        "bigint"
    )
    delay_counts = load_counts.groupBy(delay_days.alias("delay_days")).agg(
        F.sum("count").alias("row_count")
    )
    # Unpartitioned windows are safe here because only one row per delay value remains.
    running_total, grand_total = (
        F.sum("row_count").over(window)
        for window in (Window.orderBy("delay_days"), Window.partitionBy())
    )
    return delay_counts.withColumn(
        "cumulative_pct", percent(running_total, grand_total)
    )


def audit_merges(bronze: DataFrame, fact: Dataset) -> DataFrame:
    """Count inserted keys, updated keys and appended keys containing nulls for each load merged into Silver."""
    load_stats = bronze.groupBy("_loaded_at").agg(
        F.count("*").alias("bronze_rows"),
        F.min(fact.date_column).alias("earliest_date"),
        F.max(fact.date_column).alias("latest_date"),
    )
    # Each key's array holds at most one entry per load, regardless of the number of duplicates.
    loads_by_key = bronze.groupBy(F.xxhash64(*fact.key), *fact.key).agg(
        F.collect_set("_loaded_at").alias("loads")
    )
    has_null_key = F.col("incomplete")
    merge_counts = (
        loads_by_key.select(
            any_null(*fact.key).alias("incomplete"), F.posexplode(F.sort_array("loads"))
        )
        .groupBy(F.col("col").alias("_loaded_at"))
        .agg(
            F.count_if(~has_null_key & (F.col("pos") == 0)).alias("inserted_keys"),
            F.count_if(~has_null_key & (F.col("pos") > 0)).alias("updated_keys"),
            F.count_if(has_null_key).alias("null_keys"),
        )
    )
    audit = null_safe_join(load_stats, merge_counts, ["_loaded_at"], "inner")
    return audit.select(
        "_loaded_at",
        "bronze_rows",
        *merge_counts.columns[1:],
        "earliest_date",
        "latest_date",
    )


def find_duplicate_inventory_keys(bronze: DataFrame) -> DataFrame:
    """Return duplicate inventory keys with the number of rows each retains in Silver after incremental merges.

    Unique keys are filtered out first, so the expensive distinct counts run only on duplicate candidates.
    """
    key_columns = INVENTORY.key
    _, candidates = split_duplicate_candidates(bronze, key_columns)
    duplicates = (
        candidates.groupBy(*key_columns)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("_loaded_at").alias("loads"),
            F.count_distinct(F.struct(*STOCK_QUANTITY_COLUMNS)).alias("variants"),
        )
        .filter(F.col("copies") > 1)
    )
    return duplicates.withColumn(
        "silver_copies", F.when(any_null(*key_columns), F.col("loads")).otherwise(1)
    )


def count_tie_conflicts(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row counting the ties that arise when deduplicating by latest load.

    A key is tied if its latest load has multiple rows, conflicting if those rows differ, and unresolved if they
    differ even within the last source file. Comparing min and max detects differences without collecting groups.
    """
    key_columns = list(dataset.key)
    key_stats = bronze.groupBy(*key_columns).agg(
        F.count("*").alias("copies"), F.max("_loaded_at").alias("_loaded_at")
    )
    # Nearly all keys are unique; aggregate those into a single null group that keeps only their count.
    latest_duplicate = F.when(
        F.col("copies") > 1, F.struct(*key_columns, "_loaded_at")
    ).alias("newest")
    key_counts = checkpoint(
        key_stats.groupBy(latest_duplicate).agg(F.count("*").alias("keys"))
    )
    duplicate_keys = broadcast_if_small(
        key_counts.dropna(subset="newest").select("newest.*")
    )
    payload = F.struct(*[name for name in dataset.columns if name not in key_columns])
    key_file_stats = (
        null_safe_join(
            bronze, duplicate_keys, [*key_columns, "_loaded_at"], "left_semi"
        )
        .groupBy(*key_columns, "_source_file")
        .agg(
            F.count("*").alias("rows"),
            F.min(payload).alias("least"),
            F.max(payload).alias("greatest"),
        )
    )
    checks = {
        "tied_keys": F.sum("rows") > 1,
        "conflicting_keys": F.min("least") != F.max("greatest"),
        "unresolved_keys": F.max_by(
            F.col("least") != F.col("greatest"), "_source_file"
        ),
    }
    tie_flags = key_file_stats.groupBy(*key_columns).agg(
        *[check.alias(name) for name, check in checks.items()]
    )
    return combine_single_row_frames(
        key_counts.agg(sum_or_zero("keys").alias("total_keys")),
        tie_flags.agg(*[F.count_if(name).alias(name) for name in checks]),
    )


def audit_timestamp_parsing(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Count null, parseable and unparseable values per timestamp column. Silver silently nulls unparseable ones."""
    parsed = bronze.withColumns(
        {
            f"{name}_read": parse_source_timestamp(F.col(name))
            for name in dataset.timestamp_columns
        }
    )
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - F.count(name)).alias("null_values"),
            F.count(f"{name}_read").alias("readable_values"),
            (F.count(name) - F.count(f"{name}_read")).alias("unreadable_values"),
            F.min(f"{name}_read").alias("earliest"),
            F.max(f"{name}_read").alias("latest"),
        )
        for name in dataset.timestamp_columns
    ]
    return parsed.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def detect_null_spikes(
    bronze: DataFrame, dataset: Dataset, min_nulls: int = 10, threshold_pct: int = 20
) -> DataFrame:
    """Find files where a column's null rate is much higher than in the table's other files.

    A file with a missing column loads without error and leaves the last column null, which no quality flag catches.
    A spike requires at least ``min_nulls`` nulls and a null rate more than ``threshold_pct`` percentage points
    above that of the other files.
    """
    null_counts = [
        (F.count("*") - F.count(name)).alias(name) for name in dataset.columns
    ]
    file_stats = bronze.groupBy("_source_file").agg(
        F.count("*").alias("row_count"), *null_counts
    )
    # After aggregation, each window partition holds only one row per file.
    column_window = Window.partitionBy("column_name")
    other_file_totals = [
        F.sum(name).over(column_window) - F.col(name)
        for name in ("null_rows", "row_count")
    ]
    return (
        file_stats.unpivot(
            ["_source_file", "row_count"], dataset.columns, "column_name", "null_rows"
        )
        .withColumns(
            {
                "null_pct": percent("null_rows", "row_count"),
                "usual_null_pct": percent(*other_file_totals),
            }
        )
        .filter(F.col("null_rows") >= min_nulls)
        .filter(F.round(F.col("null_pct") - F.col("usual_null_pct"), 6) > threshold_pct)
    )


def build_file_audit_trail(
    bronze: DataFrame, silver: DataFrame, run_log: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return per-layer row counts for each file and load, with the first same-day run logged at or after the load."""
    lineage_columns = ["_source_file", "_loaded_at"]
    marts = [mart for mart in (DAILY_SALES, INVENTORY_HEALTH) if mart.fact == dataset]
    mart_count = F.count_if(marts[0].takes()) if marts else F.lit(None).cast("bigint")
    silver_count = F.count(dataset.flags[0])
    count_exprs = {
        "bronze_rows": F.count("*") - silver_count,
        "silver_rows": silver_count,
        "flagged_rows": F.count_if(~passes_checks(*dataset.flags)),
        "mart_rows": mart_count,
    }
    combined = bronze.select(*lineage_columns).unionByName(
        silver, allowMissingColumns=True
    )
    file_counts = combined.groupBy(*lineage_columns).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    join_condition = (run_date_column() == F.col("_loaded_at").cast("date")) & (
        F.col("run_timestamp") >= F.col("_loaded_at")
    )
    first_run = F.min(F.struct("run_timestamp", "run_id", "run_type", "status")).alias(
        "run"
    )
    audit_trail = (
        file_counts.join(run_log, join_condition, "left")
        .groupBy(*file_counts.columns)
        .agg(first_run)
    )
    return audit_trail.select(
        *lineage_columns, "run.run_id", "run.run_type", "run.status", *count_exprs
    )
