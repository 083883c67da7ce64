"""Calendars derived from the dates in the data. Their size depends on the date range, not the row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def generate_date_spine(
    df: DataFrame, date_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Generate one row per day from each group's earliest date through its latest."""
    date_ranges_df = df.groupBy(*by).agg(
        F.sequence(F.min(date_column), F.max(date_column)).alias("days")
    )
    return date_ranges_df.select(*by, F.explode("days").alias(date_column))


def forward_fill(
    df: DataFrame, by: Sequence[str], date_column: str, gaps_only: bool = False
) -> DataFrame:
    """Forward-fill missing dates within each group, recording the source row's date in ``carried_from``.

    Each group must have at most one row per day. With ``gaps_only``, return only the filled rows.
    """
    row_date = F.col(date_column)
    fill_end_date = F.date_sub(
        F.lead(row_date).over(Window.partitionBy(*by).orderBy(row_date)), 1
    )
    date_ranges_df = df.withColumns(
        {"carried_from": row_date, "_last_day": F.coalesce(fill_end_date, row_date)}
    )
    fill_start_date = F.date_add("carried_from", 1 if gaps_only else 0)
    fill_dates = F.explode(F.sequence(fill_start_date, "_last_day"))
    return (
        date_ranges_df.filter(fill_start_date <= F.col("_last_day"))
        .withColumn(date_column, fill_dates)
        .drop("_last_day")
    )


def with_adjacent_dates(
    df: DataFrame, dates_df: DataFrame, date_column: str
) -> DataFrame:
    """Add each row's ``previous_date`` and ``next_date`` from the distinct dates in ``dates_df``."""
    calendar_df = dates_df.agg(F.sort_array(F.collect_set(date_column)).alias("dates"))
    adjacent_dates_df = calendar_df.select(
        "dates", F.posexplode("dates").alias("place", date_column)
    ).select(
        date_column,
        F.get("dates", F.col("place") - 1).alias("previous_date"),
        F.get("dates", F.col("place") + 1).alias("next_date"),
    )
    return df.join(F.broadcast(adjacent_dates_df), date_column)
