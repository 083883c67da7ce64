"""Tests for the row order of sorted reports, which the SQL comparison tests ignore."""

from tillhouse.reports import queries


def test_store_counts_are_sorted_by_attribute_then_count_descending(
    spark, small_extract
):
    counts_df = queries.store_status_and_perimeter_counts(spark, small_extract)
    sort_keys = [(row.attribute, -row.stores) for row in counts_df.collect()]
    assert len(set(sort_keys)) > 2 and sort_keys == sorted(sort_keys)


def test_daily_revenue_is_sorted_by_date_ascending(spark, small_extract):
    days = [
        row.transaction_date
        for row in queries.dash_revenue_by_day(spark, small_extract).collect()
    ]
    assert len(days) > 1 and days == sorted(days)
