from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tests.rows import fallback_run_time, day, evaluate, primary_run_time
from tillhouse.functions.clock import (
    FALLBACK_TIME,
    PRIMARY_TIME,
    business_date,
    business_day,
    timestamp_literal,
    scheduled_run_time,
    week_start,
    whole_seconds_between,
)


def test_runs_are_scheduled_in_business_timezone():
    assert scheduled_run_time(day(2), PRIMARY_TIME) == primary_run_time(2)
    assert scheduled_run_time(day(2), FALLBACK_TIME) == fallback_run_time(2)


def test_business_day_rolls_over_at_1830_utc(spark):
    expected = {
        datetime(2026, 3, 1, 18, 29, 59): day(1),
        datetime(2026, 3, 1, 18, 30): day(2),
    }
    assert {timestamp: business_day(timestamp) for timestamp in expected} == expected
    assert (
        evaluate(spark, business_date(F.col("value")), expected, "timestamp_ntz")
        == expected
    )


def test_timestamp_literal_is_utc_regardless_of_session_timezone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    timestamp = datetime(2026, 3, 8, 3, 30, tzinfo=timezone(timedelta(hours=1)))
    assert session.range(1).select(timestamp_literal(timestamp)).first()[0] == datetime(
        2026, 3, 8, 2, 30
    )


def test_durations_count_second_boundaries_crossed(spark):
    start = datetime(2026, 3, 1, 7, 0, 0, 900_000)
    expected = {
        start + timedelta(seconds=0.05): 0,
        start + timedelta(seconds=0.2): 1,
        None: None,
    }
    assert (
        evaluate(
            spark,
            whole_seconds_between(timestamp_literal(start), F.col("value")),
            expected,
            "timestamp_ntz",
        )
        == expected
    )


def test_weeks_start_on_monday(spark):
    expected = {day(2): day(2), day(8): day(2), day(9): day(9)}
    assert evaluate(spark, week_start("value"), expected, "date") == expected
